"""Test the quality classifier's components against dense reference computations and its accuracy on held-out labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import read_rows
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.quality import FourierFeatures, fit_isotonic_curve, train_classifier
from touchline.llm.queries import document_quality
from touchline.llm.text_statistics import STATISTICS, text_statistics

LABEL_TYPES = {"doc_id": pa.int64(), "quality": pa.int32()}


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["Go on, go on, go\n#1 extraordinary", None, ""]
    rows = (
        make_df(spark, enumerate(texts)).select("doc_id", text_statistics()).collect()
    )
    sample_stats, *empty_stats = (statistics for _, statistics in sorted(rows))
    char_ratios = np.array([23, 1, 1, 2, 1]) / 33
    word_ratios = np.array([5, 1, 3, 3, 1]) / 6
    assert sample_stats == pytest.approx(
        [*np.log1p([33, 16.5, 23 / 6]), *char_ratios, *word_ratios]
    )
    assert empty_stats == [[0.0] * len(STATISTICS)] * 2


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 1.5, 0).of(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 1.5**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_matches_min_max_formula():
    rng = np.random.default_rng(2)
    sample_counts = rng.integers(1, 6, 30)
    positive_counts = rng.binomial(sample_counts, np.linspace(0.1, 0.9, 30))

    def mean(low: int, high: int) -> float:
        return (
            positive_counts[low : high + 1].sum() / sample_counts[low : high + 1].sum()
        )

    expected = [
        max(min(mean(low, high) for high in range(n, 30)) for low in range(n + 1))
        for n in range(30)
    ]
    assert np.interp(
        range(30),
        *fit_isotonic_curve(list(zip(range(30), sample_counts, positive_counts))),
    ) == pytest.approx(expected)


def test_classifier_matches_dense_ridge_solution_and_scores_edge_cases(spark):
    rng = Random(3)
    texts = [
        random_text(rng, rng.randint(20, 90)).replace(" ", " " if n % 2 else " ### ")
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(58)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (58, 7),
        (None, 1),
        (1000, 1),
    ]
    docs = make_df(spark, enumerate(texts))
    classifier = train_classifier(
        with_conflicting_columns(docs, "target"),
        make_df(spark, labels, **LABEL_TYPES),
        frequencies=24,
        penalty=0.5,
    )
    statistics = (
        docs.select("doc_id", text_statistics())
        .toArrow()
        .sort_by("doc_id")[1]
        .combine_chunks()
    )
    design = classifier.features.of(statistics)[:58]
    targets = [0, 0.5] + [0, 1] * 28
    expected_weights = np.linalg.solve(
        design.T @ design + 0.5 * np.eye(49), design.T @ targets
    )
    assert classifier.weights == pytest.approx(expected_weights)

    edge_cases = [
        (1, None),
        (2, ""),
        (3, texts[59] * 5000),
        (None, texts[59]),
        (4, texts[58]),
        (4, texts[58]),
    ]
    rows = collect_and_check_passthrough(
        classifier.score(with_conflicting_columns(make_df(spark, edge_cases), "score"))
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == 6 and all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert scores[1] == scores[2] and scores[None] > 0.9 and scores[4] < 0.1


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_df(spark, [(1, "some words")])
    (row,) = (
        train_classifier(docs, make_df(spark, [], **LABEL_TYPES)).score(docs).collect()
    )
    assert (row.score, row.predicted) == (0.5, 1)


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    rows = document_quality(spark, medium_dir).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        len(rows) == len(read_rows(medium_dir, "documents"))
        and len(held_out_rows) > 100
    )
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.04
    )
