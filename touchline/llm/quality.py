"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, which makes the regression linear.
Each partition computes partial sums of the normal equations, so all labelled rows are used and only a fixed-size
matrix is collected to the driver. Isotonic regression then maps scores to probabilities. It is fitted on
leave-one-out scores, which have a closed form for ridge regression, so calibration uses out-of-sample predictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from touchline.functions.sql import to_columns
from touchline.llm.corpus import unwrap_rows, workspace, wrap_rows
from touchline.llm.text_statistics import STATISTICS, text_statistics
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize_with_metrics

# Clip statistics at this many standard deviations from the mean, so outliers stay in kernel range of their neighbours.
_MAX_Z_SCORE = 5.0

# Bin ridge scores from -1 to 2 in steps of 0.001, so the isotonic regression input is bounded for any row count.
_SCORE_BIN_SQL = "round(least(greatest(score, -1), 2), 3)"


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        num_frequencies: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        frequencies = (
            np.random.default_rng(seed).normal(size=(len(mean), num_frequencies))
            / bandwidth
        )
        return cls(mean, np.where(stddev > 0, stddev, 1), frequencies)

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        projections = (
            np.clip((values - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE)
            @ self.frequencies
        )
        features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ridge model with a non-decreasing calibration curve that maps its scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full `text` is high quality, and `predicted` (1 if `score` >= 0.5).

        Only `text` affects the score, and null text is treated as empty. Other columns pass through unless they
        collide with an output column name. Empty input produces empty output.
        """

        def predict_probability(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.of(statistics) @ self.weights, *self.curve
                ).round(6)
            )

        scored = wrap_rows(docs, "text").withColumn(
            "score", arrow_udf(predict_probability, "double")(text_statistics())
        )
        return unwrap_rows(
            scored, score=col("score"), predicted=expr("int(score >= 0.5)")
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    frequencies: int = 192,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on all documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Multiple labels for the same id are averaged; other label values and null ids are ignored. Duplicate documents
    count once per occurrence. If no document is labelled, every score is 0.5.

    Args:
        frequencies: Number of random Fourier frequencies. Each produces two features.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.
        penalty: L2 regularisation strength, relative to the sum of squared errors.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_columns(target="avg(double(quality))"))
    )
    doc_statistics = docs.select("doc_id", text_statistics().alias("statistics"))
    with workspace(docs.sparkSession):
        examples, moments = materialize_with_metrics(
            lookup(doc_statistics, targets, "doc_id").drop("doc_id"),
            _aggregate_statistics_sql("avg", "centre"),
            _aggregate_statistics_sql("stddev_pop", "spread"),
        )
        mean = np.array(moments["centre"])
        stddev = np.array(moments["spread"])
        features = FourierFeatures.draw(mean, stddev, frequencies, bandwidth, seed)
        equations = _compute_normal_equations(examples, features)
        gram_inverse = np.linalg.inv(
            equations[:, :-1] + penalty * np.eye(features.width)
        )
        weights = gram_inverse @ equations[:, -1]
        scored = examples.withColumn(
            "score", _leave_one_out_score(features, weights, gram_inverse)
        )
        score_bins = (
            scored.groupBy(expr(_SCORE_BIN_SQL))
            .agg(F.count("*"), F.sum("target"))
            .collect()
        )
    return QualityClassifier(
        features, weights, fit_isotonic_curve(sorted(map(tuple, score_bins)))
    )


def _aggregate_statistics_sql(agg_function: str, alias: str) -> str:
    expressions = (
        f"round(coalesce({agg_function}(statistics[{i}]), 0), 6)"
        for i in range(len(STATISTICS))
    )
    return f"array({', '.join(expressions)}) AS {alias}"


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute Z'[Z y] over all examples. Per-partition sums are reduced in parallel, keyed by matrix row."""
    shape = (features.width, features.width + 1)
    schema = "equation long, sums array<double>"

    def to_record_batches(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "equation": nonzero_rows,
                "sums": pa.array(list(sums[nonzero_rows]), pa.list_(pa.float64())),
            }
        )

    def merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            np.add.at(
                sums,
                batch["equation"].to_numpy(),
                batch["sums"].flatten().to_numpy().reshape(-1, shape[1]),
            )
        return sums

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = features.of(batch["statistics"])
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["target"].to_numpy()]
            )
        return to_record_batches(sums)

    partial_sums = examples.mapInArrow(compute_partial_sums, schema).repartition(
        "equation"
    )
    return merge_partial_sums(
        partial_sums.mapInArrow(
            lambda batches: to_record_batches(merge_partial_sums(batches)), schema
        )
        .toArrow()
        .to_batches()
    )


def _leave_one_out_score(
    features: FourierFeatures, weights: np.ndarray, gram_inverse: np.ndarray
) -> Column:
    """Return the score each example would get from a model fitted on all other examples."""

    def predict_leave_one_out(statistics: pa.Array, target: pa.Array) -> pa.Array:
        design_matrix = features.of(statistics)
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        return pa.array(
            (design_matrix @ weights - leverage * target.to_numpy()) / (1 - leverage)
        )

    return arrow_udf(predict_leave_one_out, "double")("statistics", "target")


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (score, example count, positive count) bins sorted by score, and return its points.

    Uses the pool adjacent violators algorithm. Each pool's positive rate applies from its minimum to its maximum score.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, count, positives in score_bins:
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, previous_count, previous_positives = pools.pop()
            count, positives = count + previous_count, positives + previous_positives
        pools.append((min_score, score, count, positives))
    points = {
        score: positives / count
        for *bounds, count, positives in pools
        for score in bounds
    } or {0.0: 0.5}
    return np.array(list(points)), np.array(list(points.values()))
