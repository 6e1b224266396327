"""Test the character n-gram models against a Kneser-Ney reference, and language identification on held-out data."""

import math
import re
import sys
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.builders import read_rows
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.language_id import train_identifier
from touchline.llm.queries import document_languages

COLUMN_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts = {
        3: Counter(
            ngram for train_text in train_texts for ngram in trigrams(train_text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (
            discounted_count + 0.75 * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in trigrams(text)) / len(
        trigrams(text)
    )


def test_cross_entropy_matches_reference(spark):
    rng = Random(1)
    corpora = {
        lang: [random_text(rng, 12, alphabet) for _ in range(8)]
        for lang, alphabet in (("x", "abcé"), ("y", "cdeß"))
    }
    train_df = make_df(
        spark,
        [(0, text, lang) for lang, texts in corpora.items() for text in texts],
        **COLUMN_TYPES,
    )
    texts = [
        "Abba, 12 CAB!",
        "deed",
        "ünknown 語",
        "c",
        random_text(rng, 30, "abcdeéß"),
    ]
    for row in (
        train_identifier(train_df, order=3)
        .identify(make_df(spark, enumerate(texts)))
        .collect()
    ):
        cross_entropy, lang = min(
            (reference_cross_entropy(corpus, row.text), lang)
            for lang, corpus in corpora.items()
        )
        assert (row.lang_pred, row.cross_entropy) == (
            lang,
            pytest.approx(cross_entropy),
        )


def test_rare_ngrams_are_not_pruned(spark):
    train_texts = ["abc cab " * 100_000, "quiz"]
    train_df = make_df(spark, [(0, text, "x") for text in train_texts], **COLUMN_TYPES)
    (row,) = (
        train_identifier(train_df, order=3)
        .identify(make_df(spark, [(0, "quiz")]))
        .collect()
    )
    assert row.cross_entropy == pytest.approx(
        reference_cross_entropy(train_texts, "quiz")
    )
    table_backed = train_identifier(train_df, order=3, max_grams=10)
    (row,) = table_backed.identify(make_df(spark, [(0, "quiz")])).collect()
    assert row.cross_entropy == pytest.approx(
        reference_cross_entropy(train_texts, "quiz")
    )
    assert table_backed.models.shares.filter("length(gram) = 1").count() == len(
        "abc quiz"
    )


def test_in_memory_and_table_backed_predictions_match(spark):
    rng = Random(3)
    alphabets = {"x": "abcé", "y": "cde語𐐨"}
    train_rows = [
        (0, random_text(rng, 20, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(40)
    ]
    train_df = make_df(
        spark,
        [*train_rows, (0, "abc cab " * 100_000, "x"), (0, "quiz", "x")],
        **COLUMN_TYPES,
    )
    texts = [
        "quiz",
        "Abba, 12 CAB!",
        random_text(rng, 30, alphabets["y"]),
        random_text(rng, 30, "klmno"),
        None,
        "",
        "12",
    ]
    docs = make_df(spark, [*enumerate(texts), (0, "quiz")])
    in_memory, table_backed = (
        train_identifier(train_df, max_grams=limit)
        .identify(docs)
        .orderBy("doc_id")
        .collect()
        for limit in (10**6, 10)
    )
    for name in ("doc_id", "text", "lang_pred", "rejected"):
        assert [row[name] for row in table_backed] == [row[name] for row in in_memory]
    for name in ("score", "cross_entropy"):
        assert [row[name] or 0 for row in table_backed] == pytest.approx(
            [row[name] or 0 for row in in_memory], rel=1e-9
        )


def test_held_out_documents_are_identified_and_accepted(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    rows = document_languages(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) < 0.01 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_ties_unknown_languages_and_edge_cases(spark):
    rng = Random(2)
    shared_texts = [random_text(rng, 40, "abcde") for _ in range(40)]
    train_rows = [
        (0, text, lang) for text in shared_texts for lang in ("second", "first")
    ]
    train_rows += [(0, random_text(rng, 40, "vwxyz"), "other") for _ in range(40)]
    train_rows += [
        (0, None, "textless"),
        (0, "123", "letterless"),
        (None, random_text(rng, 400, "klmno"), None),
    ]
    train_df = with_conflicting_columns(
        make_df(spark, train_rows, **COLUMN_TYPES), "fold", "gram"
    )
    identifier = train_identifier(train_df)

    texts = [
        random_text(rng, 30, "abcde"),
        random_text(rng, 50, "vwxyz") * 10_000,
        random_text(rng, 30, "klmno"),
        None,
        "",
        "4 + 4́",
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (None, texts[0])]), "score"
    )
    result = {
        row["doc_id"]: row
        for row in collect_and_check_passthrough(identifier.identify(docs))
    }
    assert [result[n]["lang_pred"] for n in (0, 1, 3, 4, 5, None)] == [
        "first",
        "other",
        "und",
        "und",
        "und",
        "first",
    ]
    assert [result[n]["rejected"] for n in range(6)] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert (
        result[1]["score"]
        > 0.9
        > 0.5
        >= result[0]["score"]
        > result[2]["score"]
        > result[3]["score"]
        == 0
    )
    assert {
        row["doc_id"]
        for row in collect_and_check_passthrough(identifier.drop_rejected(docs))
    } == {0, 1, None}
    with pytest.raises(ValueError, match="more than 2"):
        train_identifier(train_df, max_languages=2)


def test_language_is_undetermined_without_labels(spark):
    docs = make_df(spark, [(1, "some words", None)], **COLUMN_TYPES)
    (row,) = train_identifier(docs).identify(docs).collect()
    assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
        "und",
        0,
        None,
        True,
    )


def test_table_backed_models_keep_only_known_languages(spark):
    train_df = make_df(
        spark,
        [(0, "abc cab " * 1_000_000, "x"), (0, "quiz " * 10, "x")],
        **COLUMN_TYPES,
    )
    docs = make_df(spark, enumerate(["quiz " * 50, "abc cab " * 20, "klm nop", None]))
    accepted_df = train_identifier(train_df, max_grams=10).drop_rejected(
        with_conflicting_columns(docs, "places")
    )
    assert sorted(
        row["doc_id"] for row in collect_and_check_passthrough(accepted_df)
    ) == [0, 1]


def test_table_backed_models_give_identical_scores_and_tie_breaks(spark):
    rng = Random(4)
    shared_texts = [random_text(rng, 40, "abcdefg") for _ in range(40)]
    train_df = make_df(
        spark,
        [(0, text, lang) for text in shared_texts for lang in ("second", "first")],
        **COLUMN_TYPES,
    )
    docs = make_df(
        spark, enumerate(random_text(rng, 30, "abcdefgh") for _ in range(200))
    )
    in_memory, table_backed = (
        set(train_identifier(train_df, max_grams=limit).identify(docs).collect())
        for limit in (10**6, 10)
    )
    assert (
        len(table_backed - in_memory),
        sum(row.lang_pred != "first" for row in table_backed),
        len(table_backed),
    ) == (0, 0, 200)
