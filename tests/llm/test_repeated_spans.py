"""Test repeated span removal against a brute-force sliding window count."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    apply_random_edits,
    make_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.queries import repeated_passages
from touchline.llm.repeated_spans import remove_repeated_spans
from touchline.llm.suffix_array import sort_suffixes


def reference_result(
    texts: list[str | None], width: int
) -> list[tuple[int, tuple, bytes]]:
    """Return the byte length, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], width: int) -> None:
    result = collect_and_check_passthrough(
        remove_repeated_spans(
            with_conflicting_columns(make_df(spark, rows), "n_bytes"), width
        )
    )
    actual = Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["removed_spans"]),
            row["kept_bytes"],
        )
        for row in result
    )
    ids, texts = zip(*rows)
    assert actual == Counter(
        (doc_id, *expected)
        for doc_id, expected in zip(ids, reference_result(texts, width))
    )


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"banana",
        b"a" * 700,
        b"ab" * 300 + b"c",
        bytes(Random(1).choices(b"ab", k=60_000)),
    ],
    ids=len,
)
def test_suffixes_are_sorted(text):
    order = sort_suffixes(np.frombuffer(text, np.uint8), 1000).tolist()
    assert order == sorted(
        range(len(text)), key=lambda start: text[start : start + 1000]
    )


def test_query_matches_brute_force_reference(spark, small_dir):
    docs = read_rows(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (size, spans, kept_bytes) in zip(
            docs, reference_result([doc["text"] for doc in docs], 200)
        )
    ]
    assert any(0 < removed < size for _, size, removed, _, _ in expected)
    assert_same_rows(repeated_passages(spark, small_dir), expected)


def test_handles_boundaries_periodic_text_nulls_and_duplicates(spark):
    rng = Random(2)
    passage_a, passage_b, passage_c, long_text = (
        random_text(rng, count, "abcdefgh") for count in (80, 80, 80, 30_000)
    )
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 40_000,
        long_text,
        long_text[65_400:65_700],
    ]
    texts += [
        f"<{passage_a[:199]}>",
        f"[{passage_a[:199]}]",
        f"é{passage_b[:200]}é",
        f"ũ{passage_b[:200]}è",
        passage_b[:200] * 2,
    ]
    texts += [
        passage_c[:150],
        passage_c[150:300],
        passage_c[:300],
        *(apply_random_edits(rng, long_text[:3000], 4) for _ in range(5)),
    ]
    duplicate_text = random_text(rng, 60)
    assert_matches_reference(
        spark,
        [
            *enumerate(texts),
            (None, random_text(rng, 60)),
            (0, duplicate_text),
            (0, duplicate_text),
        ],
        200,
    )


@pytest.mark.parametrize("width", [2, 14])
def test_hot_anchors_are_split_without_loss(spark, sliced_groups, no_broadcasts, width):
    rng = Random(width)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789" if width == 2 else "a\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(40)]
    assert_matches_reference(spark, list(enumerate(texts)), width)
