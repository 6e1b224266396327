"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.builders import read_rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up import (
    apply_random_edits,
    make_df,
    collect_and_check_passthrough,
    random_text,
    reference_component_roots,
    with_conflicting_columns,
    random_words,
)
from touchline.llm import jaccard_join
from touchline.llm.queries import near_duplicate_classes


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold: str
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left
        and len(left & right)
        >= Fraction(threshold) * (len(left) + len(right) - len(left & right))
    ]


def reference_similarity_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    roots = reference_component_roots(
        range(len(shingle_sets)), reference_similar_pairs(shingle_sets, threshold)
    )
    cluster_sizes = Counter(roots.values())
    return [
        (index, len(shingle_sets[index]), root, cluster_sizes[root])
        for index, root in roots.items()
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate edit chains, many variants of an omitted base text, and texts dominated by a shared passage."""
    rng = Random(seed)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(12)]
    for _ in range(150):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts) or "x", rng.randint(0, 1) + (len(texts) % 9 == 0)
            )
            or "x x x"
        )
    base_text = random_text(rng, 90)
    passage = random_text(rng, 40)
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(80)]
    texts += [f"{passage} {random_text(rng, rng.randint(2, 14))}" for _ in range(40)]
    return texts + [
        " ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(40)
    ]


def test_query_matches_brute_force(spark, small_dir):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    clusters = reference_similarity_clusters([doc["text"] for doc in docs], 4, "0.85")
    expected = [
        (docs[index]["doc_id"], n_shingles, docs[root]["doc_id"], n_docs)
        for index, n_shingles, root, n_docs in clusters
    ]
    assert_same_rows(near_duplicate_classes(spark, small_dir), expected)


def test_clusters_overlapping_texts_with_small_chunks(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "_CHUNK_SETS", 4)
    texts = generate_overlapping_texts(1)
    result = jaccard_join.cluster_by_similarity(
        make_df(spark, enumerate(texts)), 4, 0.85
    )
    assert_same_rows(result, reference_similarity_clusters(texts, 4, "0.85"))


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.5")])
def test_returns_each_similar_pair_once_with_overlap(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_CHUNK_SETS", 16)
    texts = generate_overlapping_texts(width)
    members_df, pairs_df = jaccard_join.find_similar_pairs(
        make_df(spark, enumerate(texts)), width, float(threshold)
    )
    sets_by_id = dict(
        sorted(
            (set_id, shingles(texts[doc_id], width))
            for doc_id, set_id, _ in collect_tuples(members_df)
        )
    )
    assert len(sets_by_id) == len({shingles(text, width) for text in texts})
    ids = list(sets_by_id)
    shingle_sets = list(sets_by_id.values())
    expected = []
    for left, right in reference_similar_pairs(shingle_sets, threshold):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        expected.append(
            (
                ids[left],
                ids[right],
                overlap,
                overlap / len(shingle_sets[left] | shingle_sets[right]),
            )
        )
    assert_same_rows(pairs_df, expected)


def test_threshold_boundary_and_tokenization(spark):
    words = random_words(Random(3), 103)
    texts = [
        " ".join(words),
        " ".join(words[:88]),
        " ".join(words[16:]),
        None,
        "",
        " \t\r\n",
        " \t\r\n",
    ]
    texts += [
        "One TWO",
        "one\x0btwo\n",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
        "a a a a a a",
        "A a a a",
    ]
    expected = reference_similarity_clusters(texts, 4, "0.85")
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        13,
        14,
        14,
    ]
    assert_same_rows(
        jaccard_join.cluster_by_similarity(make_df(spark, enumerate(texts)), 4, 0.85),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = Random(4)
    first, second, third, long_text = (
        random_text(rng, n_words) for n_words in (80, 80, 80, 100_000)
    )
    expected = [
        (5, first),
        (1, second),
        (1, random_text(rng, 80)),
        (None, third),
        (7, long_text),
        (2, None),
        (3, ""),
        (4, ""),
    ]
    duplicates = [
        (None, first),
        (6, first + " more"),
        (1, second),
        (1, second),
        (8, apply_random_edits(rng, long_text, 50)),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(
        with_conflicting_columns(make_df(spark, expected + duplicates))
    )
    assert Counter(
        tuple(row.values()) for row in collect_and_check_passthrough(deduped_df)
    ) == Counter(expected)
