"""Test MaxScore top-k retrieval against brute-force scoring."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.made_up import make_df, with_conflicting_columns
from touchline.llm.maxscore import PostingLists, top_k
from touchline.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors


def brute_force_top_k(
    query: list[int], vectors: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(left * right for left, right in zip(query, vector))
        for vec_id, vector in vectors.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    result = nearest_vectors(spark, small_dir).toArrow()
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, collect_tuples(expected))


@pytest.mark.parametrize(
    ("low", "high", "query_sign"),
    [(-9, 9, 1), (0, 1, 1), (1, 5, -1), (-(2**29), 2**29, 1)],
)
def test_shard_search_matches_brute_force_with_mixed_signs_and_ties(
    low, high, query_sign
):
    rng = np.random.default_rng(1)
    ids = rng.permutation(3000)
    vectors = rng.integers(low, high, (3000, 12), endpoint=True)
    index = PostingLists(ids, vectors)
    for query_idx in range(10):
        candidates = {
            vec_id: vector
            for vec_id, vector in zip(ids.tolist(), vectors.tolist())
            if vec_id != ids[query_idx]
        }
        query = query_sign * vectors[query_idx] * (query_idx > 0)
        assert list(zip(*index.search(query, 7, ids[query_idx]))) == brute_force_top_k(
            query.tolist(), candidates, 7
        )


def test_search_skips_most_postings_of_low_weight_terms():
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 100, (20_000, 32)) * (rng.random((20_000, 32)) < 0.2)
    index = PostingLists(np.arange(len(vectors)), vectors)
    index.search(np.array([500, 400, 300] + [1] * 29), 10)
    assert index.postings_read < 0.15 * vectors.size


def test_top_k_merges_shards_and_blocks_and_handles_edge_cases(spark):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-2, 3, (90, 4)).tolist())
    ) | {90: [], 91: [9] * 6}
    edge_cases = [
        (None, [9, 9]),
        (92, None),
        (93, [1, None]),
        (94, [2**40]),
        (5, vectors[5]),
        (6, [-9]),
    ]
    df = make_df(
        spark,
        [*vectors.items(), *edge_cases],
        vec_id=pa.int64(),
        weights=pa.list_(pa.int64()),
    )
    df = with_conflicting_columns(df, "score", "shard", "block")
    expected = [
        (query_id, rank, *hit)
        for query_id, query in vectors.items()
        for rank, hit in enumerate(brute_force_top_k(query, vectors, 30), 1)
    ]
    assert_same_rows(
        top_k(df, df, 30, skip_own_id=False, shard_rows=20, block_queries=40), expected
    )


def test_ignores_null_and_non_finite_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (1, [1.0, 1.0])]
    rows += [(20, [math.nan, 1.0]), (2, [math.inf, 0.0]), (3, [None, 1.0]), (4, None)]
    embeddings = make_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 32 * 64 - 64)])
