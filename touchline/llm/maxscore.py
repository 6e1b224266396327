"""Exact top-k inner-product search with MaxScore (Turtle and Flood 1995).

Each dimension is a term whose posting list holds the candidates' weights, sorted by id. A term's score contribution
has an upper bound, which for signed weights comes from the list's maximum or minimum weight. Once k results are
known, terms whose combined bounds cannot exceed the k-th score are non-essential. Only the posting lists of essential
terms are scanned; the others are probed only for candidates that can still enter the top k.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each (block, shard) pair is
searched as a separate cogroup, and the per-shard results are merged for each query.
"""

from __future__ import annotations

import bisect
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, floor, row_number, transform, when

from touchline.sources.scratch import materialize_with_metrics

# Search each shard in growing batches, so the threshold rises early and later batches are pruned aggressively.
_INITIAL_BATCH_SIZE = 512
_BATCH_GROWTH_FACTOR = 4

_MAX_TASKS = 100_000


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x), or null if x is null, non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 32768,
    block_queries: int = 32768,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer array `weights`; other columns are ignored. Ties are broken by
    ascending id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. A row is dropped if its id, its vector or any weight is null, or if its squared norm would not fit in
    63 bits.

    Args:
        skip_own_id: Exclude the candidate with the same id as the query.
        shard_rows, block_queries: Approximate maximum numbers of candidates and queries a task holds at once. Every
            candidate is shuffled once per block, so blocks are made smaller only as needed to use all cores.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    candidates, num_shards = _partition_vectors(candidates, shard_rows, "shard")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    queries, num_blocks = _partition_vectors(
        queries, block_queries, "block", math.ceil(parallelism / num_shards)
    )

    def replicate_and_group(
        df: DataFrame, column_name: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            column_name, expr(f"explode(sequence(0L, {num_replicas - 1}L))")
        )
        # Cogroups are small but compute-heavy, so base the partition count on their number rather than on data size.
        return replicated.repartition(
            min(2 * num_blocks * num_shards, _MAX_TASKS), "block", "shard"
        ).groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    cogrouped = replicate_and_group(queries, "shard", num_shards).cogroup(
        replicate_and_group(candidates, "block", num_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(f"rank <= {k}")


def _partition_vectors(
    vectors: DataFrame,
    rows_per_partition: int,
    partition_column: str,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash partition id in `partition_column`, and the partition count."""
    norm_in_range_sql = "aggregate(weights, 0D, (total, weight) -> total + double(weight) * weight) < 9.2e18D"
    valid_vectors, metrics = materialize_with_metrics(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(weights AS array<bigint>) AS weights"
        )
        .filter(f"vec_id IS NOT NULL AND {norm_in_range_sql}")
        .groupBy("vec_id")
        .agg(F.max("weights").alias("weights")),
        "count(*) AS rows",
    )
    num_partitions = max(
        math.ceil(metrics["rows"] / rows_per_partition), min_partitions
    )
    return (
        valid_vectors.withColumn(
            partition_column, expr(f"pmod(xxhash64(vec_id), {num_partitions})")
        ),
        num_partitions,
    )


class PostingLists:
    """An inverted index over one shard.

    Attributes:
        postings_read: Total number of postings read across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._postings = np.ascontiguousarray(vectors[order].T)
        self._highest = self._postings.max(axis=1, initial=0)
        self._lowest = self._postings.min(axis=1, initial=0)
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates other than `exclude_id`, by descending score."""
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        # Upper bound on the contribution of the first n terms. Use Python integers, as the sum may exceed 64 bits.
        cumulative_bounds = list(
            itertools.accumulate(upper_bounds[terms].tolist(), initial=0)
        )

        ids, scores = self._ids[:0], np.zeros(0, np.int64)
        start, stop = 0, _INITIAL_BATCH_SIZE
        while start < len(self._ids):
            # Later candidates have larger ids and lose ties, so they must strictly exceed the threshold.
            threshold = int(scores[-1]) if len(scores) == k else -math.inf
            candidate_ids, candidate_scores = self._beating(
                threshold, query, terms, cumulative_bounds, slice(start, stop)
            )
            is_eligible = candidate_ids != exclude_id
            ids = np.append(ids, candidate_ids[is_eligible])
            scores = np.append(scores, candidate_scores[is_eligible])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            start, stop = stop, stop * _BATCH_GROWTH_FACTOR
        return ids, scores

    def _beating(
        self,
        threshold: float,
        query: np.ndarray,
        terms: np.ndarray,
        cumulative_bounds: list[int],
        batch: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates in `batch` that score above `threshold`."""
        postings = self._postings[:, batch]
        num_pending_terms = max(
            bisect.bisect_right(cumulative_bounds, threshold) - 1, 0
        )
        essential_terms = terms[num_pending_terms:]
        scores = np.einsum("t,tc->c", query[essential_terms], postings[essential_terms])
        self.postings_read += len(essential_terms) * len(scores)

        candidate_indices = np.arange(len(scores))
        while True:
            competitive = (
                scores > threshold - cumulative_bounds[num_pending_terms]
            ).nonzero()
            candidate_indices = candidate_indices[competitive]
            scores = scores[competitive]
            if not num_pending_terms or not len(candidate_indices):
                return self._ids[batch][candidate_indices], scores
            num_pending_terms -= 1
            scores += (
                query[terms[num_pending_terms]]
                * postings[terms[num_pending_terms]][candidate_indices]
            )
            self.postings_read += len(candidate_indices)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        num_dimensions = max(
            pc.max(pc.list_value_length(table["weights"])).as_py()
            for table in (block, shard)
        )
        index = PostingLists(
            shard["vec_id"].to_numpy(), _to_matrix(shard, num_dimensions)
        )
        for query_id, query in zip(
            block["vec_id"].to_pylist(), _to_matrix(block, num_dimensions)
        ):
            ids, scores = index.search(query, k, query_id if skip_own_id else None)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, num_dimensions: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, num_dimensions), np.int64)
    lengths = pc.list_value_length(table["weights"]).to_numpy()
    matrix[np.arange(num_dimensions) < lengths[:, None]] = pc.list_flatten(
        table["weights"]
    ).to_numpy()
    return matrix
