"""Best-fit packing of documents into training sequences (based on Ding et al. 2024), separating related documents.

Only documents longer than a sequence are split. Chunks are processed in descending length, and each is assigned to
the fullest sequence that has enough capacity and contains no chunk from the same source or duplicate cluster.

Chunks are hash-partitioned into shards of a few thousand and packed per shard, so every shard reflects the corpus
distribution regardless of source or cluster skew. A source with a third of the chunks still needs a separate sequence
for each of them.
"""

from __future__ import annotations

import bisect
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from touchline.functions.sql import to_columns
from touchline.llm.token_counts import token_count
from touchline.sources.scratch import materialize_with_metrics

_METADATA_COLUMNS = ("doc_id", "source", "cluster")


def pack_documents(
    docs: DataFrame, capacity: int = 2048, rank_file: str | None = None
) -> DataFrame:
    """Count tokens and `pack` documents (`doc_id`, `text`, `source`), treating identical texts as one cluster.

    Args:
        rank_file: The tokeniser vocabulary file; see `token_counts.read_ranks`.
    """
    items = docs.select("doc_id", "source", xxhash64("text"), token_count(rank_file))
    return pack(items.toDF(*_METADATA_COLUMNS, "n_tokens"), capacity)


def pack(items: DataFrame, capacity: int, shard_pieces: int = 4096) -> DataFrame:
    """Pack items (`doc_id`, `source`, `cluster`, `n_tokens`) into sequences of `capacity` tokens.

    Returns one row per chunk: the item's `doc_id`, `source` and `cluster`, plus the chunk's `token_start` within the
    item, `n_tokens`, `sequence_id` and `sequence_offset`. Ties in chunk length are broken by hash, so the result is
    independent of input order and partitioning.

    A null source or cluster never conflicts. An item with a null or non-positive length produces one row with zero
    tokens and a null sequence. Duplicate rows are packed once per occurrence. Other columns are ignored, and empty
    input produces empty output.

    Args:
        shard_pieces: Approximate maximum number of chunks per shard. Larger shards pack more tightly but take longer.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    chunk_count_sql = f"greatest(ceil(doc_tokens / {capacity}), 1)"
    item_counts, metrics = materialize_with_metrics(
        items.groupBy(
            *to_columns(*_METADATA_COLUMNS, doc_tokens="greatest(bigint(n_tokens), 0)")
        ).count(),
        f"coalesce(sum(count * {chunk_count_sql}), 0) AS pieces",
    )
    # Index duplicate rows to distinguish them. Exploding in two stages keeps the arrays small for high counts.
    indexed_items = item_counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {shard_pieces})) AS low"
    ).selectExpr(
        *_METADATA_COLUMNS,
        "doc_tokens",
        f"explode(sequence(low, least(low + {shard_pieces}, count) - 1)) AS copy",
    )
    chunks = indexed_items.selectExpr(
        "*", f"explode(sequence(0L, {chunk_count_sql} - 1)) AS piece"
    ).selectExpr(
        *_METADATA_COLUMNS,
        f"piece * {capacity} AS token_start",
        f"least(doc_tokens - piece * {capacity}, {capacity}) AS n_tokens",
        f"xxhash64({', '.join(_METADATA_COLUMNS)}, doc_tokens, copy, piece) AS lot",
    )
    schema = (
        StructType([*chunks.drop("lot").schema])
        .add("sequence_id", "long")
        .add("sequence_offset", "long")
    )
    sharded_chunks = chunks.withColumn(
        "shard", expr(f"pmod(lot, {metrics['pieces'] // shard_pieces + 1})")
    )
    return sharded_chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )


def _pack_shard(chunks: pa.Table, capacity: int) -> pa.Table:
    chunks = chunks.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
    is_empty = chunks["n_tokens"].to_numpy() == 0
    non_empty_chunks = chunks.filter(~is_empty)
    assignments = np.zeros((chunks.num_rows, 2), np.int64)
    non_empty_assignments = best_fit(
        *(
            non_empty_chunks[name].to_pylist()
            for name in ("n_tokens", "source", "cluster")
        ),
        capacity,
    )
    assignments[~is_empty] = np.reshape(non_empty_assignments, (-1, 2))
    return (
        chunks.drop_columns(["lot", "shard"])
        .append_column(
            "sequence_id",
            pa.array(
                chunks["shard"].to_numpy() << 24 | assignments[:, 0], mask=is_empty
            ),
        )
        .append_column("sequence_offset", pa.array(assignments[:, 1], mask=is_empty))
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign chunks to bins in input order and return the (bin id, offset) of each.

    Open bins are sorted by remaining capacity, then by creation order, and track their sources and clusters in two
    bitmasks. The search starts at the first bin with enough capacity and stops at the first without a conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    assignments, num_bins = [], 0
    for size, source_bit, cluster_bit in zip(sizes, _bits(sources), _bits(clusters)):
        for index in range(bisect.bisect_left(open_bins, (size,)), len(open_bins)):
            remaining_capacity, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining_capacity = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        assignments.append((bin_id, capacity - remaining_capacity))
        if remaining_capacity > size:
            bisect.insort(
                open_bins,
                (
                    remaining_capacity - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return assignments


def _bits(values: Sequence[Hashable]) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    mask_by_value = {
        value: 1 << index for index, value in enumerate(dict.fromkeys(values))
    } | {None: 0}
    return [mask_by_value[value] for value in values]
