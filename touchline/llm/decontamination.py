"""Detect benchmark items in documents, including variants with different numbers, names or units.

Documents and items are split into token windows, both verbatim and templated, and joined on the window hash.
Matches at the same relative offset between a document and an item form an alignment. A templated alignment counts
only if its placeholder bindings are consistent: names and units must map one-to-one, so that each entity keeps
its role. Any number matches any other number, since equal values are often coincidental.

A fixed-size Bloom filter built from the benchmark drops nearly all non-matching windows map-side.
An oversized benchmark only raises its false positive rate, letting more windows reach the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from touchline.functions.sql import to_columns
from touchline.llm.batches import TEXT_BYTES, to_signed, iter_slices
from touchline.llm.corpus import (
    ROW_KEY,
    materialise_side_table,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from touchline.llm.sparse_join import SparseTable
from touchline.llm.templates import (
    ENGLISH,
    Canonicaliser,
    Tokens,
    Vocabulary,
    extract_placeholder_bindings,
    windows,
)
from touchline.operators.joins import lookup

# The Bloom filter has 2^19 64-bit words (4 MB). Each window hash selects one word and two bits within it.
_FILTER_WORD_BITS = 19


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for treating overlap with a benchmark item as contamination.

    Attributes:
        window: Number of consecutive tokens that must match.
        min_tokens: Minimum number of item tokens covered by matching windows. Shorter items must match in full.
        shortest_item: Minimum item length in tokens. Shorter items are treated as common phrases and ignored.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    vocabulary: Vocabulary = ENGLISH


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Flag rows `contaminated` by the `benchmark` (`item_id`, `text`) and count the matching items in `n_items`.

    `item_id` is the item with the most `matched_tokens`, with ties broken by smallest id. `reparameterised` is true
    if it appears with different numbers, names or units. For a clean row these are null, 0 and false.

    Null and empty texts never match. Items are deduplicated by text, keeping the smallest id. Duplicate rows get
    the same result. Other columns pass through unless a result column has the same name. Texts are never
    truncated. Empty input gives an empty result, and an empty benchmark leaves every row clean.
    """
    joined_df = _find_contaminated_rows(docs, benchmark, criteria).joined_to(
        wrap_rows(docs, ROW_KEY), "left"
    )
    return unwrap_rows(
        joined_df,
        contaminated=expr("n_items IS NOT NULL"),
        n_items=expr("coalesce(n_items, 0)"),
        item_id=col("item_id"),
        matched_tokens=expr("coalesce(matched_tokens, 0)"),
        reparameterised=expr("coalesce(reparameterised, false)"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    return unwrap_rows(
        _find_contaminated_rows(docs, benchmark, criteria).joined_to(
            wrap_rows(docs, ROW_KEY), "anti"
        )
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> SparseTable:
    """Return one row per contaminated `row_key`."""
    canonicaliser = Canonicaliser(criteria.vocabulary)
    with workspace(docs.sparkSession) as materialise_result:
        index = materialise_side_table(
            _build_benchmark_windows(benchmark, canonicaliser, criteria),
            "9 + size(covered) + size(item_bindings)",
        )
        matches = lookup(
            _find_candidate_windows(docs, index, canonicaliser), index, "hash"
        )
        alignments = matches.groupBy(
            "row_key", "item", "templated", expr("position - covered[0]")
        ).agg(
            *to_columns(
                covered="array_distinct(flatten(collect_set(covered)))",
                exchanges="array_distinct(flatten(collect_set(arrays_zip(item_bindings, bindings))))",
            )
        )
        has_consistent_bindings = " AND ".join(
            f"size(array_distinct(exchanges.{side})) = size(exchanges)"
            for side in ("item_bindings", "bindings")
        )
        coverage_sql = "size(array_distinct(flatten(collect_set(sort_array(covered)) FILTER (WHERE {}))))"
        matched_items = (
            alignments.filter(has_consistent_bindings)
            .groupBy("row_key", "item")
            .agg(
                *to_columns(
                    matched=coverage_sql.format("true"),
                    as_written=coverage_sql.format("NOT templated"),
                )
            )
            .filter(f"matched >= least(item.tokens, {criteria.min_tokens})")
        )
        best_match_expr = "min(struct(-matched AS lack, item.item_id, as_written < matched AS reparameterised))"
        contaminated_rows = matched_items.groupBy("row_key").agg(
            *to_columns(n_items="count(*)", best=best_match_expr)
        )
        columns = (
            "row_key",
            "n_items",
            "best.item_id",
            "-best.lack AS matched_tokens",
            "best.reparameterised",
        )
        return SparseTable(
            contaminated_rows.selectExpr(*columns), "row_key", keep=materialise_result
        )


def _build_benchmark_windows(
    benchmark: DataFrame, canonicaliser: Canonicaliser, criteria: ContaminationCriteria
) -> DataFrame:
    """Return the distinct windows of each `item`, with the token positions they span in `covered`."""
    items = (
        benchmark.groupBy("text")
        .agg(*to_columns(item_id="min(item_id)"))
        .withColumn("row_key", xxhash64("text"))
    )
    widths = range(
        max(min(criteria.shortest_item, criteria.window), 1), criteria.window + 1
    )
    return (
        _explode_windows(
            items, canonicaliser, widths, lambda hashes: np.arange(len(hashes))
        )
        .filter(
            f"width = least(tokens, {criteria.window}) AND tokens >= {criteria.shortest_item}"
        )
        .join(items.select("row_key", "item_id"), "row_key")
        .groupBy(
            *to_columns(
                "hash",
                "templated",
                item="struct(row_key, item_id, tokens)",
                item_bindings="bindings",
            )
        )
        .agg(
            *to_columns(
                width="max(width)",
                covered="sort_array(array_distinct(flatten(collect_list(sequence(position, position + width - 1)))))",
            )
        )
    )


def _find_candidate_windows(
    docs: DataFrame, index: DataFrame, canonicaliser: Canonicaliser
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the benchmark index."""
    widths = [row.width for row in index.select("width").distinct().collect()]
    shift = 64 - _FILTER_WORD_BITS
    bitmask_expr = "bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)))"
    filter_words = index.groupBy(expr(f"shiftrightunsigned(hash, {shift})")).agg(
        expr(bitmask_expr)
    )
    word_indices, bitmasks = (
        column.to_numpy() for column in filter_words.toArrow().columns
    )
    bloom_filter = np.zeros(1 << _FILTER_WORD_BITS, np.uint64)
    bloom_filter[word_indices] = bitmasks.view(np.uint64)

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        word = bloom_filter[to_signed(hashes >> shift)]
        return np.flatnonzero(
            (word >> (hashes & 63)) & (word >> (hashes >> 6 & 63)) & 1 > 0
        )

    candidates = _explode_windows(
        docs.selectExpr(ROW_KEY, "text"), canonicaliser, widths, probe_bloom_filter
    )
    return candidates.select("row_key", "position", "hash", "bindings")


def _explode_windows(
    texts: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Sequence[int],
    select_windows: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per verbatim or templated window whose hash is selected by `select_windows`."""

    def iter_window_batches(
        row_keys: np.ndarray, tokens: Tokens
    ) -> Iterator[pa.RecordBatch]:
        for width in widths:
            for variant in windows(tokens, width):
                starts = select_windows(variant.hashes)
                starts = starts[variant.usable[starts]]
                text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "row_key": row_keys[text_indices],
                        "tokens": np.diff(tokens.offsets)[text_indices],
                        "position": starts - tokens.offsets[text_indices],
                        "width": np.full(len(starts), width),
                        "templated": np.full(len(starts), variant.templated),
                        "hash": to_signed(variant.hashes[starts]),
                        "bindings": extract_placeholder_bindings(
                            tokens, variant, starts
                        ),
                    }
                )

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                window_batches = iter_window_batches(
                    batch["row_key"][row_slice].to_numpy(),
                    canonicaliser.tokens(batch["text"][row_slice]),
                )
                yield from (
                    window_batch
                    for window_batch in window_batches
                    if window_batch.num_rows
                )

    schema = "row_key long, tokens long, position long, width long, templated boolean, hash long, bindings array<long>"
    return texts.selectExpr("row_key", f"{TEXT_BYTES} AS text").mapInArrow(
        explode_partition, schema
    )
