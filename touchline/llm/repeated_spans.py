"""Exact substring deduplication of a corpus using suffix arrays (based on Lee et al. 2022).

A window is the `min_bytes` bytes starting at a given position. A single suffix array over all windows would be many
times larger than the corpus, so the work is partitioned by content instead:

1. Bucket each window by its anchor (minimizer): its q-gram with the smallest hash. Equal windows have equal anchors,
   and adjacent windows usually share one. If an anchor occurs only once, its windows are unique and need no further
   comparison. This eliminates most of the text.
2. Split the remaining text into chunks, one per run of windows with the same anchor. Identical chunks are
   deduplicated before the shuffle; all of their windows are repeated.
3. Send the distinct chunks of each bucket to one task, where a suffix array makes equal windows adjacent.

Hashes are only used for bucketing. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod

from touchline.functions.sql import to_columns
from touchline.llm.batches import (
    TEXT_BYTES,
    byte_view,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_signed,
    iter_slices,
    find_true_runs,
)
from touchline.llm.corpus import (
    ROW_KEY,
    get_shuffle_partitions,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from touchline.llm.singletons import Columns, find_unique_occurrences
from touchline.llm.suffix_array import flag_repeated_windows
from touchline.operators.joins import find_skewed_keys, lookup
from touchline.sources.scratch import materialize, materialize_with_metrics

_RANGE_SCHEMA = "row_key long, start int, stop int"
_TO_RANGE_LAMBDA = "(start, stop) -> named_struct('start', start, 'stop', stop)"

# Maximum windows per segment. Long texts are split into overlapping segments to bound task memory.
_SEGMENT_WINDOWS = 1 << 16
_CHUNKS_PER_SUFFIX_ARRAY = 2048


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Every row is returned with `n_bytes`, its maximal `removed_spans` (`start` and exclusive
    `stop`, as UTF-8 byte offsets) and the remaining `kept_bytes`. `kept_bytes` is binary because a span boundary may
    fall inside a multi-byte character.

    Null text is treated as empty. Duplicate rows count as repeats, and `doc_id` is ignored. Other columns pass
    through unless their names collide with an output column. Long texts are never truncated, and empty input
    produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    texts = docs.selectExpr(ROW_KEY, f"{TEXT_BYTES} AS text")
    gaps_sql = _uncovered_ranges_sql(min_bytes)
    tail_bytes = min_bytes - 1
    with workspace(docs.sparkSession) as materialize_result:
        unique_anchor_ranges = materialize(
            _merge_ranges(_find_unique_anchor_windows(texts, min_bytes))
        )
        # Extract the substrings before exploding so that each row does not carry a copy of the full text.
        substring_sql = (
            f"substring(text, gap.start + 1, gap.stop - gap.start + {tail_bytes})"
        )
        candidates_sql = f"inline(transform({gaps_sql}, gap -> struct(gap.start, {substring_sql}))) AS (start, text)"
        candidates = lookup(texts, unique_anchor_ranges, "row_key", "left").selectExpr(
            "row_key", candidates_sql
        )
        verified_ranges = _find_unique_windows(
            materialize(_split_into_segments(candidates, min_bytes)), min_bytes
        )
        unique_ranges = materialize_result(
            _merge_ranges(
                verified_ranges.union(
                    unique_anchor_ranges.selectExpr(
                        "row_key", "inline(arrays_zip(starts, stops))"
                    )
                )
            )
        )

    rows = lookup(
        wrap_rows(docs, ROW_KEY), unique_ranges, "row_key", "left"
    ).withColumn("text", col("row.text"))
    rows = rows.withColumn("text", expr(TEXT_BYTES)).withColumn(
        "repeats", expr(gaps_sql)
    )
    # A run of repeated windows extends to the end of its last window, so merge runs whose bytes overlap or touch.
    first_runs_sql = f"filter(repeats, (run, n) -> n = 0 OR run.start > repeats[n - 1].stop + {tail_bytes})"
    last_runs_sql = f"filter(repeats, (run, n) -> n = size(repeats) - 1 OR repeats[n + 1].start > run.stop + {tail_bytes})"
    spans = rows.selectExpr(
        "row",
        "text",
        f"{first_runs_sql}.start AS starts",
        f"transform({last_runs_sql}, run -> run.stop + {tail_bytes}) AS stops",
    )
    slice_lambda = "(low, high) -> string(substring(text, low + 1, high - low))"
    kept_parts_sql = f"zip_with(array_prepend(stops, 0), array_append(starts, length(text)), {slice_lambda})"
    return unwrap_rows(
        spans,
        n_bytes=expr("bigint(length(text))"),
        removed_spans=expr(f"zip_with(starts, stops, {_TO_RANGE_LAMBDA})"),
        kept_bytes=expr(f"binary(array_join({kept_parts_sql}, ''))"),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent window ranges into sorted `starts` and `stops` arrays per row. Input ranges must be disjoint."""
    bounds = ranges.groupBy("row_key").agg(
        *to_columns(lows="collect_list(start)", highs="collect_list(stop)")
    )
    return bounds.selectExpr(
        "row_key",
        "sort_array(array_except(lows, highs)) AS starts",
        "sort_array(array_except(highs, lows)) AS stops",
    )


def _uncovered_ranges_sql(width: int) -> str:
    """Build SQL for the window ranges of `text` not covered by its `_merge_ranges` output, which may be null."""
    starts_sql = "array_prepend(coalesce(stops, array()), 0)"
    stops_sql = f"array_append(coalesce(starts, array()), greatest(length(text) - {width - 1}, 0))"
    return f"zip_with(array_except({starts_sql}, {stops_sql}), array_except({stops_sql}, {starts_sql}), {_TO_RANGE_LAMBDA})"


def _split_into_segments(texts: DataFrame, width: int) -> DataFrame:
    """Split (`row_key`, `start`, `text`) rows into segments of bounded length. Each text needs at least one window."""
    exploded = texts.withColumn(
        "shift",
        expr(f"explode(sequence(0, length(text) - {width}, {_SEGMENT_WINDOWS}))"),
    )
    segment_sql = f"substring(text, shift + 1, {_SEGMENT_WINDOWS + width - 1})"
    return exploded.selectExpr(
        "row_key", "start + shift AS start", f"{segment_sql} AS text"
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, as parallel arrays of anchor hash, segment, first window and window count."""

    anchor: np.ndarray
    segment: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def _choose_anchor_length(width: int) -> int:
    """Return a power of two near `width` / 3: long enough to be rare, short enough to be shared by many windows."""
    return 1 << (max(width // 3, 2).bit_length() - 1)


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> _AnchorRuns:
    hashes, gram_length = data.astype(np.uint64), 1
    for multiplier in (
        mix64(np.arange(_choose_anchor_length(width).bit_length() - 1, dtype=np.uint64))
        | 1
    ):
        hashes = (
            hashes[:-gram_length] * multiplier + hashes[gram_length:]
        ) * multiplier
        gram_length = 2 * gram_length

    # Pack the position into the low 32 bits so the sliding minimum breaks ties by taking the leftmost hash.
    grams_per_window = width - gram_length + 1
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    grams_compared = 1
    while grams_compared < grams_per_window:
        step = min(grams_compared, grams_per_window - grams_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        grams_compared = grams_compared + step

    is_run_start = run_start_mask(minima)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(run_starts[1:], len(minima)),
            offsets[segment_indices + 1] - width + 1,
        )
        - run_starts
    )
    has_windows = window_counts > 0
    anchors = mix64(hashes[minima[run_starts[has_windows]] & 0xFFFFFFFF])
    return _AnchorRuns(
        anchors,
        segment_indices[has_windows],
        run_starts[has_windows],
        window_counts[has_windows],
    )


def _resolve_row_positions(
    segments: pa.RecordBatch | pa.Table,
    offsets: np.ndarray,
    segment_indices: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    """Map positions in the concatenated segments to their source `row_key` and `start` offset within that row."""
    start = (
        segments["start"].to_numpy()[segment_indices]
        + positions
        - offsets[segment_indices]
    )
    return {
        "row_key": segments["row_key"].to_numpy()[segment_indices],
        "start": start.astype(np.int32),
    }


def _find_unique_anchor_windows(texts: DataFrame, width: int) -> DataFrame:
    def extract_anchors(segments: pa.RecordBatch) -> Columns:
        data, offsets = byte_view(segments["text"])
        runs = _find_anchor_runs(data, offsets, width)
        positions = _resolve_row_positions(segments, offsets, runs.segment, runs.first)
        return {
            "hash": runs.anchor,
            **positions,
            "stop": positions["start"] + runs.windows.astype(np.int32),
        }

    eligible_texts = texts.withColumn("start", lit(0)).filter(
        f"length(text) >= {width}"
    )
    estimated_count = (
        2
        * (eligible_texts.agg(F.sum(length("text"))).first()[0] or 0)
        // (width - _choose_anchor_length(width) + 2)
    )
    payload_types = {"row_key": "long", "start": "int", "stop": "int"}
    return find_unique_occurrences(
        _split_into_segments(eligible_texts, width),
        extract_anchors,
        payload_types,
        estimated_count,
        dict,
        _RANGE_SCHEMA,
    )


def _find_unique_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return the ranges of windows that occur exactly once across the segments."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _split_into_anchor_chunks(batch[row_slice], width)

    # Only a chunk with no duplicates can contain unique windows, so one position per chunk is enough.
    chunks, metrics = materialize_with_metrics(
        segments.mapInArrow(
            chunk_batches, "anchor long, text binary, row_key long, start int"
        )
        .groupBy("anchor", "text")
        .agg(
            *to_columns(copies="count(*)", row_key="min(row_key)", start="min(start)")
        ),
        "count(*) AS pieces",
    )
    hot_anchors = find_skewed_keys(chunks, ["anchor"]).select("anchor")
    num_suffix_arrays = metrics[
        "pieces"
    ] // _CHUNKS_PER_SUFFIX_ARRAY + get_shuffle_partitions(chunks)
    non_skewed_ranges = (
        lookup(chunks, hot_anchors, "anchor", "anti")
        .withColumn("suffix_array", pmod("anchor", lit(num_suffix_arrays)))
        .groupBy("suffix_array")
        .applyInArrow(
            lambda group: _find_unique_windows_in_chunks(group, width), _RANGE_SCHEMA
        )
    )
    return non_skewed_ranges.union(
        _find_unique_windows_in_hot_chunks(
            lookup(chunks, hot_anchors, "anchor", "semi"), width
        )
    )


def _split_into_anchor_chunks(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, offsets = byte_view(segments["text"])
    runs = _find_anchor_runs(data, offsets, width)
    # In periodic text the anchor position changes every period. Merge these runs, up to about one window in length.
    first_runs = np.flatnonzero(
        run_start_mask(runs.anchor)
        | run_start_mask(runs.segment)
        | run_start_mask(runs.first // width)
    )
    lengths = np.add.reduceat(runs.windows, first_runs) + width - 1
    buffers = [
        lengths_to_offsets(lengths).astype(np.int32),
        data[concat_ranges(runs.first[first_runs], lengths)],
    ]
    text = pa.Array.from_buffers(
        pa.binary(), len(first_runs), [None, *map(pa.py_buffer, buffers)]
    )
    positions = _resolve_row_positions(
        segments, offsets, runs.segment[first_runs], runs.first[first_runs]
    )
    return pa.record_batch(
        {"anchor": to_signed(runs.anchor[first_runs]), "text": text, **positions}
    )


def _find_unique_windows_in_chunks(chunks: pa.Table, width: int) -> pa.Table:
    anchors = chunks["anchor"].to_numpy()
    chunks = chunks.filter(np.isin(anchors, anchors[chunks["copies"].to_numpy() == 1]))
    data, offsets = byte_view(chunks["text"].combine_chunks())
    window_counts = np.diff(offsets) - width + 1
    is_singleton = chunks["copies"].to_numpy() == 1

    is_window = np.zeros(len(data), bool)
    may_be_unique = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], window_counts)] = True
    may_be_unique[
        concat_ranges(offsets[:-1][is_singleton], window_counts[is_singleton])
    ] = True
    starts, stops = find_true_runs(
        may_be_unique & ~flag_repeated_windows(data, is_window, width)
    )
    positions = _resolve_row_positions(
        chunks, offsets, np.searchsorted(offsets, starts, "right") - 1, starts
    )
    return pa.table(
        {**positions, "stop": positions["start"] + (stops - starts).astype(np.int32)}
    )


def _find_unique_windows_in_hot_chunks(chunks: DataFrame, width: int) -> DataFrame:
    """Find unique windows for skewed anchors, which have too many distinct chunks for one task.

    This happens, for example, at the edges of a very common passage. Grouping by each window's full bytes spreads
    the work across tasks and needs no suffix array.
    """
    windows = chunks.selectExpr(
        "*", f"explode(sequence(0, length(text) - {width})) AS shift"
    )
    return (
        windows.groupBy(expr(f"substring(text, shift + 1, {width})"))
        .agg(
            *to_columns(
                copies="sum(copies)", row_key="min(row_key)", start="min(start + shift)"
            )
        )
        .filter("copies = 1")
        .selectExpr("row_key", "start", "start + 1 AS stop")
    )
