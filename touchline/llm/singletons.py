"""Detection of hashes that occur exactly once in a corpus with tens of hashes per kilobyte of text.

Shuffling one row per hash would cost more than shuffling the text itself, so each task packs its hashes into one row
per hash range. Hashes seen once in a batch carry their payload columns; repeated hashes are sent without a payload.
Each hash is shuffled at most once per batch, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.batches import run_start_mask, to_list_array, iter_slices
from touchline.llm.corpus import get_shuffle_partitions

Columns = dict[str, np.ndarray]

_HASHES_PER_RANGE = 1 << 19
_RANGES_PER_PARTITION = 4
_MIN_RANGES = 256


def find_unique_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Columns],
    payload_types: dict[str, str],
    estimated_count: int,
    summarise: Callable[[Columns], Columns],
    summary_schema: str,
) -> DataFrame:
    """Find and summarise the occurrences whose hash appears exactly once.

    Args:
        texts: Rows with a non-null `text`.
        extract_occurrences: Returns the unsigned `hash` and the payload columns of each occurrence in a batch.
        payload_types: Mapping of payload column names to SQL types.
        estimated_count: Approximate number of occurrences. Determines the number of ranges, which bounds task memory.
        summarise: Converts the payload columns of a group of unique occurrences into rows of `summary_schema`.
    """
    num_ranges = max(
        _RANGES_PER_PARTITION * get_shuffle_partitions(texts),
        estimated_count // _HASHES_PER_RANGE,
        _MIN_RANGES,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                extract_occurrences(batch[row_slice])
                for row_slice in iter_slices(batch["text"])
            ]
            occurrences = {
                name: np.concatenate([part.pop(name) for part in parts])
                for name in ("hash", *payload_types)
            }
            yield _pack_by_hash_range(occurrences, num_ranges)

    def summarise_unique(packed_rows: pa.Table) -> pa.Table:
        occurrences = {
            name: pc.list_flatten(packed_rows[name]).to_numpy()
            for name in ("repeated", "hash", *payload_types)
        }
        unique_indices, _ = _split_unique_and_repeated(
            np.concatenate([occurrences["hash"], occurrences["repeated"]])
        )
        unique_indices = unique_indices[unique_indices < len(occurrences["hash"])]
        return pa.table(
            summarise(
                {name: occurrences[name][unique_indices] for name in payload_types}
            )
        )

    column_types = {"repeated": "long", "hash": "long", **payload_types}
    schema = ", ".join(
        [
            "range long",
            *(f"{name} array<{sql_type}>" for name, sql_type in column_types.items()),
        ]
    )
    return (
        texts.mapInArrow(pack_batches, schema)
        .groupBy("range")
        .applyInArrow(summarise_unique, summary_schema)
    )


def _split_unique_and_repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes that occur once, and one index per repeated hash, both sorted by hash value."""
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    is_last = np.roll(is_first, -1)
    return order[is_first & is_last], order[is_first & ~is_last]


def _pack_by_hash_range(occurrences: Columns, num_ranges: int) -> pa.RecordBatch:
    unique_indices, repeated_indices = _split_unique_and_repeated(occurrences["hash"])
    range_ids = ((occurrences["hash"] >> 32) * np.uint64(num_ranges) >> 32).view(
        np.int64
    )
    non_empty_ranges = np.flatnonzero(np.bincount(range_ids))

    def group_by_range(values: np.ndarray, indices: np.ndarray) -> pa.Array:
        return to_list_array(
            values[indices],
            np.append(
                0, np.searchsorted(range_ids[indices], non_empty_ranges, "right")
            ),
        )

    packed_columns = {
        name: group_by_range(values, unique_indices)
        for name, values in occurrences.items()
    }
    return pa.record_batch(
        {
            "range": non_empty_ranges,
            "repeated": group_by_range(occurrences["hash"], repeated_indices),
            **packed_columns,
        }
    )
