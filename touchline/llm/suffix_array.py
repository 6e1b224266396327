"""Suffix array construction within a single task, using bucket-pointer refinement (Schürmann and Stoye 2005)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.batches import run_start_mask, eight_byte_view

_GRAM_BYTES = 8

# Buckets are refined in batches of roughly this many suffixes.
_SUFFIXES_PER_STEP = 1 << 14


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of a byte array, sorted by at least the first `depth` bytes of each suffix.

    Suffixes are first bucketed by their leading q-gram, and each holds a pointer to the start of its bucket. A bucket
    whose suffixes share their first `offset` bytes is refined by sorting on the pointers of the suffixes `offset`
    bytes later. Pointers are updated immediately, so later buckets benefit from earlier refinements.
    """
    grams = eight_byte_view(text, ">").astype(np.uint64)
    buckets = _SuffixBuckets(np.argsort(grams), depth)
    buckets.refine(
        buckets.split(np.arange(len(text)), grams[buckets.order]), _GRAM_BYTES
    )
    return buckets.order


class _SuffixBuckets:
    """A partially sorted suffix array. A slot is an index into `order`; pointers past the end of the text are 0."""

    def __init__(self, order: np.ndarray, depth: int):
        self.order = order
        self._depth = depth
        self._pointers = np.zeros(len(order) + depth, np.int64)

    def split(self, slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create one bucket per run of equal keys, and return the slots of buckets with more than one suffix."""
        is_bucket_start = run_start_mask(sorted_keys)
        self._pointers[self.order[slots]] = 1 + np.maximum.accumulate(
            slots * is_bucket_start
        )
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine(self, slots: np.ndarray, offset: int) -> None:
        """Sort buckets to the full depth. `slots` must cover whole buckets, each sharing an `offset`-byte prefix."""
        if offset >= self._depth or not len(slots):
            return
        bucket_starts = np.flatnonzero(
            run_start_mask(self._pointers[self.order[slots]])
        )
        tied_slots = []
        for batch_slots in np.split(
            slots,
            bucket_starts[run_start_mask(bucket_starts // _SUFFIXES_PER_STEP)][1:],
        ):
            suffixes = self.order[batch_slots]
            keys = self._pointers[suffixes] << 32 | self._pointers[suffixes + offset]
            sort_indices = np.argsort(keys)
            self.order[batch_slots] = suffixes[sort_indices]
            tied_slots.append(self.split(batch_slots, keys[sort_indices]))
        self.refine(np.concatenate(tied_slots), 2 * offset)


def flag_repeated_windows(
    text: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the `is_window` positions whose `width` bytes also occur at another such position."""
    order = sort_suffixes(text, width)
    starts = order[is_window[order]]
    is_repeated = np.zeros(len(text), bool)
    for batch_offset in range(0, len(starts) - 1, _SUFFIXES_PER_STEP):
        positions = starts[batch_offset : batch_offset + _SUFFIXES_PER_STEP + 1]
        windows = sliding_window_view(text, width)[positions]
        equals_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[positions[1:][equals_next]] = is_repeated[
            positions[:-1][equals_next]
        ] = True
    return is_repeated
