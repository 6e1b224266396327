"""Conversion of texts to shingle sets (hashed word n-grams)."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.batches import (
    byte_view,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    find_true_runs,
    window_hashes,
)


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch, stored as a flat array with per-text offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """A hash of each set."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(self.shingles))]
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build the set of `width`-word shingles for each UTF-8 text.

    A text with fewer words yields a single shingle of all its words, if it has any. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    data, offsets = byte_view(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    data += (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    starts, ends = find_true_runs(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    )
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = span_hashes(
        data, starts, ends
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes(word_hashes, width)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for start, stop in itertools.pairwise(shingle_offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[shingle_offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_distinct)
    return ShingleSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, shingle_offsets)
    )
