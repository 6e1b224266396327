"""Shared executor-side helpers for flattening text batches into NumPy arrays and computing 64-bit span hashes.

Texts are processed in fixed-size slices, so a task's memory usage depends only on its longest text.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

# Character classes. Letter classes come last so that `kind >= LETTER` matches all of them.
SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = range(7)

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18

# SplitMix64 constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, passing UTF-8 bytes one slice of rows at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, return_type)(expr(TEXT_BYTES))


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices, each holding at most `slice_bytes` plus one text."""
    starts = byte_view(texts)[1][:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // slice_bytes))
    return itertools.starmap(
        slice, itertools.pairwise([*boundaries.tolist(), len(texts)])
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class CharacterBatch(NamedTuple):
    """Concatenated, space-terminated texts stored as lowercase code points, character classes and text offsets."""

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the code points in each [start, end) span."""
        return span_hashes(self.codes.view(np.uint8), 4 * starts, 4 * ends)


def decode_characters(texts: pa.Array, lead: int = 0) -> CharacterBatch:
    """Decode UTF-8 texts, left-padding each with `lead` spaces. Invalid UTF-8 bytes are classified as symbols."""
    decoded = [
        f"{' ' * lead}{text.decode(errors='replace')} " for text in texts.to_pylist()
    ]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    code_counts = np.bincount(codes)
    lowercase = np.zeros(len(code_counts), np.uint32)
    char_classes = np.zeros(len(code_counts), np.uint8)
    for code in np.flatnonzero(code_counts).tolist():
        lowercase[code], char_classes[code] = ord(
            chr(code).lower()[0]
        ), _classify_character(chr(code))
    return CharacterBatch(
        lowercase[codes],
        char_classes[codes],
        lengths_to_offsets([len(text) for text in decoded]),
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        if unicodedata.east_asian_width(character) == "W":
            return IDEOGRAPH
        return CAPITAL if character.istitle() else LETTER
    if character.isdecimal():
        return DIGIT
    if unicodedata.category(character).startswith("M"):
        return MARK
    return SPACE if character.isspace() else SYMBOL


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(to_signed(values))
    )


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64, since Spark integers are signed. Other dtypes are returned unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that each output bit depends on every input bit."""
    mixed = values + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def eight_byte_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span by summing its 8-byte blocks, each mixed with its position."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = (np.repeat(lengths, block_counts) - block_offsets).view(np.uint64)
    blocks = eight_byte_view(data)[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        mix64(blocks + mix64(remaining)), lengths_to_offsets(block_counts)[:-1]
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of `width` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= _GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
