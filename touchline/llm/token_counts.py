"""Exact token counts for a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from touchline.llm.batches import TEXT_BYTES, byte_view, lengths_to_offsets, iter_slices

# Pre-tokenisation regex. BPE merges never cross the boundaries between its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
_SLICE_BYTES = 1 << 22
_WORD_CACHE_SIZE = 1 << 20


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a local tiktoken file, by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_RANK_FILE)
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(rank_file: str | None = None) -> Column:
    """Count the tokens in `text` (0 if null). The vocabulary is read on the driver and serialised with the UDF."""
    ranks = read_ranks(rank_file)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(build_encoding(ranks))
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        cache.of_texts(texts[rows])
                        for rows in iter_slices(texts, _SLICE_BYTES)
                    ]
                )
            )

    return arrow_udf(count_tokens, "long")(expr(TEXT_BYTES))


class _TokenCountCache(dict):
    """Cache of token counts by word. Words recur, so encoding each only once is several times faster."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._encode = encoding.encode_ordinary

    def __missing__(self, word: bytes) -> int:
        count = self[word] = len(self._encode(word.decode(errors="replace")))
        return count

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        data, offsets = byte_view(texts)
        # Splitting at a space adjacent to a visible ASCII character is safe: SPLIT_PATTERN always starts a match there.
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        counts = np.fromiter(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                np.searchsorted(splits, offsets)
            ]
        )
