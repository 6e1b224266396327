"""Language-agnostic text statistics that distinguish prose from lists, symbol noise, all-caps text and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from touchline.llm.batches import (
    CAPITAL,
    DIGIT,
    MARK,
    SYMBOL,
    run_start_mask,
    decode_characters,
    to_list_array,
    offsets_to_segment_ids,
    apply_text_udf,
    find_true_runs,
    window_hashes,
)

STATISTICS = (
    "log_length",
    "log_line_length",
    "log_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
)

_PUNCTUATION = ".,;:?'\"()-"
_SHORT_WORD, _LONG_WORD = 3, 10


def text_statistics() -> Column:
    """Compute the `STATISTICS` of the `text` column as an array. All values are 0 for null or empty text."""
    return apply_text_udf(_compute_statistics, "array<double>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    chars = decode_characters(texts)
    starts, ends = find_true_runs(chars.kinds >= MARK)
    word_offsets = np.searchsorted(starts, chars.offsets)
    text_ids = offsets_to_segment_ids(word_offsets)
    lengths = np.diff(chars.offsets) - 1
    char_counts = np.maximum(lengths, 1)
    word_counts = np.maximum(np.diff(word_offsets), 1)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), chars.offsets))

    def sum_over_words(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    letter_counts = sum_over_words(ends - starts)
    punctuation_counts = count_chars(
        np.logical_or.reduce([chars.codes == ord(mark) for mark in _PUNCTUATION])
    )
    hashes = chars.hashes(starts, ends)
    repeated_words, top_word_counts = _count_repetitions(hashes, text_ids, len(texts))
    within_text = text_ids[2:] == text_ids[:-2]
    repeated_trigrams, _ = _count_repetitions(
        window_hashes(hashes, 3)[within_text], text_ids[2:][within_text], len(texts)
    )
    stats = {
        "log_length": np.log1p(lengths),
        "log_line_length": np.log1p(
            lengths / (1 + count_chars(chars.codes == ord("\n")))
        ),
        "log_word_length": np.log1p(letter_counts / word_counts),
        "letter_share": letter_counts / char_counts,
        "capital_share": count_chars(chars.kinds == CAPITAL) / char_counts,
        "digit_share": count_chars(chars.kinds == DIGIT) / char_counts,
        "punctuation_share": punctuation_counts / char_counts,
        "symbol_share": (count_chars(chars.kinds == SYMBOL) - punctuation_counts)
        / char_counts,
        "short_word_share": sum_over_words(ends - starts <= _SHORT_WORD) / word_counts,
        "long_word_share": sum_over_words(ends - starts >= _LONG_WORD) / word_counts,
        "repeated_word_share": repeated_words / word_counts,
        "top_word_share": top_word_counts / word_counts,
        "repeated_trigram_share": repeated_trigrams / word_counts,
    }
    matrix = np.column_stack([stats[name] for name in STATISTICS])
    return to_list_array(matrix.ravel(), len(STATISTICS) * np.arange(len(texts) + 1))


def _count_repetitions(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of hashes that duplicate an earlier one and the count of the most frequent hash."""
    keys = np.sort(text_ids << 44 | (hashes >> 20).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_text_ids = keys[run_starts] >> 44
    counts = np.diff(run_starts, append=len(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, counts)
    return np.bincount(run_text_ids, counts - 1, num_texts), max_counts
