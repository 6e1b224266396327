"""Token n-grams in two forms: literal, and templated with placeholders for numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.batches import (
    CAPITAL,
    DIGIT,
    IDEOGRAPH,
    MARK,
    run_start_mask,
    decode_characters,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_signed,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)


class Vocabulary(NamedTuple):
    """Space-separated, case-insensitive word lists used to assign token roles.

    Attributes:
        numbers: Spelled-out numbers.
        units: Units of measure and currency.
        never_names: Words that are not treated as names even when capitalised, such as question words.
    """

    numbers: str
    units: str
    never_names: str


ENGLISH = Vocabulary(
    numbers="""zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen""",
    units="""mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard
        yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml liter liters
        litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months
        year years cent cents dollar dollars euro euros percent degree degrees mph""",
    never_names="""a an the this that these those i you he she it we they his her its their there what which who when
        where why how if and but or so then in on at for to of by with from after before each every is are was were
        do does did find calculate""",
)


class Tokens(NamedTuple):
    """A tokenised batch: the hash of each lowercased token, its role, and the token offset of each text."""

    values: np.ndarray
    roles: np.ndarray
    offsets: np.ndarray


class Windows(NamedTuple):
    """Literal or templated windows of one width: `hashes` by start position, and a `usable` mask of valid windows."""

    width: int
    templated: bool
    hashes: np.ndarray
    usable: np.ndarray


class Canonicaliser:
    """Tokenises texts into words and numbers, ignoring punctuation, and assigns each token a role.

    A name is a word whose initial capital is not followed by another capital. The rule ignores context, so a passage
    gets the same roles wherever it appears. In East Asian scripts every character is a token.
    """

    def __init__(self, vocabulary: Vocabulary):
        vocab_hashes, _, offsets = _scan(
            pa.array([words.encode() for words in vocabulary])
        )
        # Append the maximum uint64 as a sentinel so that searchsorted always returns an in-bounds index.
        keys = np.append(vocab_hashes, ~np.uint64(0))
        roles = np.append(
            np.repeat([NUMBER, UNIT, LITERAL], np.diff(offsets)), LITERAL
        ).astype(np.uint8)
        self._keys, first_indices = np.unique(keys, return_index=True)
        self._roles = roles[first_indices]
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[self._keys >> 48] = True

    def tokens(self, texts: pa.Array) -> Tokens:
        tokens = _scan(texts)
        candidates = np.flatnonzero(self._may_be_listed[to_signed(tokens.values >> 48)])
        key_indices = np.searchsorted(self._keys, tokens.values[candidates])
        in_vocab = self._keys[key_indices] == tokens.values[candidates]
        tokens.roles[candidates[in_vocab]] = self._roles[key_indices[in_vocab]]
        return tokens


def _scan(texts: pa.Array) -> Tokens:
    chars = decode_characters(texts)
    is_numeric = chars.kinds == DIGIT
    between_digits = np.flatnonzero(is_numeric[:-2] & is_numeric[2:]) + 1
    is_numeric[
        between_digits[np.isin(chars.codes[between_digits], [ord("."), ord(",")])]
    ] = True
    char_classes = (chars.kinds >= MARK) + 2 * is_numeric.view(np.uint8)
    boundaries = np.flatnonzero(
        run_start_mask(char_classes) | (chars.kinds == IDEOGRAPH)
    )
    token_indices = np.flatnonzero(char_classes[boundaries] > 0)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    is_name = (chars.kinds[starts] == CAPITAL) & (chars.kinds[starts + 1] != CAPITAL)
    roles = np.uint8(NUMBER) * is_numeric[starts] + np.uint8(NAME) * is_name
    return Tokens(
        chars.hashes(starts, ends), roles, np.searchsorted(starts, chars.offsets)
    )


def windows(tokens: Tokens, width: int) -> Iterator[Windows]:
    """Yield literal, then templated windows. A usable template has a placeholder and is at least half literal."""
    literal_hashes = window_hashes(tokens.values, width)
    text_ids = offsets_to_segment_ids(tokens.offsets)
    within_text = text_ids[: len(literal_hashes)] == text_ids[width - 1 :]
    yield Windows(width, False, literal_hashes, within_text)

    is_placeholder = tokens.roles != LITERAL
    canonical = tokens.values.copy()
    canonical[is_placeholder] = mix64(tokens.roles[is_placeholder].astype(np.uint64))
    placeholder_prefix_sums = lengths_to_offsets(is_placeholder)
    counts = (
        placeholder_prefix_sums[width:] - placeholder_prefix_sums[: len(literal_hashes)]
    )
    yield Windows(
        width,
        True,
        window_hashes(canonical, width),
        within_text & (counts > 0) & (2 * counts <= width),
    )


def extract_placeholder_bindings(
    tokens: Tokens, ngrams: Windows, starts: np.ndarray
) -> pa.Array:
    """Return the hashes of the names and units replaced by placeholders, in order, for each window in `starts`."""
    positions = starts[:, None] + np.arange(ngrams.width)
    is_bound = (tokens.roles[positions] >= NAME) & ngrams.templated
    return to_list_array(
        tokens.values[positions[is_bound]], lengths_to_offsets(is_bound.sum(axis=1))
    )
