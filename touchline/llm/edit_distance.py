"""Edit distance threshold checks that use cheap bounds to skip the quadratic computation where possible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    when,
    zip_with,
)

from touchline.llm.spans import let

# Number of words to look ahead to realign after a mismatch. The window grows by this much per unmatched word, so the
# nearest match is preferred, even in periodic text, while distant matches remain reachable.
_LOOK_AHEAD = 4

# Number of words to advance in one step while the lines match.
_STRIDE = 12

# Differing spans longer than this many characters are costed as a full rewrite.
_SHORT_DIFF_THRESHOLD = 200

# For lines with at least this many characters, counting character frequencies is far cheaper than the edit distance.
_LONG_LINE_THRESHOLD = 4096


def within_edits(line: Column, other: Column, allowance: Column) -> Column:
    """Check whether the Levenshtein distance is at most `allowance`. The result is exact.

    Any alignment gives an upper bound on the distance, and a greedy one resolves most near-duplicates in linear
    time. Character frequencies give a lower bound. The full distance is computed only for the remaining pairs.
    """
    distance = call_function("levenshtein", line, other, allowance)
    exceeds_allowance = (length(line) >= _LONG_LINE_THRESHOLD) & (
        _edit_distance_lower_bound(line, other) > allowance
    )
    return (
        when(exceeds_allowance, False)
        .when(words_align(line, other, allowance), True)
        .otherwise(distance >= 0)
    )


def words_align(line: Column, other: Column, allowance: Column) -> Column:
    """Check whether a positional or greedy word alignment costs at most `allowance`.

    Accepts most pairs that satisfy `within_edits`, with no false positives.
    """

    def check_alignment(left_words: Column, right_words: Column) -> Column:
        aligns_by_position = _positional_edit_cost(left_words, right_words) <= allowance
        return when(aligns_by_position, True).otherwise(
            _greedy_edit_cost(left_words, right_words) <= allowance
        )

    return let(
        split(line, " "),
        lambda left: let(split(other, " "), lambda right: check_alignment(left, right)),
    )


def _edit_distance_lower_bound(line: Column, other: Column) -> Column:
    """Return the bag distance: the number of characters in the longer line unmatched in the shorter, ignoring order."""

    def count_shared(character: Column) -> Column:
        byte_counts = (
            octet_length(text) - octet_length(replace(text, character))
            for text in (line, other)
        )
        return (least(*byte_counts) / octet_length(character)).cast("int")

    max_length = greatest(length(line), length(other))
    characters = array_remove(array_distinct(split(line, "")), "")
    return aggregate(
        characters, max_length, lambda acc, character: acc - count_shared(character)
    )


def _positional_edit_cost(left_words: Column, right_words: Column) -> Column:
    """Sum the edit costs of words paired by position. An unpaired word costs its length plus one for the space."""

    def compute_word_cost(left: Column, right: Column) -> Column:
        paired_cost = when(left == right, 0).when(
            left != right, _edit_distance_upper_bound(left, right)
        )
        return paired_cost.otherwise(length(coalesce(left, right)) + 1)

    return aggregate(
        zip_with(left_words, right_words, compute_word_cost),
        lit(0),
        lambda acc, cost: acc + cost,
    )


def _greedy_edit_cost(left_words: Column, right_words: Column) -> Column:
    """Greedily match equal words in order and sum the edit costs of the gaps between matches."""
    zero = lit(0)

    def make_state(consumed: Column, unmatched: Column, edits: Column) -> Column:
        """Build the accumulator: right words consumed, left words since the last match, and cost up to that match."""
        return struct(
            consumed.alias("taken"), unmatched.alias("unmatched"), edits.alias("edits")
        )

    def peek_right(state: Column, num_words: Column) -> Column:
        return F.slice(right_words, state.taken + 1, num_words)

    def compute_prefix_cost(state: Column, i: Column, num_skipped: Column) -> Column:
        """Return the cost up to left word `i` when `num_skipped` right words are skipped."""
        return state.edits + _word_edit_upper_bound(
            F.slice(left_words, i - state.unmatched + 1, state.unmatched),
            peek_right(state, num_skipped),
        )

    def advance_word(state: Column, i: Column) -> Column:
        def try_realign(offset: Column) -> Column:
            # After a mismatch, a single matching word may be coincidental, so require the next word to match too.
            is_match = (offset >= 0) & get(
                right_words, state.taken + offset + 1
            ).eqNullSafe(get(left_words, i + 1))
            matched_state = make_state(
                state.taken + offset + 1, zero, compute_prefix_cost(state, i, offset)
            )
            return when(is_match, matched_state).otherwise(
                make_state(state.taken, state.unmatched + 1, state.edits)
            )

        is_aligned = (state.unmatched == 0) & (
            get(right_words, state.taken) == left_words[i]
        )
        nearest_offset = (
            array_position(
                peek_right(state, (state.unmatched + 1) * _LOOK_AHEAD), left_words[i]
            ).cast("int")
            - 1
        )
        return when(
            is_aligned, make_state(state.taken + 1, zero, state.edits)
        ).otherwise(let(nearest_offset, try_realign))

    def advance_stride(state: Column, start: Column) -> Column:
        num_words = least(size(left_words) - start, lit(_STRIDE))
        is_aligned = (state.unmatched == 0) & (
            peek_right(state, num_words) == F.slice(left_words, start + 1, num_words)
        )
        fallback_state = aggregate(
            sequence(start, start + num_words - 1), state, advance_word
        )
        return when(
            is_aligned, make_state(state.taken + num_words, zero, state.edits)
        ).otherwise(fallback_state)

    stride_starts = sequence(zero, size(left_words) - 1, lit(_STRIDE))
    initial_state = make_state(zero, zero, zero)
    return aggregate(
        stride_starts,
        initial_state,
        advance_stride,
        lambda state: compute_prefix_cost(state, size(left_words), size(right_words)),
    )


def _word_edit_upper_bound(*word_arrays: Column) -> Column:
    """Return an upper bound on the edit distance between two word arrays, with a space after each word."""
    texts = array(*(concat_ws(" ", words, lit("")) for words in word_arrays))
    return let(texts, lambda pair: _edit_distance_upper_bound(pair[0], pair[1]))


def _edit_distance_upper_bound(text: Column, other: Column) -> Column:
    """Return the exact edit distance for short texts, otherwise the longer text's length as an upper bound."""
    max_length = greatest(length(text), length(other))
    return when(
        max_length <= _SHORT_DIFF_THRESHOLD, levenshtein(text, other)
    ).otherwise(max_length)
