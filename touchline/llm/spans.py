"""Column expressions that locate and replace text spans in roughly linear time.

A span is a struct whose first fields are `start` and an exclusive `stop`, both zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Indexing UTF-8 by code point scans from the start, so substrings are taken from blocks of 2^8 code points.
_BLOCK_BITS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` and its nested lambdas reference it."""
    return transform(array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running totals or maxima of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            scan_step,
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a `value`. `pattern` must not allow empty matches."""

    def build_span(value: Column, stop: Column) -> Column:
        return struct(
            (stop - F.length(value)).alias("start"),
            stop.alias("stop"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(matches, prefix_scan(lengths), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text before, between and after spans sorted by start. The gap between overlapping spans is empty."""

    def extract_substring(blocks: Column, start: Column, stop: Column) -> Column:
        length = greatest(stop, start) - start
        covering_blocks = F.slice(
            blocks,
            shiftright(start, _BLOCK_BITS) + 1,
            shiftright(length, _BLOCK_BITS) + 2,
        )
        return substring(
            concat_ws("", covering_blocks), start % 2**_BLOCK_BITS + 1, length
        )

    starts = _running_max_stop(spans)
    stops = array_append(spans["start"], F.length(text))
    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{2**_BLOCK_BITS}}}+"), 0),
        lambda blocks: zip_with(
            starts, stops, lambda start, stop: extract_substring(blocks, start, stop)
        ),
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace the given spans in the text. Spans must be sorted by start.

    Args:
        replacement: Returns the replacement text, given a span and the number of its code points not covered by
            earlier spans. Fully covered spans are skipped.
    """

    def replace_span(span: Column, covered_until: Column) -> Column:
        uncovered_length = span["stop"] - greatest(span["start"], covered_until)
        return when(uncovered_length > 0, replacement(span, uncovered_length))

    replacements = zip_with(spans, _running_max_stop(spans), replace_span)
    parts = zip_with(
        split_around_spans(text, spans),
        replacements,
        lambda gap, new_text: concat_ws("", gap, new_text),
    )
    return when(size(spans) > 0, concat_ws("", parts)).otherwise(text)


def _running_max_stop(spans: Column) -> Column:
    """Return the maximum `stop` of the spans preceding each span, followed by the overall maximum."""
    return array_prepend(prefix_scan(spans["stop"], greatest), 0)
