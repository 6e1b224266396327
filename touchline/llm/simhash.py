"""64-bit SimHash (Charikar 2002) of word lists, computed with built-in aggregate functions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import to_columns

# Vote counters for several hash bits are packed into the 52 bits that a double can sum exactly.
NARROW_COUNTERS, WIDE_COUNTERS = 13, 26
_EXACT_BITS = 52


def compute_simhashes(df: DataFrame, counter_bits: int = WIDE_COUNTERS) -> DataFrame:
    """Replace `words` with `simhash`, grouping by all other columns. Rows in a group must have the same words.

    Each distinct word votes with the bits of its hash. Its weight, from 1 to 4, grows with its length to reflect its
    contribution to edit distance. Narrow counters are twice as fast as wide ones and produce the same hash, or null
    if the counters overflow.
    """
    key_columns = [column for column in df.columns if column != "words"]
    votes = df.selectExpr(
        *key_columns, "explode_outer(array_distinct(words)) AS word"
    ).selectExpr(
        *key_columns,
        "xxhash64(word) AS hash",
        "least((octet_length(word) + 2) div 3, 4) AS weight",
    )
    num_counters = _EXACT_BITS // counter_bits
    low_bit_mask = sum(1 << counter * counter_bits for counter in range(num_counters))
    spread_multiplier = sum(
        1 << counter * (counter_bits - 1) for counter in range(num_counters)
    )
    half_range = 2 ** (counter_bits - 1)

    aggregations = {"total": "sum(weight)"}
    majority_exprs = []
    for shift in (*range(counter_bits), *range(_EXACT_BITS, 64, num_counters)):
        # Adding the bias sets a counter's high bit if and only if it holds more than half of the votes.
        majority_bits = f"shiftright(bigint(votes_{shift}) + bias, {counter_bits - 1}) & {low_bit_mask}L"
        if shift < counter_bits:
            # These hash bits are already spaced one counter width apart.
            vote_bits = f"shiftright(hash, {shift}) & {low_bit_mask}L"
        else:
            # The top bits are adjacent. Multiply to spread them across the counters, then gather them with a modulo.
            vote_bits = f"(shiftright(hash, {shift}) & {2**num_counters - 1}) * {spread_multiplier}L & {low_bit_mask}L"
            majority_bits = f"({majority_bits}) % {half_range - 1}"
        aggregations[f"votes_{shift}"] = f"sum(double(({vote_bits}) * weight))"
        majority_exprs.append(f"shiftleft({majority_bits}, {shift})")

    vote_totals = votes.groupBy(*key_columns).agg(*to_columns(**aggregations))
    with_bias = vote_totals.selectExpr(
        "*",
        f"IF(total < {2 * half_range}, ({half_range - 1} - total div 2) * {low_bit_mask}L, NULL) AS bias",
    )
    return with_bias.selectExpr(
        *key_columns, f"IF(bias IS NULL, NULL, {' | '.join(majority_exprs)}) AS simhash"
    )
