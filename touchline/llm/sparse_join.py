"""Joins between documents and a side table that matches few of them, avoiding a shuffle of the unmatched documents.

A small side table is broadcast. For a larger one, a Bloom filter of its join keys is broadcast instead, and only rows
that pass the filter are shuffled (Mackert and Lohman 1986). The filter is a blocked Bloom filter (Putze et al. 2007):
a table of 64-bit words in which each key maps to three bits of one word, so it can be built and probed with DataFrame
functions. Its size is also capped by the broadcast limit. If there are too many keys for the filter to be selective,
all rows are shuffled. Every strategy produces the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.sql import to_columns
from touchline.llm.corpus import (
    Materialiser,
    get_broadcast_limit,
    materialise_side_table_with_stats,
)
from touchline.operators.joins import lookup, union_all
from touchline.sources.scratch import materialize

# These load factors give false positive rates of about 1% and 16%, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16


class SparseTable:
    """A materialised side table that matches few rows of a large table. The join `key` column holds a 64-bit hash."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        numbers: str | None = None,
        keep: Materialiser = materialize,
    ):
        self._key = key
        self._table, stats = materialise_side_table_with_stats(rows, numbers, keep)
        broadcast_limit = get_broadcast_limit(rows.sparkSession)
        num_words = min(stats["rows"] // _KEYS_PER_WORD + 1, broadcast_limit // 2)
        word_index_sql = f"shiftrightunsigned({key}, 18) % {num_words}"
        bit_mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        self._passes = expr(
            f"{word_index_sql} = _word AND (({bit_mask_sql}) & ~_bits) = 0"
        )
        self._filter = None
        if (
            stats["numbers"] >= broadcast_limit
            and stats["rows"] < _MOST_KEYS_PER_WORD * num_words
        ):
            bloom_filter = self._table.groupBy(*to_columns(_word=word_index_sql)).agg(
                *to_columns(_bits=f"bit_or({bit_mask_sql})")
            )
            self._filter = keep(bloom_filter).hint("broadcast")

    def joined_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to this table using `lookup`. Left and anti joins may scan `rows` twice."""
        if self._filter is None:
            return lookup(rows, self._table, self._key, how)
        joined = lookup(
            rows.join(self._filter, self._passes, "semi"), self._table, self._key, how
        )
        if how in ("inner", "semi"):
            return joined
        return union_all([joined, rows.join(self._filter, self._passes, "anti")])
