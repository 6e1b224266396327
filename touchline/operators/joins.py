"""Joins and unions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.operators.limits import (
    broadcast_rows,
    large_group_rows,
    compute_partition_count,
)
from touchline.sources.scratch import checkpoint, materialize_with_metrics


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    provided: str = "true",
) -> DataFrame:
    """Equi-join `rows` to `table`, allowing for `rows` being skewed on a join key such as one season or team.

    No broadcast hint is added, because every table grows with the data. Spark broadcasts `table` when its
    measured size is under the session's threshold. Otherwise both sides are shuffled, and adaptive execution splits
    skewed partitions across tasks.

    Spark skips skew handling when the join shares its shuffle with an adjacent aggregation on the same key. A
    null-safe comparison partitions differently from such an aggregation, so the join always gets its own shuffles.
    Null keys still never match.

    Args:
        how: inner, left, semi or anti.
        provided: An additional SQL join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_{key}_sought" for key in keys}
    right = table.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(key_aliases)
    condition = expr(
        " AND ".join(
            [
                *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
                f"({provided})",
            ]
        )
    )
    return rows.join(right, condition, how).drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known `row_count` is within `spark.touchline.broadcastRows`."""
    return (
        rows.hint("broadcast")
        if row_count <= broadcast_rows(rows.sparkSession)
        else rows
    )


def materialise_filter_keys(keys: DataFrame) -> DataFrame:
    """Materialize and count a typically small key set, such as invalid or skewed keys, for filtering a large table.

    If the set is empty, the optimizer eliminates the join. If it is small, it is broadcast and the table is not
    shuffled. Otherwise the join is an ordinary `lookup`.
    """
    keys, metrics = materialize_with_metrics(keys, "count(*) AS rows", keep=checkpoint)
    return (
        broadcast_if_small(keys, metrics["rows"]) if metrics["rows"] else keys.limit(0)
    )


def find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize the keys with more than `spark.touchline.largeGroupRows` rows as filter keys, with their `count`."""
    return materialise_filter_keys(
        rows.groupBy(*key)
        .count()
        .filter(f"count > {large_group_rows(rows.sparkSession)}")
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: Sequence[str], table_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same distinct `rows` to a new lookup table on each iteration of a loop.

    Small tables are broadcast. Otherwise `rows` are partitioned, sorted and cached once, so each iteration shuffles
    only its table. A skewed key is salted in proportion to its row count, and its table row is replicated per salt.
    The partition count is as low as the table allows, so partial aggregation can shrink joined rows before a shuffle.

    Args:
        table_rows: The maximum row count of any lookup table.
    """
    spark = rows.sparkSession
    if table_rows <= broadcast_rows(spark):
        yield lambda table: rows.join(table.hint("broadcast"), list(key))
        return

    salt_counts = find_skewed_keys(rows, key).selectExpr(
        *key, f"ceil(count / {large_group_rows(spark)}) AS _salts"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            lookup(df, salt_counts, key, "left")
            .fillna(1, ["_salts"])
            .selectExpr(*df.columns, f"{salt_expr} AS _salt")
        )

    salted_key = [*key, "_salt"]
    cached_rows = (
        add_salt(rows, f"pmod(xxhash64({', '.join(rows.columns)}), _salts)")
        .repartition(compute_partition_count(spark, table_rows), *salted_key)
        .sortWithinPartitions(*salted_key)
        .persist()
    )
    try:
        cached_rows.count()
        yield lambda table: cached_rows.join(
            add_salt(table, "explode(sequence(0L, _salts - 1))"), salted_key
        ).drop("_salt")
    finally:
        cached_rows.unpersist()


def filter_by_known_ids(
    rows: DataFrame, columns: Sequence[str], ids: DataFrame
) -> DataFrame:
    """Keep the rows in which each of `columns` has a value in `ids`, a single-column DataFrame.

    A small id set is broadcast and semi-joined. Otherwise the distinct referenced values missing from `ids` are
    materialized and anti-joined. Either way the rows are not shuffled once per column, and they keep their on-disk
    order, which lets a downstream partial aggregation shrink them before its own shuffle.
    """
    filter_keys = ids.toDF("id").hint("broadcast")
    how = "semi"
    if ids.count() > broadcast_rows(ids.sparkSession):
        rows = rows.dropna(subset=list(columns))
        referenced_ids = rows.selectExpr(
            f"explode(array({', '.join(columns)})) AS id"
        ).distinct()
        filter_keys = materialise_filter_keys(
            referenced_ids.join(ids.toDF("id"), "id", "anti")
        )
        how = "anti"
    for column in columns:
        rows = lookup(rows, filter_keys.toDF(column), column, how)
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
