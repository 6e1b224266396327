"""Shared DataFrame helpers for identifying documents and materialising intermediate tables.

A document table has `doc_id` and `text` columns, plus any others. Both may contain nulls and duplicates, so
operators identify a row by its `row_key`, a 64-bit hash of the two.
"""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from touchline.operators.limits import broadcast_rows
from touchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from touchline.sources.tables import get_input_path

ROW_KEY = "xxhash64(doc_id, text) AS row_key"

Materialiser = Callable[[DataFrame], DataFrame]

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch has several off-heap copies, and idle Python workers retain their peak memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# The broadcast row limit assumes narrow rows of this many 8-byte values.
_NUMBERS_PER_ROW = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(get_input_path(data_dir, name))


def wrap_rows(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and select `extra_exprs` alongside it."""
    return rows.selectExpr("struct(*) AS row", *extra_exprs)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the struct built by `wrap_rows` and add the result columns, replacing columns of the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialiser]:
    """Open a scratch scope that retains shuffle files for only one step at a time and cleans up intermediates.

    A step's shuffle files are released as soon as its table is written; recovery from executor loss reads that
    table instead. All tables are dropped on exit, except those written by the yielded function.
    """
    outer_context = contextvars.copy_context()
    original_conf = {key: spark.conf.get(key) for key in _WORKSPACE_SETTINGS}
    for key, value in _WORKSPACE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        with scratch_scope(spark):
            yield lambda rows: outer_context.run(materialize, rows)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold as a count of 8-byte values. Only tables below it are broadcast."""
    return _NUMBERS_PER_ROW * broadcast_rows(spark)


def materialise_side_table(
    rows: DataFrame,
    row_size_expr: str | None = None,
    materialiser: Materialiser = materialize,
) -> DataFrame:
    """Materialise the smaller side of a join, adding a broadcast hint if it is below the broadcast threshold.

    If the table is empty, the optimizer eliminates the join.

    Args:
        row_size_expr: SQL expression for a row's size in 8-byte values. Defaults to one value per column.
    """
    return materialise_side_table_with_stats(rows, row_size_expr, materialiser)[0]


def materialise_side_table_with_stats(
    rows: DataFrame, row_size_expr: str | None, materialiser: Materialiser
) -> tuple[DataFrame, dict[str, int]]:
    """Like `materialise_side_table`, but also return the row count (`rows`) and size in 8-byte values (`numbers`)."""
    total_size_expr = (
        f"coalesce(sum({row_size_expr or len(rows.columns)}), 0) AS numbers"
    )
    table, stats = materialize_with_metrics(
        rows, "count(*) AS rows", total_size_expr, keep=materialiser
    )
    if not stats["rows"]:
        return table.limit(0), stats
    return (
        table.hint("broadcast")
        if stats["numbers"] < get_broadcast_limit(rows.sparkSession)
        else table
    ), stats


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are never held out."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}")
