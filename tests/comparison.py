"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.schema import TABLES

INPUTS = (
    *(table.stored_name for table in TABLES),
    *(table.feed for table in TABLES),
    "responses",
)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL with a view for each input in the data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(expected)

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
            )
        return left == right

    def sort_key(row: tuple) -> tuple:
        return non_float_key(row), [value for value in row if isinstance(value, float)]

    extra = sorted((actual_counts - expected_counts).elements(), key=sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(is_close, left, right)
        ), f"got {left}, expected {right}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual_table) == get_column_types(expected_table)
    assert_same_rows(actual_table, collect_tuples(expected_table))
