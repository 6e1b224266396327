"""The staging layer's 27 data tests, which validate the tables after they are stored."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.sql import to_columns, is_in
from touchline.operators.joins import union_all
from touchline.plans.staging import STAGING_COLUMN_NAMES, apply_staging_names, view_name
from touchline.schema import (
    COMPETITIONS,
    KNOWN_STATUSES,
    MATCHES,
    SEASONS,
    TABLES,
    TEAMS,
    WINNERS,
    League,
    Table,
)

# The audit is stricter than ingestion: a match stored in extra time or a shoot-out is reported.
ACCEPTED_VALUES = {
    "status": tuple(
        status
        for status in KNOWN_STATUSES
        if status not in ("EXTRA_TIME", "PENALTY_SHOOTOUT")
    ),
    "winner": WINNERS,
}


@dataclass(frozen=True)
class DataTest:
    """A data quality test on one staging column.

    Attributes:
        examined: SQL predicate that selects the rows to test.
        failures: SQL expression for the failure count of each distinct selected value. It can use `occurrences`, the
            number of selected rows with that value, and `parents`, the number of `parent` rows with that id.
    """

    name: str
    table: Table
    column: str
    examined: str
    failures: str = "occurrences"
    parent: Table | None = None


def not_null(table: Table, column: str) -> DataTest:
    """Build a test that counts one failure per row where the column is null."""
    return DataTest("not_null", table, column, f"{column} IS NULL")


def unique(table: Table, column: str) -> DataTest:
    """Build a test that counts one failure per non-null value that occurs more than once."""
    return DataTest(
        "unique", table, column, f"{column} IS NOT NULL", "IF(occurrences > 1, 1, 0)"
    )


def accepted_values(table: Table, column: str, values: Sequence[str]) -> DataTest:
    """Build a test that counts one failure per distinct non-null value not in `values`."""
    return DataTest(
        "accepted_values",
        table,
        column,
        f"{column} IS NOT NULL AND NOT {is_in(column, values)}",
        "1",
    )


def relationships(table: Table, column: str) -> DataTest:
    """Build a test that counts one failure per row whose non-null foreign key has no parent row."""
    orphan_count_expr = "IF(parents = 0, occurrences, 0)"
    return DataTest(
        "relationships",
        table,
        column,
        f"{column} IS NOT NULL",
        orphan_count_expr,
        table.references[column],
    )


_UNIQUE_COLUMNS = (
    (COMPETITIONS, "competition_id"),
    (COMPETITIONS, "competition_code"),
    (SEASONS, "season_id"),
    (TEAMS, "team_id"),
    (MATCHES, "match_id"),
)
_FOREIGN_KEYS = tuple(
    (table, column) for table in TABLES for column in table.references
)

DATA_TESTS = (
    *(
        build_test(table, column)
        for table, column in _UNIQUE_COLUMNS
        for build_test in (not_null, unique)
    ),
    *(
        build_test(table, column)
        for table, column in _FOREIGN_KEYS
        for build_test in (not_null, relationships)
    ),
    not_null(TEAMS, "team_name"),
    not_null(MATCHES, "status"),
    *(
        accepted_values(MATCHES, column, values)
        for column, values in ACCEPTED_VALUES.items()
    ),
    DataTest(
        "no_same_team_in_match", MATCHES, "home_team_id", "home_team_id = away_team_id"
    ),
)


def evaluate_data_tests(
    league: League, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Return one row per test with its failure count.

    All tests share one scan of each table and one aggregation by value. That aggregation also matches foreign keys to
    parent ids, which avoids joining the tables. A failing test does not prevent the others from running.
    """
    staging = apply_staging_names(league)
    specs_by_table: dict[Table, list[tuple[int, str, str, bool]]] = defaultdict(list)
    for index, test in enumerate(tests):
        specs_by_table[test.table].append((index, test.column, test.examined, False))
        if test.parent:
            specs_by_table[test.parent].append(
                (index, STAGING_COLUMN_NAMES[test.parent]["id"], "true", True)
            )
    when_clauses = " ".join(
        f"WHEN {index} THEN {test.failures}" for index, test in enumerate(tests)
    )
    failure_counts = (
        union_all(
            _extract_test_values(staging[table], specs)
            for table, specs in specs_by_table.items()
        )
        .groupBy("test", "number", "text")
        .agg(
            *to_columns(
                "count_if(NOT is_parent) AS occurrences",
                "count_if(is_parent) AS parents",
            )
        )
        .groupBy("test")
        .agg(*to_columns(f"sum(CASE test {when_clauses} END) AS failures"))
    )
    test_metadata = ", ".join(
        f"({index}, '{view_name(test.table)}', '{test.column}', '{test.name}')"
        for index, test in enumerate(tests)
    )
    return (
        failure_counts.sparkSession.sql(
            f"VALUES {test_metadata} AS tests (test, model, column_name, test_name)"
        )
        .join(failure_counts, "test", "left")
        .fillna(0, ["failures"])
        .selectExpr(
            "model", "column_name", "test_name", "failures", "failures = 0 AS passed"
        )
    )


def _extract_test_values(
    df: DataFrame, specs: Sequence[tuple[int, str, str, bool]]
) -> DataFrame:
    """Unpivot the column of each (test_index, column, condition, is_parent) spec for rows that meet its condition.

    Ids stay numeric because they are cheaper to group by than strings. All other types are cast to string.
    """
    column_types = dict(df.dtypes)
    stack_rows = []
    for test_index, column, condition, is_parent in specs:
        value_sql = (
            f"{column}, ''"
            if column_types[column] == "bigint"
            else f"0L, CAST({column} AS STRING)"
        )
        stack_rows.append(
            f"IF({condition}, {test_index}, NULL), {value_sql}, {is_parent}"
        )
    stacked = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (test, number, text, is_parent)"
    )
    return stacked.filter("test IS NOT NULL")
