"""Table constraints as DataFrame checks. Parquet enforces none of them, so they are validated before every write."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import names_where, quote
from touchline.operators.joins import union_all
from touchline.schema import TABLES, League, Table


def row_violation_conditions(table: Table) -> dict[str, str]:
    """Map each row-level constraint to the SQL condition that detects a violation. Nulls only violate not_null."""
    return {
        **{f"not_null:{column}": f"{column} IS NULL" for column in table.required},
        **{
            f"length:{column}": f"length(rtrim({column})) > {limit}"
            for column, limit in table.limits.items()
        },
        **{name: f"NOT ({condition})" for name, condition in table.checks.items()},
    }


def is_valid_row_sql(table: Table) -> str:
    """Return a SQL predicate for rows that satisfy the not-null, length and check constraints. It is never null."""
    return f"(({' OR '.join(row_violation_conditions(table).values())}) IS NOT TRUE)"


def find_invalid_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return the invalid rows, with the violated constraints in the array column `broken_rules`."""
    return rows.filter(f"NOT {is_valid_row_sql(table)}").selectExpr(
        "*", f"{names_where(row_violation_conditions(table))} AS broken_rules"
    )


def truncate_to_limits(rows: DataFrame, table: Table) -> DataFrame:
    """Truncate values to their column's length limit for storage. Valid rows lose only trailing spaces."""
    return rows.withColumns(
        {column: F.expr(_truncate_column_sql(table, column)) for column in table.limits}
    )


def _truncate_column_sql(table: Table, column: str) -> str:
    return (
        f"left({column}, {table.limits[column]})" if column in table.limits else column
    )


class ConstraintFact(NamedTuple):
    """A key or violation extracted from a row for constraint validation. Each field is a SQL expression over the row.

    Attributes:
        topic: 'id' if the subject is `subject_id`, a primary key value of the table. 'value' if it is `subject_text`,
            a unique key value of the table. 'rules' if `subject_text` lists the row-level constraints violated.
        holder: The row's id if the row owns the key; null if it only references it.
        stored_text: `subject_text` after truncation for storage.
        column_name: The foreign key column.
    """

    topic: str
    table_name: str
    subject_id: str = "0L"
    subject_text: str = "''"
    holder: str = "CAST(NULL AS BIGINT)"
    stored_text: str = "''"
    column_name: str = "''"


SUBJECT_KEY = ("topic", "table_name", "subject_id", "subject_text")


def own_id(table: Table) -> list[ConstraintFact]:
    """Return a fact for the row's primary key, if any foreign key references this table."""
    is_parent = any(table in other.references.values() for other in TABLES)
    return (
        [ConstraintFact("'id'", quote(table.name), "id", holder="id")]
        if is_parent
        else []
    )


def references(table: Table) -> list[ConstraintFact]:
    """Return a fact for each of the row's foreign keys."""
    return [
        ConstraintFact("'id'", quote(parent.name), column, column_name=quote(column))
        for column, parent in table.references.items()
    ]


def unique_value(table: Table) -> list[ConstraintFact]:
    """Return a fact for the row's unique key, if any. Its subject is null if the id or any key column is null."""
    if not table.unique:
        return []
    all_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in ("id", *table.unique)
    )

    def serialize_key_sql(values: Iterable[str]) -> str:
        return f"IF({all_not_null}, to_json(array({', '.join(f'CAST({value} AS STRING)' for value in values)})), NULL)"

    raw_key = serialize_key_sql(table.unique)
    stored_key = serialize_key_sql(
        _truncate_column_sql(table, column) for column in table.unique
    )
    return [
        ConstraintFact(
            "'value'",
            quote(table.name),
            subject_text=raw_key,
            holder="id",
            stored_text=stored_key,
        )
    ]


def row_violation_facts(table: Table) -> list[ConstraintFact]:
    """Return a fact listing any violated row-level constraints, comma-separated and prefixed with the table name."""
    violations_sql = ", ".join(
        f"IF({condition}, '{table.name}:{rule}', NULL)"
        for rule, condition in row_violation_conditions(table).items()
    )
    return [
        ConstraintFact(
            "'rules'",
            quote(table.name),
            subject_text=f"nullif(concat_ws(',', {violations_sql}), '')",
        )
    ]


def extract_constraint_facts(
    league: League,
    fact_builders: Sequence[Callable[[Table], list[ConstraintFact]]],
    *extra_columns: str,
) -> DataFrame:
    """Apply `fact_builders` to every table and return one row per fact, with the source row's `extra_columns`.

    The shared schema lets all constraints of all tables be checked with one scan per table and a single aggregation.
    Facts with a null reference or value are dropped.
    """

    def unpivot_facts(table: Table, facts: list[ConstraintFact]) -> DataFrame:
        stack_args = ", ".join(expr for fact in facts for expr in fact)
        return league[table].selectExpr(
            *extra_columns,
            f"stack({len(facts)}, {stack_args}) AS ({', '.join(ConstraintFact._fields)})",
        )

    facts_by_table = {
        table: [fact for build_facts in fact_builders for fact in build_facts(table)]
        for table in TABLES
    }
    rows = union_all(
        unpivot_facts(table, facts) for table, facts in facts_by_table.items() if facts
    )
    return rows.filter("subject_id IS NOT NULL AND subject_text IS NOT NULL")
