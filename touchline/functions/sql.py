"""Small pieces for composing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str, **named: str) -> list[Column]:
    """Columns from SQL text, for `agg` and other methods that have no `selectExpr` form."""
    return [
        expr(text)
        for text in (
            *expressions,
            *(f"{value} AS {name}" for name, value in named.items()),
        )
    ]


def sum_aggs(*columns: str, **amounts: str) -> list[Column]:
    """Aggregates that sum each column under its own name, and each SQL amount under the name given."""
    summed = {**dict(zip(columns, columns)), **amounts}
    return to_columns(**{name: f"sum({amount})" for name, amount in summed.items()})


def count_if_aggs(**conditions: str) -> list[Column]:
    """Aggregates that count, under each name, the rows that meet its SQL condition."""
    return to_columns(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Whether the value is exactly one of the strings. A null value gives false."""
    return f"({value} IS NOT NULL AND {value} IN ({', '.join(map(quote, choices))}))"


def struct_of(columns: Iterable[str]) -> str:
    """The columns as one struct. Structs compare field by field, and null fields are equal."""
    return f"struct({', '.join(columns)})"


def names_where(conditions: Mapping[str, str]) -> str:
    """An array of those names whose condition is true."""
    flagged = ", ".join(
        f"IF({condition}, {quote(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({flagged}))"
