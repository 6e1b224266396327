"""Row numbers, running totals and lag/lead without processing a large group in a single task."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    expr,
    flatten,
    row_number,
    spark_partition_id,
)

from touchline.functions.sql import to_columns, struct_of
from touchline.operators.joins import find_skewed_keys, lookup
from touchline.sources.scratch import checkpoint, materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1

# `monotonically_increasing_id` holds a row's position within its partition in the lower 33 bits.
_POSITION_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Sort all rows and add a 1-based row number as the first column.

    The sort is distributed. Only the row count of each sorted partition is collected, to compute its starting offset.
    """
    sorted_rows = checkpoint(rows.orderBy(*order))
    partition_sizes = dict(sorted_rows.groupBy(spark_partition_id()).count().collect())
    offsets = itertools.accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_rows.selectExpr(
        f"{offset_sql} + {_POSITION_IN_PARTITION} AS {output_column}", "*"
    )


class OrderedGroups:
    """Skew-tolerant window functions over ordered groups, any of which may be too large for one task.

    Group sizes are checked first. Groups up to `spark.touchline.largeGroupRows` use a regular window. Larger ones
    are range-partitioned into consecutive slices; the window runs within each slice, and a one-row summary per
    slice propagates totals or boundary rows across slices. Both strategies give the same result.

    Pass the `rows` attribute, or a DataFrame derived from it by filtering or adding columns, to the methods. It may
    contain a helper column, which `finish` or any explicit select removes.

    Args:
        order: Must be unique within each group. `previous`, `following` and `recent` require plain column names.
        sized_by: A cheaper DataFrame for checking group sizes when `rows` is expensive to compute. It must consist of
            a subset of the group columns and have at least as many rows per key as any group with that key.
        has_copies: Whether the rows may contain exact duplicates that are safe to drop. Large groups are then
            deduplicated, since range partitioning cannot split equal rows across slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_columns: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
        has_copies: bool = False,
    ):
        self._order = list(order)
        sizing_rows, key = (
            (rows, group_columns) if sized_by is None else (sized_by, sized_by.columns)
        )
        skewed_keys = find_skewed_keys(sizing_rows, key).drop("count")
        self._sliced = not skewed_keys.isEmpty()
        if self._sliced:
            rows = _slice_groups(
                rows if sized_by is None else materialize(rows),
                skewed_keys,
                [*group_columns, *order],
                has_copies,
            )
        self.rows = rows
        self._part = (
            [*group_columns, _SLICE_COLUMN] if self._sliced else list(group_columns)
        )
        self._within = Window.partitionBy(*self._part).orderBy(*order)
        self._across = Window.partitionBy(*group_columns).orderBy(_SLICE_COLUMN)

    def number(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        numbered = rows.withColumn(
            output_column, row_number().over(self._within).cast("long")
        )
        return self._add_earlier_slices(numbered, rows, {output_column: "1"})

    def running_totals(self, rows: DataFrame, amounts: Mapping[str, str]) -> DataFrame:
        """Add inclusive running totals per group. `amounts` maps output column names to non-null SQL expressions."""
        cumulative_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = rows.withColumns(
            {
                name: expr(f"sum({amount})").over(cumulative_window)
                for name, amount in amounts.items()
            }
        )
        return self._add_earlier_slices(totals, rows, amounts)

    def previous(
        self, rows: DataFrame, columns: Sequence[str], output_column: str
    ) -> DataFrame:
        """Add the previous row's `columns` as a struct, which is null for a group's first row."""
        return self._neighbour(rows, columns, output_column, "lag", "max_by")

    def following(
        self, rows: DataFrame, columns: Sequence[str], output_column: str
    ) -> DataFrame:
        """Add the next row's `columns` as a struct, which is null for a group's last row."""
        return self._neighbour(rows, columns, output_column, "lead", "min_by")

    def recent(
        self, rows: DataFrame, columns: Sequence[str], lookback: int, output_column: str
    ) -> DataFrame:
        """Add the `columns` of up to `lookback` immediately preceding rows as an array of structs, oldest first."""
        row_struct = struct_of(columns)
        with_history = rows.withColumn(
            output_column,
            expr(f"collect_list({row_struct})").over(
                self._within.rowsBetween(-lookback, -1)
            ),
        )
        if not self._sliced:
            return with_history
        descending_window = Window.partitionBy(*self._part).orderBy(
            *map(desc, self._order)
        )
        slice_tails = (
            _filter_sliced_rows(rows)
            .withColumn("_age", row_number().over(descending_window))
            .filter(f"_age <= {lookback}")
            .groupBy(*self._part)
            .agg(
                expr(
                    f"sort_array(collect_list(struct(_age, {row_struct} AS value)), false).value AS _tail"
                )
            )
        )
        preceding_tails = flatten(
            collect_list("_tail").over(self._across.rowsBetween(-lookback, -1))
        )
        joined = with_history.join(
            slice_tails.select(*self._part, preceding_tails.alias("_carry")),
            self._part,
            "left",
        )
        last_n_sql = (
            f"reverse(slice(reverse(concat(_carry, {output_column})), 1, {lookback}))"
        )
        return joined.withColumn(
            output_column, expr(f"coalesce({last_n_sql}, {output_column})")
        ).drop("_carry")

    @staticmethod
    def finish(rows: DataFrame) -> DataFrame:
        return rows.drop(_SLICE_COLUMN)

    def _add_earlier_slices(
        self, totals: DataFrame, rows: DataFrame, amounts: Mapping[str, str]
    ) -> DataFrame:
        if not self._sliced:
            return totals
        offset_columns = {name: f"_carry_{name}" for name in amounts}
        slice_sums = to_columns(
            *(
                f"sum({amount}) AS {offset_columns[name]}"
                for name, amount in amounts.items()
            )
        )
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        slice_offsets = (
            _filter_sliced_rows(rows)
            .groupBy(*self._part)
            .agg(*slice_sums)
            .withColumns(
                {
                    column: F.sum(column).over(preceding_window)
                    for column in offset_columns.values()
                }
            )
        )
        return (
            totals.join(slice_offsets, self._part, "left")
            .withColumns(
                {
                    name: expr(f"{name} + coalesce({offset_columns[name]}, 0)")
                    for name in amounts
                }
            )
            .select(*totals.columns)
        )

    def _neighbour(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        output_column: str,
        window_function: str,
        boundary_agg: str,
    ) -> DataFrame:
        row_struct = struct_of(columns)
        shifted = rows.withColumn(
            output_column, expr(f"{window_function}({row_struct})").over(self._within)
        )
        if not self._sliced:
            return shifted
        boundary_rows = (
            _filter_sliced_rows(rows)
            .groupBy(*self._part)
            .agg(
                expr(
                    f"{boundary_agg}({row_struct}, {struct_of(self._order)}) AS _carry"
                )
            )
            .withColumn("_carry", expr(f"{window_function}(_carry)").over(self._across))
        )
        return (
            shifted.join(boundary_rows, self._part, "left")
            .withColumn(output_column, coalesce(output_column, "_carry"))
            .select(*shifted.columns)
        )


def add_group_row_number(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the first column. See `OrderedGroups`."""
    groups = OrderedGroups(rows, group_columns, order, sized_by)
    return groups.number(groups.rows, output_column).selectExpr(
        output_column, *rows.columns
    )


def _slice_groups(
    rows: DataFrame,
    skewed_keys: DataFrame,
    order: Sequence[Column | str],
    has_copies: bool,
) -> DataFrame:
    """Label the rows of skewed groups with slice numbers that increase with `order`.

    Range boundaries are sampled, so the labelled rows are materialized to ensure that every downstream read sees the
    same slices, even after an executor is lost.
    """
    skewed_rows = lookup(rows, skewed_keys, skewed_keys.columns, "semi")
    range_partitioned = (
        skewed_rows.distinct() if has_copies else skewed_rows
    ).repartitionByRange(*order)
    sliced_rows = materialize(
        range_partitioned.selectExpr("*", f"spark_partition_id() AS {_SLICE_COLUMN}")
    )
    return (
        lookup(rows, skewed_keys, skewed_keys.columns, "anti")
        .selectExpr("*", f"{_UNSLICED} AS {_SLICE_COLUMN}")
        .unionByName(sliced_rows)
    )


def _filter_sliced_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{_SLICE_COLUMN} <> {_UNSLICED}")
