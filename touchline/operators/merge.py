"""Upsert building blocks: deduplicate by key, detect changes, and merge them into the stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.sql import to_columns, struct_of
from touchline.operators.joins import lookup, union_all


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the `order` columns.

    Partial aggregation reduces the rows in every input task before the shuffle, so a skewed key costs no more
    than any other. Also supports streaming DataFrames.
    """
    return _select_row_per_key("max_by", rows, key, order)


def earliest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the `order` columns. See `latest`."""
    return _select_row_per_key("min_by", rows, key, order)


def _select_row_per_key(
    agg_function: str, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in key]
    deduplicated = rows.groupBy(*key).agg(
        *to_columns(
            f"{agg_function}({struct_of(value_columns)}, {struct_of(order)}) AS _chosen"
        )
    )
    return deduplicated.selectExpr(
        *(column if column in key else f"_chosen.{column}" for column in rows.columns)
    )


def detect_changes(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows, one per key, that are new or differ from the stored row in any stored column.

    Adds `action` ('inserted' or 'updated') and `replaced` (the stored row as a struct).
    """
    row_struct = struct_of(stored.columns)
    joined = incoming.join(
        stored.selectExpr(*key, f"{row_struct} AS replaced"), list(key), "left"
    )
    return joined.filter(f"NOT replaced <=> {row_struct}").selectExpr(
        "*", "IF(replaced IS NULL, 'inserted', 'updated') AS action"
    )


def upsert_patches(
    stored: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert the patches into the stored rows in order. Each patch replaces all rows that match one of its keys.

    The patches are merged with each other first, so the stored rows go through a single join.
    """
    if not patches:
        return stored
    incoming = patches[0]
    if len(patches) > 1:
        numbered_patches = (
            patch.selectExpr("*", f"{index} AS _patch")
            for index, patch in enumerate(patches)
        )
        incoming = keep_latest_patch_rows(union_all(numbered_patches), key)
    return lookup(stored, incoming.select(*key).distinct(), key, "anti").unionByName(
        incoming
    )


def keep_latest_patch_rows(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep all rows with the highest `_patch` number for each key."""
    latest_patch_per_key = patches.groupBy(*key).agg(
        *to_columns("max(_patch) AS _patch")
    )
    return lookup(patches, latest_patch_per_key, [*key, "_patch"], "semi").drop(
        "_patch"
    )
