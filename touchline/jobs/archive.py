"""Backfill earlier seasons from an archive, which may contain duplicate teams under different ids.

Stored rows are never modified. The job also writes `merged_teams`, which maps each dropped team id to its canonical
id, and `quarantined_archive_<table>`, which holds the rejected rows and their rejection reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from touchline.functions.sql import to_columns, names_where
from touchline.models.duplicates import find_probable_duplicates
from touchline.operators.constraints import row_violation_conditions, truncate_to_limits
from touchline.operators.joins import lookup
from touchline.schema import ARCHIVED_TABLES, TEAMS, League, Table
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_archive,
    get_archive_only_rows,
    union_with_archive,
)
from touchline.sources.warehouse import Snapshot, Transaction, Warehouse

MERGED_TEAMS = "merged_teams"


def quarantine_table_name(table: Table) -> str:
    return f"quarantined_{table.archive_name}"


def backfill(warehouse: Warehouse, archive: League) -> None:
    """Insert the archive rows whose keys are not yet stored, in one commit. The operation is idempotent.

    Archive teams flagged by `find_probable_duplicates` are dropped, and their rosters and matches are remapped to the
    canonical team. Rows that then violate a row-level rule or a foreign key constraint are quarantined.
    """
    create_league_tables(warehouse)
    with warehouse.transaction() as txn:
        stored = read_league_tables(txn.before)
        if MERGED_TEAMS in txn.before:
            archive = _remap_team_ids(archive, txn.before.table(MERGED_TEAMS))
        duplicates = find_probable_duplicates(
            union_with_archive(stored, archive)
        ).select("team_id", "original_id")
        id_mapping = _resolve_merge_chains(
            duplicates.join(stored.teams.selectExpr("id AS team_id"), "team_id", "anti")
        )
        txn.append(MERGED_TEAMS, id_mapping)
        incoming = get_archive_only_rows(_remap_team_ids(archive, id_mapping), stored)
        for table in ARCHIVED_TABLES:
            _add_rows(txn, table, incoming[table])


def _resolve_merge_chains(id_mapping: DataFrame) -> DataFrame:
    """Resolve each `original_id` transitively to its canonical team. Each iteration halves the longest chain."""
    id_mapping = materialize(id_mapping)
    while True:
        next_hops = lookup(
            id_mapping, id_mapping.toDF("original_id", "further"), "original_id", "left"
        )
        next_hops, metrics = materialize_with_metrics(
            next_hops, "count(further) AS moves"
        )
        if not metrics["moves"]:
            return id_mapping
        id_mapping = next_hops.selectExpr(
            "team_id", "coalesce(further, original_id) AS original_id"
        )


def _remap_team_ids(archive: League, id_mapping: DataFrame) -> League:
    """Drop merged teams from the archive and remap the foreign keys that reference them to the canonical ids."""

    def remap_table(table: Table) -> DataFrame:
        df = archive[table]
        if table is TEAMS:
            return df.join(id_mapping.selectExpr("team_id AS id"), "id", "anti")
        for column in (
            column for column, parent in table.references.items() if parent is TEAMS
        ):
            df = lookup(df, id_mapping.toDF(column, "original_id"), column, "left")
            df = df.withColumn(column, coalesce("original_id", column)).drop(
                "original_id"
            )
        return df

    return League(remap_table)


def _add_rows(txn: Transaction, table: Table, df: DataFrame) -> None:
    violation_conditions = row_violation_conditions(table)
    for column, parent in table.references.items():
        parent_keys = txn.table(parent.name).selectExpr(
            f"id AS {column}", f"true AS {column}_found"
        )
        df = lookup(df, parent_keys, column, "left")
        violation_conditions[f"not_found:{column}"] = f"{column}_found IS NULL"
    checked_rows = materialize(
        df.selectExpr(*table.columns, f"{names_where(violation_conditions)} AS reasons")
    )
    txn.upsert(
        quarantine_table_name(table),
        checked_rows.filter("size(reasons) > 0"),
        table.key,
    )

    valid_rows = truncate_to_limits(
        checked_rows.filter("size(reasons) = 0"), table
    ).selectExpr(*table.columns, "bigint(NULL) AS load_seq")
    if txn.before.tables[table.name].part_by:
        txn.upsert(table.name, valid_rows, table.key)
    else:
        txn.append(table.name, valid_rows)


def build_team_inventory(before: Snapshot, after: Snapshot) -> DataFrame:
    """Summarise each team after a backfill: whether it is new, merged id, season and match counts, first kick-off."""
    league = read_league_tables(after)
    appearances = league.matches.selectExpr(
        "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
        "utc_date",
    )
    team_stats = (
        before.table(TEAMS.name).selectExpr("id AS team_id", "false AS is_new"),
        after.table(MERGED_TEAMS)
        .groupBy(expr("original_id AS team_id"))
        .agg(*to_columns(merged_ids="count(*)")),
        league.roster.groupBy("team_id").agg(*to_columns(season_count="count(*)")),
        appearances.groupBy("team_id").agg(
            *to_columns(match_count="count(*)", first_kickoff="min(utc_date)")
        ),
    )
    teams = league.teams.selectExpr("id AS team_id")
    for stats in team_stats:
        teams = teams.join(stats, "team_id", "left")
    return teams.fillna(
        {"is_new": True, "merged_ids": 0, "season_count": 0, "match_count": 0}
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived seasons into the stored tables, merging duplicate teams, and return a per-team summary."""
    warehouse = Warehouse.fresh(spark, "archive")
    create_league_tables(warehouse, data_dir)
    before = warehouse.snapshot()
    backfill(warehouse, read_archive(spark, data_dir))
    return build_team_inventory(before, warehouse.snapshot())
