"""Incrementally refresh points tables from the match feed, recomputing only seasons with changed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import IS_FINISHED
from touchline.jobs.feed_loads import changes_table_name, stage_feed
from touchline.operators.joins import lookup, materialise_filter_keys, union_all
from touchline.operators.sides import explode_match_sides
from touchline.plans.marts import record_aggregates
from touchline.schema import MATCHES, SEASON_TEAMS
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_feeds,
)
from touchline.sources.warehouse import Warehouse

POINTS_TABLES = "points_tables"


def points_tables(roster: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute matches played and points for each season and team in the roster."""
    totals = (
        explode_match_sides(matches.filter(IS_FINISHED), "season_id")
        .groupBy("season_id", "team_id")
        .agg(*record_aggregates("played", "points"))
    )
    return roster.join(totals, ["season_id", "team_id"], "left").fillna(
        0, ["played", "points"]
    )


def publish_points(warehouse: Warehouse) -> None:
    """Rebuild and commit the points tables for all seasons."""
    with warehouse.transaction() as txn:
        league = read_league_tables(txn.before)
        txn.replace(POINTS_TABLES, points_tables(league.roster, league.matches))
        txn.mark(points_version=txn.version)


def refresh_points(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert new match rows and replace the points tables of the affected seasons in the same commit.

    Affected seasons are the old and new seasons of matches changed by this feed, plus those whose matches or roster
    another job has changed since the last points refresh. They are written as a patch, so the files of all
    other seasons are not rewritten until `Warehouse.compact` is called.

    Returns:
        The `season_id` of the affected seasons.
    """
    if "points_version" not in warehouse.snapshot().marks:
        publish_points(warehouse)
    with warehouse.transaction() as txn:
        last_refresh_snapshot = warehouse.snapshot(txn.before.marks["points_version"])
        stage_feed(txn, MATCHES, feed)
        feed_changes = txn.table(changes_table_name(MATCHES))
        external_changes = [
            txn.before.changed_since(last_refresh_snapshot, table.name)
            for table in (MATCHES, SEASON_TEAMS)
        ]
        season_ids = union_all(
            df.select("season_id")
            for df in (
                feed_changes,
                feed_changes.select("replaced.*"),
                *external_changes,
            )
        )
        affected_seasons = materialise_filter_keys(season_ids.dropna().distinct())
        if not affected_seasons.isEmpty():
            roster = lookup(
                read_league_tables(txn.before).roster,
                affected_seasons,
                "season_id",
                "semi",
            )
            matches = lookup(
                txn.table(MATCHES.name), affected_seasons, "season_id", "semi"
            )
            txn.upsert(
                POINTS_TABLES,
                points_tables(roster, matches),
                ["season_id"],
                removed=affected_seasons,
                as_patch=True,
            )
        txn.mark(points_version=txn.version)
    return affected_seasons


def incremental_standings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial points tables, apply the match feed, and return the affected tables before and after."""
    warehouse = Warehouse.fresh(spark, "points")
    create_league_tables(warehouse, data_dir, [SEASON_TEAMS, MATCHES])
    publish_points(warehouse)
    before_df = warehouse.table(POINTS_TABLES).withColumnsRenamed(
        {"played": "played_before", "points": "points_before"}
    )
    affected_seasons = refresh_points(warehouse, read_feeds(spark, data_dir).matches)
    after_df = lookup(
        warehouse.table(POINTS_TABLES), affected_seasons, "season_id", "semi"
    )
    return before_df.join(after_df, ["season_id", "team_id"])
