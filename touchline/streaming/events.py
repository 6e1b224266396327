"""Derive events from the match feed stream, which arrives in `feed_id` order and mostly repeats known states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import HAS_KNOWN_STATUS, HAS_SCORE, IS_FINISHED
from touchline.ingest.history import find_first_results
from touchline.operators.constraints import is_valid_row_sql
from touchline.operators.joins import lookup, union_all
from touchline.operators.merge import latest
from touchline.operators.ordering import OrderedGroups
from touchline.plans.marts import get_season_details, with_side_names
from touchline.schema import MATCHES
from touchline.sources.scratch import materialize
from touchline.sources.tables import (
    create_league_tables,
    get_input_path,
    read_league_tables,
)
from touchline.sources.warehouse import INCREMENTAL_PATCHES, Transaction, Warehouse
from touchline.streaming.runner import LandingSource, commit_batches

STATUS_CHANGES = "status_changes"
LAST_STATUSES = "last_statuses"
ANNOUNCEMENTS = "result_announcements"

_STATUS_CHANGE_DDL = (
    "feed_id bigint, match_id bigint, change_number int, landed_at timestamp, previous_status string, status string, "
    "reopened boolean"
)
_LAST_STATUS_DDL = (
    "match_id bigint, feed_id bigint, status string, changes_so_far bigint"
)
_ANNOUNCEMENT_DDL = (
    "match_id bigint, feed_id bigint, landed_at timestamp, competition_name string, home_team string, "
    "away_team string, home_goals int, away_goals int, winner string"
)


def emit_status_changes(warehouse: Warehouse, landing: LandingSource) -> None:
    """Append each match's first known status and every subsequent status change to `status_changes`.

    The latest state of each match is stored in `last_statuses` and never expires.
    """
    with warehouse.transaction() as txn:
        txn.create(STATUS_CHANGES, _STATUS_CHANGE_DDL)
        txn.create(LAST_STATUSES, _LAST_STATUS_DDL)
    feed_df = landing.stream(warehouse.spark, MATCHES.feed_ddl).filter(
        f"id IS NOT NULL AND {HAS_KNOWN_STATUS}"
    )
    statuses_df = feed_df.selectExpr("id AS match_id", "feed_id", "landed_at", "status")
    commit_batches(
        STATUS_CHANGES, statuses_df, landing, warehouse, _append_status_changes
    )


def _append_status_changes(change: Transaction, batch: DataFrame) -> None:
    state_df = lookup(
        change.before.table(LAST_STATUSES),
        batch.select("match_id").distinct(),
        "match_id",
        "semi",
    )
    joined_df = lookup(
        batch,
        state_df.selectExpr("match_id", "feed_id AS seen_up_to"),
        "match_id",
        "left",
    )
    unprocessed_df = joined_df.filter("(feed_id > seen_up_to) IS NOT FALSE").drop(
        "seen_up_to"
    )

    # Each match's stored state row sorts first and seeds the running count of status changes.
    match_groups = OrderedGroups(
        union_all([state_df, unprocessed_df]),
        ["match_id"],
        ["feed_id"],
        has_copies=True,
    )
    flagged_df = match_groups.previous(
        match_groups.rows, ["status"], "earlier"
    ).selectExpr(
        "*", "changes_so_far IS NULL AND NOT earlier.status <=> status AS is_change"
    )
    numbered_df = materialize(
        match_groups.running_totals(
            flagged_df, {"number": "coalesce(changes_so_far, IF(is_change, 1, 0))"}
        )
    )
    events_df = numbered_df.filter("is_change").selectExpr(
        "feed_id",
        "match_id",
        "CAST(number AS INT) AS change_number",
        "landed_at",
        "earlier.status AS previous_status",
        "status",
        "earlier.status <=> 'FINISHED' AS reopened",
    )
    change.append(STATUS_CHANGES, events_df)
    statuses_df = numbered_df.selectExpr(
        "match_id", "feed_id", "status", "number AS changes_so_far"
    )
    change.upsert(
        LAST_STATUSES, latest(statuses_df, ["match_id"], ["feed_id"]), ["match_id"]
    )


def announce_results(warehouse: Warehouse, landing: LandingSource) -> None:
    """Append each match's first complete result to `result_announcements`, skipping matches stored as finished.

    Each micro-batch looks up team and competition names in the warehouse's current league tables. A match is still
    announced if its names are not found.
    """
    create_league_tables(warehouse)
    with warehouse.transaction() as txn:
        txn.create(ANNOUNCEMENTS, _ANNOUNCEMENT_DDL)
    feed_df = landing.stream(warehouse.spark, MATCHES.feed_ddl)
    results_df = feed_df.filter(
        f"{is_valid_row_sql(MATCHES)} AND {IS_FINISHED} AND {HAS_SCORE}"
    ).selectExpr(
        "id",
        "feed_id",
        "landed_at",
        "season_id",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
        "winner",
    )
    commit_batches(ANNOUNCEMENTS, results_df, landing, warehouse, _append_announcements)


def _append_announcements(change: Transaction, batch: DataFrame) -> None:
    stored = read_league_tables(change.before)
    announced_df = change.before.table(ANNOUNCEMENTS)
    first_results_df = find_first_results(batch, stored.matches)
    new_df = first_results_df.withColumnRenamed("id", "match_id").join(
        announced_df, "match_id", "anti"
    )
    enriched_df = lookup(
        with_side_names(new_df, stored.teams, "left"),
        get_season_details(stored),
        "season_id",
        "left",
    )
    change.append(ANNOUNCEMENTS, enriched_df.selectExpr(*announced_df.columns))


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed and return one event per match status change."""
    warehouse = Warehouse.fresh(spark, "status-changes", INCREMENTAL_PATCHES)
    emit_status_changes(
        warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed))
    )
    return warehouse.table(STATUS_CHANGES)


def stream_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed and return one announcement per newly finished match."""
    warehouse = Warehouse.fresh(spark, "announcements")
    create_league_tables(warehouse, data_dir)
    announce_results(warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed)))
    return warehouse.table(ANNOUNCEMENTS)
