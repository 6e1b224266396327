"""Streaming jobs that incrementally update the match table and season totals from the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.results import IS_FINISHED
from touchline.functions.sql import sum_aggs
from touchline.operators.constraints import is_valid_row_sql, truncate_to_limits
from touchline.operators.joins import lookup
from touchline.operators.merge import detect_changes, latest
from touchline.operators.sides import explode_match_sides
from touchline.schema import MATCHES
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_league_tables, get_input_path
from touchline.sources.warehouse import INCREMENTAL_PATCHES, Transaction, Warehouse
from touchline.streaming.monitors import ROUTE
from touchline.streaming.runner import LandingSource, commit_batches

CURRENT_MATCHES = "current_matches"
CURRENT_MATCHES_QUARANTINE = "current_matches_quarantine"
LIVE_MATCH_STATES = "live_match_states"
LIVE_TOTALS = "live_totals"

_TEAM_SEASON_KEY = ["season_id", "team_id"]
_TOTAL_EXPRESSIONS = {
    "played": "1",
    "points": "points",
    "goals_for": "goals_for",
    "goal_difference": "goal_difference",
}
_STATE_COLUMNS = [column for column in MATCHES.columns if column != "matchday"]


def keep_matches_current(warehouse: Warehouse, landing: LandingSource) -> None:
    """Maintain `current_matches`: the most recently fetched valid row per id, regardless of arrival order.

    The table is initialized from the warehouse's matches. A streaming aggregation holds the latest row per id in
    its state, so batches are upserted without reading the table. Rows that violate a constraint or have an unknown
    status go to `current_matches_quarantine`.
    """
    routed_rows = landing.stream(warehouse.spark, MATCHES.feed_ddl).selectExpr(
        "*", f"{ROUTE} AS route"
    )
    # Quarantined rows are deduplicated by feed_id rather than match id, so only redeliveries are dropped.
    keyed_rows = routed_rows.selectExpr(
        "*", "IF(route = 'accepted', id, feed_id) AS contest"
    )
    latest_rows = latest(
        keyed_rows, ["route", "contest"], ["fetched_at", "feed_id"]
    ).drop("contest")
    create_league_tables(warehouse, tables=[MATCHES])
    with warehouse.transaction() as change:
        change.branch(
            CURRENT_MATCHES,
            MATCHES.name,
            f"{MATCHES.ddl}, feed_id bigint, fetched_at timestamp",
        )
        change.create(CURRENT_MATCHES_QUARANTINE, f"{MATCHES.feed_ddl}, route string")
    commit_batches(
        CURRENT_MATCHES,
        latest_rows,
        landing,
        warehouse,
        _upsert_current_matches,
        aggregated=True,
    )


def _upsert_current_matches(change: Transaction, winners: DataFrame) -> None:
    accepted = truncate_to_limits(winners.filter("route = 'accepted'"), MATCHES)
    change.upsert(
        CURRENT_MATCHES,
        accepted.selectExpr(*MATCHES.columns, "feed_id", "fetched_at"),
        ["id"],
    )
    change.upsert(
        CURRENT_MATCHES_QUARANTINE, winners.filter("route <> 'accepted'"), ["feed_id"]
    )


def keep_totals_current(warehouse: Warehouse, landing: LandingSource) -> None:
    """Maintain `live_totals`: each team's matches, points and goals per season.

    A match update retracts the previous state's contribution and adds the new one, so a batch upserts only the
    totals that change and deletes those with no finished matches left. The match states reflected in the totals
    are stored in `live_match_states`, which is initialized from the warehouse's matches.
    """
    create_league_tables(warehouse, tables=[MATCHES])
    with warehouse.transaction() as change:
        if LIVE_TOTALS not in change.before:
            state_ddl = ", ".join(
                f"{column} {MATCHES.columns[column]}" for column in _STATE_COLUMNS
            )
            change.branch(
                LIVE_MATCH_STATES, MATCHES.name, f"{state_ddl}, feed_id bigint"
            )
            change.replace(
                LIVE_TOTALS,
                _sum_by_team_season(
                    _compute_team_deltas(change.table(LIVE_MATCH_STATES), 1)
                ),
            )
    rows = landing.stream(warehouse.spark, MATCHES.feed_ddl).filter(
        is_valid_row_sql(MATCHES)
    )
    commit_batches(
        LIVE_TOTALS,
        rows.selectExpr(*_STATE_COLUMNS, "feed_id"),
        landing,
        warehouse,
        _update_live_totals,
    )


def _update_live_totals(change: Transaction, batch: DataFrame) -> None:
    incoming = materialize(latest(batch, ["id"], ["feed_id"]))
    existing = lookup(change.before.table(LIVE_MATCH_STATES), incoming, "id", "semi")
    updates = materialize(
        detect_changes(existing, incoming, ["id"]).filter(
            "(feed_id > replaced.feed_id) IS NOT FALSE"
        )
    )
    change.upsert(LIVE_MATCH_STATES, updates.selectExpr(*batch.columns), ["id"])

    deltas = _compute_team_deltas(updates, 1).unionByName(
        _compute_team_deltas(updates.select("replaced.*"), -1)
    )
    net_deltas = _sum_by_team_season(deltas).filter(
        " OR ".join(f"{name} <> 0" for name in _TOTAL_EXPRESSIONS)
    )
    affected_totals = change.before.table(LIVE_TOTALS).join(
        net_deltas, _TEAM_SEASON_KEY, "semi"
    )
    totals = materialize(_sum_by_team_season(affected_totals.unionByName(net_deltas)))
    change.upsert(
        LIVE_TOTALS,
        totals.filter("played > 0"),
        _TEAM_SEASON_KEY,
        removed=totals.filter("played = 0"),
    )


def _compute_team_deltas(matches: DataFrame, sign: int) -> DataFrame:
    delta_exprs = (
        f"{sign}L * coalesce({expr}, 0) AS {name}"
        for name, expr in _TOTAL_EXPRESSIONS.items()
    )
    return explode_match_sides(matches.filter(IS_FINISHED), "season_id").selectExpr(
        *_TEAM_SEASON_KEY, *delta_exprs
    )


def _sum_by_team_season(df: DataFrame) -> DataFrame:
    return df.groupBy(*_TEAM_SEASON_KEY).agg(*sum_aggs(*_TOTAL_EXPRESSIONS))


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the match feed into the stored matches, keeping the latest fetch per id, and return the result."""
    warehouse = Warehouse.fresh(spark, "current-matches", INCREMENTAL_PATCHES)
    create_league_tables(warehouse, data_dir, [MATCHES])
    keep_matches_current(
        warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed))
    )
    return warehouse.table(CURRENT_MATCHES)


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results and corrections into every season's totals, and return those totals."""
    warehouse = Warehouse.fresh(spark, "live-totals", INCREMENTAL_PATCHES)
    create_league_tables(warehouse, data_dir, [MATCHES])
    keep_totals_current(
        warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed))
    )
    return warehouse.table(LIVE_TOTALS)
