"""Streaming monitors for the match feed: row validation, quarantine routing and activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from touchline.functions.results import HAS_KNOWN_STATUS, IS_FINISHED
from touchline.functions.sql import to_columns, sum_aggs
from touchline.operators.constraints import is_valid_row_sql
from touchline.schema import MATCHES, LOAD_UNIT_KEY
from touchline.sources.tables import get_input_path
from touchline.sources.warehouse import Snapshot, Transaction, Warehouse
from touchline.streaming.runner import (
    LandingSource,
    commit_batches,
    deduplicate_feed_rows,
)

ACCEPTED_ROWS = "accepted_match_rows"
QUARANTINED_ROWS = "quarantined_match_rows"
FEED_ACTIVITY = "feed_activity"
FEED_ACTIVITY_DELIVERIES = "feed_activity_deliveries"

# SQL expression for a match row's route: 'accepted' or the reason it is quarantined.
ROUTE = f"""CASE
    WHEN NOT {is_valid_row_sql(MATCHES)} THEN 'broken_rule'
    WHEN NOT {HAS_KNOWN_STATUS} THEN 'unknown_status'
    ELSE 'accepted'
END"""

WINDOW_LENGTH = "6 hours"
WINDOW_SLIDE = "2 hours"

# Filter condition for each count column of an activity window.
_ACTIVITY_COUNT_CONDITIONS = {
    "row_count": "true",
    "finished_rows": IS_FINISHED,
    "unknown_status_rows": f"NOT {HAS_KNOWN_STATUS}",
    "late_rows": "landed_at > fetched_at + INTERVAL 1 HOUR",
}


def route_match_rows(warehouse: Warehouse, landing: LandingSource) -> None:
    """Append each match row and its route exactly once to `accepted_match_rows` or `quarantined_match_rows`."""
    with warehouse.transaction() as change:
        for name in (ACCEPTED_ROWS, QUARANTINED_ROWS):
            change.create(name, f"{MATCHES.feed_ddl}, route string")
    routed_rows = landing.stream(warehouse.spark, MATCHES.feed_ddl).selectExpr(
        "*", f"{ROUTE} AS route"
    )
    commit_batches("match_routing", routed_rows, landing, warehouse, _append_by_route)


def _append_by_route(change: Transaction, batch: DataFrame) -> None:
    # Duplicates always get the same route, so rows only need deduplicating against their target table.
    for name, condition in (
        (ACCEPTED_ROWS, "route = 'accepted'"),
        (QUARANTINED_ROWS, "route <> 'accepted'"),
    ):
        change.append(
            name, deduplicate_feed_rows(batch.filter(condition), change.before, name)
        )


def route_counts(snapshot: Snapshot) -> DataFrame:
    """Return the row count and `feed_id` range of the written rows, per load unit and route."""
    rows = snapshot.table(ACCEPTED_ROWS).unionByName(snapshot.table(QUARANTINED_ROWS))
    return rows.groupBy(*LOAD_UNIT_KEY, "route").agg(
        *to_columns(
            "count(*) AS row_count",
            "min(feed_id) AS first_feed_id",
            "max(feed_id) AS last_feed_id",
        )
    )


def track_activity(warehouse: Warehouse, landing: LandingSource) -> None:
    """Maintain `feed_activity`: counts of distinct match rows in sliding windows over `fetched_at`."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _ACTIVITY_COUNT_CONDITIONS)
    with warehouse.transaction() as change:
        change.create(
            FEED_ACTIVITY,
            f"window_start timestamp, window_end timestamp, {counts_ddl}, last_landed_at timestamp",
        )
        change.create(FEED_ACTIVITY_DELIVERIES, "feed_id bigint")
    rows = landing.stream(warehouse.spark, MATCHES.feed_ddl).select(
        "feed_id", "fetched_at", "landed_at", "status"
    )
    commit_batches(FEED_ACTIVITY, rows, landing, warehouse, _update_activity_windows)


def _update_activity_windows(change: Transaction, batch: DataFrame) -> None:
    new_rows = deduplicate_feed_rows(batch, change.before, FEED_ACTIVITY_DELIVERIES)
    change.append(FEED_ACTIVITY_DELIVERIES, new_rows.select("feed_id"))
    deltas = new_rows.withColumn(
        "span", window("fetched_at", WINDOW_LENGTH, WINDOW_SLIDE)
    ).selectExpr(
        "span.start AS window_start",
        "span.end AS window_end",
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in _ACTIVITY_COUNT_CONDITIONS.items()
        ),
        "landed_at AS last_landed_at",
    )
    # The table grows by only twelve rows a day regardless of input volume, so a full overwrite is cheap.
    aggs = sum_aggs(*_ACTIVITY_COUNT_CONDITIONS) + to_columns(
        "max(last_landed_at) AS last_landed_at"
    )
    windows = (
        change.before.table(FEED_ACTIVITY)
        .unionByName(deltas)
        .groupBy("window_start", "window_end")
        .agg(*aggs)
    )
    change.replace(FEED_ACTIVITY, windows)


def stream_validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed into accepted and quarantine tables, and return row counts per load unit and route."""
    warehouse = Warehouse.fresh(spark, "match-routing")
    route_match_rows(warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed)))
    return route_counts(warehouse.snapshot())


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed and return total, finished, unknown-status and late row counts per six-hour window."""
    warehouse = Warehouse.fresh(spark, "feed-activity")
    track_activity(warehouse, LandingSource(get_input_path(data_dir, MATCHES.feed)))
    return warehouse.table(FEED_ACTIVITY)
