"""Track match changes across loads. Upserts hide these because they overwrite, ignore recency and never delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import seconds_between
from touchline.functions.results import HAS_KNOWN_STATUS, IS_FINISHED
from touchline.functions.sql import to_columns, struct_of
from touchline.operators.constraints import is_valid_row_sql
from touchline.operators.joins import lookup, union_all
from touchline.operators.merge import earliest, latest
from touchline.operators.ordering import OrderedGroups
from touchline.schema import MATCHES, LOAD_UNIT_KEY, League
from touchline.sources.tables import read_feeds, read_stored_tables

_MATCH_VALUE_COLUMNS = [column for column in MATCHES.columns if column != "id"]


def build_initial_history(matches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one current version per stored match and a null (unknown) `valid_from`."""
    return matches.selectExpr(
        *MATCHES.columns,
        "1 AS version",
        "CAST(NULL AS TIMESTAMP) AS valid_from",
        "CAST(NULL AS TIMESTAMP) AS valid_to",
        "true AS is_current",
    )


def extend_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply newer feed rows to the history, adding a version for each valid row that differs from the prior state."""
    current = history.filter("is_current").selectExpr(
        *MATCHES.columns, "version AS known_version", "valid_from"
    )
    updates = feed.filter(is_valid_row_sql(MATCHES)).selectExpr(
        *MATCHES.columns, "feed_id", "landed_at AS valid_from"
    )
    # The current version has a null feed_id, so it sorts first.
    states = OrderedGroups(
        union_all([current, updates]), ["id"], ["feed_id"], has_copies=True
    )
    changes = states.previous(states.rows, _MATCH_VALUE_COLUMNS, "earlier")
    changes = changes.filter(f"NOT earlier <=> {struct_of(_MATCH_VALUE_COLUMNS)}").drop(
        "earlier"
    )
    versions = states.running_totals(changes, {"version": "coalesce(known_version, 1)"})
    updated_history = states.following(versions, ["valid_from"], "later").selectExpr(
        *MATCHES.columns,
        "CAST(version AS INT) AS version",
        "valid_from",
        "later.valid_from AS valid_to",
        "later IS NULL AS is_current",
    )
    return updated_history.unionByName(history.filter("NOT is_current"))


def find_first_results(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the earliest result row for each match that is not already stored as finished."""
    return earliest(results, ["id"], ["feed_id"]).join(
        matches.filter(IS_FINISHED).select("id"), "id", "anti"
    )


def find_result_corrections(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed rows that withdraw a finished match's result or change its outcome or score."""
    result_columns = ["home_goals", "away_goals", "winner"]
    tracked_columns = ["status", *result_columns]
    updates = feed.filter(f"id IS NOT NULL AND {HAS_KNOWN_STATUS}").selectExpr(
        "id", *tracked_columns, "feed_id", "landed_at"
    )
    # The stored row has a null feed_id, so it sorts first.
    states = OrderedGroups(
        union_all([updates, matches.select("id", *tracked_columns)]),
        ["id"],
        ["feed_id"],
        has_copies=True,
    )
    return (
        states.previous(states.rows, tracked_columns, "earlier")
        .filter(
            f"earlier.status = 'FINISHED' AND NOT earlier <=> {struct_of(tracked_columns)}"
        )
        .selectExpr(
            "feed_id",
            "id AS match_id",
            "landed_at",
            f"IF({IS_FINISHED}, IF(winner <=> earlier.winner, 'score', 'outcome'), 'withdrawn') AS change",
            "status AS new_status",
            *(f"earlier.{column} AS old_{column}" for column in result_columns),
            *(f"{column} AS new_{column}" for column in result_columns),
        )
    )


def find_stale_overwrites(feed: DataFrame) -> DataFrame:
    """Return the matches whose last-arriving row differs from their most recently fetched row."""
    state = f"struct(feed_id, fetched_at, {struct_of(_MATCH_VALUE_COLUMNS)} AS match)"
    return (
        feed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *to_columns(
                f"max_by({state}, feed_id) AS applied",
                f"max_by({state}, struct(fetched_at, feed_id)) AS newest",
            )
        )
        .filter("NOT applied.match <=> newest.match")
        .selectExpr(
            "id AS match_id",
            "applied.feed_id AS applied_feed_id",
            "applied.match.status AS applied_status",
            "newest.feed_id AS newest_feed_id",
            "newest.match.status AS newest_status",
            f"{seconds_between('applied.fetched_at', 'newest.fetched_at')} AS seconds_behind",
        )
    )


def find_delisted_matches(matches: DataFrame, feeds: League) -> DataFrame:
    """Return the stored matches that are missing from their season's latest load unit.

    A match list may cover only recent weeks, so matches before its earliest kick-off are not reported as missing.
    """
    seasons = feeds.seasons.selectExpr("id AS season_id", *LOAD_UNIT_KEY, "feed_id")
    latest_units = latest(seasons, ["season_id"], ["load_seq", "feed_id"]).drop(
        "feed_id"
    )
    earliest_kickoffs = feeds.matches.groupBy(*LOAD_UNIT_KEY).agg(
        *to_columns("min(utc_date) AS earliest_listed")
    )
    expected = lookup(
        matches, lookup(latest_units, earliest_kickoffs, LOAD_UNIT_KEY), "season_id"
    ).filter("utc_date >= earliest_listed")
    listings = (
        feeds.matches.filter("id IS NOT NULL").select("id", *LOAD_UNIT_KEY).distinct()
    )
    last_listed = listings.groupBy("id").agg(
        *to_columns("max(load_seq) AS last_listed_seq")
    )
    return (
        expected.join(listings, ["id", *LOAD_UNIT_KEY], "anti")
        .join(last_listed, "id", "left")
        .selectExpr(
            "id AS match_id", "season_id", "status", "load_seq", "last_listed_seq"
        )
    )


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report results that were changed or withdrawn after the match had finished."""
    return find_result_corrections(
        read_stored_tables(spark, data_dir).matches, read_feeds(spark, data_dir).matches
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches where a late-arriving load overwrote newer data."""
    return find_stale_overwrites(read_feeds(spark, data_dir).matches)


def vanished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored matches that the source no longer lists."""
    return find_delisted_matches(
        read_stored_tables(spark, data_dir).matches, read_feeds(spark, data_dir)
    )
