"""Load the flat feeds into a warehouse, either per row for one table or in atomic load units for all five.

Each table has a `<table>_changes` table holding the latest load's inserts and updates, and the rows they replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import utc_month_index
from touchline.functions.sql import count_if_aggs
from touchline.ingest.admission import admitted_rows
from touchline.ingest.feeds import validate_feed_units
from touchline.ingest.history import extend_history, build_initial_history
from touchline.operators.constraints import (
    is_valid_row_sql,
    truncate_to_limits,
    find_invalid_rows,
)
from touchline.operators.joins import union_all
from touchline.operators.merge import detect_changes, earliest, latest
from touchline.schema import (
    COMPETITIONS,
    MATCHES,
    SEASON_TEAMS,
    SEASONS,
    TABLES,
    TEAMS,
    LOAD_UNIT_KEY,
    League,
    Table,
)
from touchline.sources.scratch import materialize
from touchline.sources.table_files import get_schema_ddl
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_feeds,
)
from touchline.sources.warehouse import PartitionSpec, Snapshot, Transaction, Warehouse

QUARANTINED_FEED_UNITS = "quarantined_feed_units"
MATCH_HISTORY = "match_history"

# Partition current versions by kick-off month. Closed versions go in separate closing-month partitions, which go cold.
_HISTORY_LAYOUT = PartitionSpec(
    f"coalesce(IF(is_current, {utc_month_index('utc_date')}, -{utc_month_index('valid_to')}), 0)",
    ["id"],
)


def changes_table_name(table: Table) -> str:
    return f"{table.name}_changes"


def quarantine_table_name(table: Table) -> str:
    return f"quarantined_{table.feed}"


def stage_upserts(txn: Transaction, valid_feeds: Mapping[Table, DataFrame]) -> None:
    """Upsert valid feed rows. The latest row per id replaces the whole stored row; roster pairs are append-only.

    Feeds mostly repeat stored data, so change detection runs first. Only changed rows are merged, and a table
    with no changes is not written.
    """
    stored_tables = read_league_tables(txn.before)
    for table, feed in valid_feeds.items():
        deduplicate = earliest if table is SEASON_TEAMS else latest
        incoming = deduplicate(
            feed.selectExpr(*table.columns, "load_seq", "feed_id"),
            table.key,
            ["feed_id"],
        )
        txn.replace(
            changes_table_name(table),
            detect_changes(
                stored_tables[table], truncate_to_limits(incoming, table), table.key
            ),
        )
    for table in valid_feeds:
        changed_rows = txn.table(changes_table_name(table)).selectExpr(
            *table.columns, "load_seq"
        )
        if table is SEASON_TEAMS:
            txn.append(table.name, changed_rows)
        elif not changed_rows.isEmpty():
            txn.upsert(table.name, changed_rows, table.key)


def stage_feed(txn: Transaction, table: Table, feed: DataFrame) -> None:
    """Upsert a feed's valid rows, and quarantine its distinct invalid rows with their constraint violations."""
    txn.upsert(
        quarantine_table_name(table),
        find_invalid_rows(feed, table).distinct(),
        ["feed_id"],
    )
    stage_upserts(txn, {table: feed.filter(is_valid_row_sql(table))})


def merge_feed(warehouse: Warehouse, table: Table, feed: DataFrame) -> None:
    """Run `stage_feed` and commit. The merge is idempotent. Foreign keys and unique constraints are not checked."""
    create_league_tables(warehouse, tables=[table])
    with warehouse.transaction() as txn:
        stage_feed(txn, table, feed)


def load_units(warehouse: Warehouse, feeds: League) -> bool:
    """Merge load units that satisfy all constraints into the five tables in one commit, and quarantine the rest.

    Returns:
        Whether every unit was admitted.
    """
    create_league_tables(warehouse)
    with warehouse.transaction() as txn:
        validation_results = validate_feed_units(feeds, read_league_tables(txn.before))
        rejected_units = validation_results.filter("NOT sound").select(
            *LOAD_UNIT_KEY, "reasons"
        )
        txn.upsert(QUARANTINED_FEED_UNITS, rejected_units, LOAD_UNIT_KEY)
        admitted_feeds = admitted_rows(feeds, validation_results)
        stage_upserts(txn, {table: admitted_feeds[table] for table in TABLES})
        return rejected_units.isEmpty()


def record_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply feed rows received since the last call to the SCD Type 2 history, which is seeded from the stored matches.

    Only newly opened or closed versions are upserted.
    """
    create_league_tables(warehouse, tables=[MATCHES])
    with warehouse.transaction() as txn:
        initial_history = build_initial_history(txn.before.table(MATCHES.name))
        txn.create(
            MATCH_HISTORY, get_schema_ddl(initial_history), layout=_HISTORY_LAYOUT
        )
    with warehouse.transaction() as txn:
        watermark = txn.before.marks.get("history_feed_id")
        new_rows = feed if watermark is None else feed.filter(f"feed_id > {watermark}")
        max_feed_id = new_rows.selectExpr("max(feed_id)").first()[0]
        if "history_feed_id" not in txn.before.marks:
            versions = extend_history(initial_history, new_rows)
        elif max_feed_id is not None:
            current_versions = txn.before.table(MATCH_HISTORY).filter("is_current")
            affected_versions = materialize(
                current_versions.join(new_rows.select("id").distinct(), "id", "semi")
            )
            versions = extend_history(affected_versions, new_rows).join(
                affected_versions, ["id", "version", "is_current"], "anti"
            )
        else:
            return
        txn.upsert(MATCH_HISTORY, versions, ["id", "version"])
        txn.mark(history_feed_id=max_feed_id)


def with_merge_actions(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a table with each row's merge `action` from the latest load and the `feed_id` that caused it."""
    actions = snapshot.table(changes_table_name(table)).select(
        *table.key, "action", "feed_id"
    )
    return (
        read_league_tables(snapshot)[table]
        .join(actions, list(table.key), "left")
        .fillna("unchanged", ["action"])
    )


def compute_load_counts(snapshot: Snapshot) -> DataFrame:
    """Count the inserts, updates, and rows before and after the latest load for each of the five tables."""
    action_dfs = []
    for table in TABLES:
        table_name_expr = f"'{table.name}' AS table_name"
        action_dfs.append(
            snapshot.table(table.name).selectExpr(table_name_expr, "'kept' AS action")
        )
        action_dfs.append(
            snapshot.table(changes_table_name(table)).selectExpr(
                table_name_expr, "action"
            )
        )
        # Add a placeholder row so that empty tables still appear in the result.
        action_dfs.append(snapshot.warehouse.spark.sql(f"SELECT {table_name_expr}"))
    return (
        union_all(action_dfs)
        .groupBy("table_name")
        .agg(
            *count_if_aggs(
                **{
                    action: f"action = '{action}'"
                    for action in ("kept", "inserted", "updated")
                }
            )
        )
        .selectExpr(
            "table_name",
            "kept - inserted AS rows_before",
            "inserted",
            "updated",
            "kept AS rows_after",
        )
    )


def _run_table_upsert(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.fresh(spark, table.name)
    create_league_tables(warehouse, data_dir, [table])
    merge_feed(warehouse, table, read_feeds(spark, data_dir)[table])
    return with_merge_actions(warehouse.snapshot(), table)


def upsert_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the competition feed and return all competitions, marked inserted, updated or unchanged."""
    return _run_table_upsert(spark, data_dir, COMPETITIONS).drop("feed_id")


def upsert_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the season feed and return all seasons, marked inserted, updated or unchanged."""
    return _run_table_upsert(spark, data_dir, SEASONS).drop("feed_id")


def upsert_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the team feed and return all teams, marked inserted, updated or unchanged."""
    return _run_table_upsert(spark, data_dir, TEAMS).drop("feed_id")


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the match feed and return all matches, marked inserted, updated or unchanged."""
    return _run_table_upsert(spark, data_dir, MATCHES).drop("feed_id")


def insert_season_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the roster feed and return all roster pairs, with the earliest `feed_id` of each new pair."""
    roster = _run_table_upsert(spark, data_dir, SEASON_TEAMS)
    return roster.selectExpr(
        "season_id", "team_id", "feed_id AS first_feed_id"
    ).distinct()


def load_feed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five feeds in atomic units and return the load counts for each table."""
    warehouse = Warehouse.fresh(spark, "feed-units")
    create_league_tables(warehouse, data_dir)
    load_units(warehouse, read_feeds(spark, data_dir))
    return compute_load_counts(warehouse.snapshot())


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each match with its validity interval."""
    warehouse = Warehouse.fresh(spark, "history")
    create_league_tables(warehouse, data_dir, [MATCHES])
    record_history(warehouse, read_feeds(spark, data_dir).matches)
    return warehouse.table(MATCH_HISTORY)
