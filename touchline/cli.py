"""Command-line interface. Exits with status 1 if a competition's load was rejected or a data test failed."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.catalog import QUERIES
from touchline.jobs.archive import backfill
from touchline.jobs.daily import STAGES, run_daily
from touchline.jobs.database_sync import MART_SCHEMA, sync_marts
from touchline.jobs.feed_loads import load_units, merge_feed, record_history
from touchline.jobs.points_refresh import refresh_points
from touchline.jobs.publishing import PAGE_ORDER, league_pages, publish_dashboards
from touchline.jobs.retries import ingest_with_retries
from touchline.plans.staging import create_staging_views
from touchline.schema import TABLES
from touchline.session import build_session
from touchline.sources.database import Database
from touchline.sources.tables import (
    create_league_tables,
    read_league_tables,
    read_archive,
    read_feeds,
    read_landing,
)
from touchline.sources.warehouse import INCREMENTAL_PATCHES, Warehouse
from touchline.streaming import events, landed_responses, live_tables, monitors
from touchline.streaming.runner import LandingSource

Command = Callable[[SparkSession, argparse.Namespace], bool | None]

_TABLES_BY_NAME = {table.name: table for table in TABLES}

_STREAMS = {
    "ingest": landed_responses.ingest_as_landed,
    "refresh-pairs": landed_responses.pair_refreshes,
    "validate": monitors.route_match_rows,
    "activity": monitors.track_activity,
    "status-changes": events.emit_status_changes,
    "new-results": events.announce_results,
    "matches": live_tables.keep_matches_current,
    "totals": live_tables.keep_totals_current,
}


def _warehouse(
    spark: SparkSession, options: argparse.Namespace, max_patches: int = 0
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, max_patches)
    create_league_tables(warehouse, options.start_from)
    return warehouse


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.output_format).option("header", True).save(
            options.output
        )
    else:
        df.show(options.rows, truncate=40)


def _daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest new runs, rebuild the marts and run the data tests."""
    responses_df = (
        read_landing(spark, options.landing, options.landing_format)
        if options.landing
        else None
    )
    if responses_df is not None and options.competitions:
        responses_df = responses_df.filter(
            col("competition_code").isin(options.competitions)
        )
    return run_daily(
        _warehouse(spark, options), responses_df, options.stage, options.catch_up
    )


def _retry(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest new runs with up to three attempts each. Fails while any run still has a rejected competition."""
    return ingest_with_retries(
        _warehouse(spark, options),
        read_landing(spark, options.landing, options.landing_format),
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill earlier seasons from an archive, deduplicating clubs that it lists under a second ID."""
    backfill(_warehouse(spark, options), read_archive(spark, options.data))


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output one dashboard page for the selected competitions from the published marts."""
    page_df = league_pages(
        Warehouse(spark, options.warehouse).snapshot(), options.competitions
    )[options.page]
    _write_or_show(page_df.orderBy("competition_id", PAGE_ORDER[options.page]), options)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the patches written by refreshes and streams into their base tables."""
    Warehouse(spark, options.warehouse).compact()


def _dashboards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the four dashboard datasets from the published marts."""
    publish_dashboards(_warehouse(spark, options))


def _load_feeds(spark: SparkSession, options: argparse.Namespace) -> bool | None:
    """Load the five flat feeds in atomic units, or merge a single feed row by row."""
    feeds = read_feeds(spark, options.data)
    if options.table is None:
        return load_units(_warehouse(spark, options), feeds)
    table = _TABLES_BY_NAME[options.table]
    return merge_feed(_warehouse(spark, options), table, feeds[table])


def _refresh_points(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the match feed and recompute the points tables of the affected seasons."""
    refresh_points(_warehouse(spark, options), read_feeds(spark, options.data).matches)


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the match feed's new versions to the match history."""
    record_history(_warehouse(spark, options), read_feeds(spark, options.data).matches)


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool | None:
    """Run a streaming job over a folder of response files or of match feed files."""
    landing = LandingSource(
        options.landing, options.landing_format, options.max_files, options.interval
    )
    return _STREAMS[options.job](
        _warehouse(spark, options, INCREMENTAL_PATCHES), landing
    )


def _sync_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the marts inside a relational database from its five league tables."""
    properties = (
        json.loads(Path(options.properties).read_text()) if options.properties else {}
    )
    database = Database(spark, options.url, properties, options.connections)
    sync_marts(database, Warehouse.fresh(spark, "database-sync"), options.schema)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query_kwargs = {"codes": options.competitions} if options.competitions else {}
    _write_or_show(QUERIES[options.name](spark, options.data, **query_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over a warehouse's tables and staging views."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    for name in snapshot.tables:
        snapshot.table(name).createOrReplaceTempView(name)
    if all(table.name in snapshot for table in TABLES):
        create_staging_views(read_league_tables(snapshot))
    _write_or_show(spark.sql(options.statement), options)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )

    filter_args = argparse.ArgumentParser(add_help=False)
    filter_args.add_argument(
        "--competitions", nargs="+", metavar="CODE", help="take only these competitions"
    )

    write_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    write_args.add_argument(
        "--start-from",
        metavar="DATA",
        help="a data folder whose stored tables seed missing tables",
    )

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data",
        required=True,
        help="a data folder; for the stored tables, a warehouse will do",
    )

    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing-format",
        default="parquet",
        help="parquet, json or another Spark format",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    output_args.add_argument("--output-format", default="parquet")
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command("daily", _daily, write_args, landing_args, filter_args)
    daily.add_argument("--landing", help="the landed responses")
    daily.add_argument("--stage", choices=STAGES, help="run this stage alone")
    daily.add_argument(
        "--catch-up",
        action="store_true",
        help="publish and test only the last good run of a backlog",
    )

    add_command("retry", _retry, write_args, landing_args).add_argument(
        "--landing", required=True, help="the landed responses"
    )
    add_command("backfill", _backfill, write_args, input_args)
    add_command("dashboards", _dashboards, write_args)
    add_command("page", _page, warehouse_args, filter_args, output_args).add_argument(
        "page", choices=PAGE_ORDER
    )
    add_command("load-feeds", _load_feeds, write_args, input_args).add_argument(
        "--table", choices=_TABLES_BY_NAME
    )
    add_command("refresh-points", _refresh_points, write_args, input_args)
    add_command("history", _history, write_args, input_args)
    add_command("compact", _compact, warehouse_args)

    stream = add_command("stream", _stream, write_args, landing_args)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    stream.add_argument("--max-files", type=int, help="the most files per batch")
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    sync = add_command("sync-database", _sync_database)
    sync.add_argument("--url", required=True, help="the JDBC URL")
    sync.add_argument(
        "--properties",
        metavar="FILE",
        help="a JSON file of connection properties, such as the login",
    )
    sync.add_argument("--schema", default=MART_SCHEMA, help="the schema of the marts")
    sync.add_argument("--connections", type=int, default=Database.connections)

    add_command("query", _query, input_args, filter_args, output_args).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        sys.stdout.write(
            "".join(f"{name:31}{query.__doc__}\n" for name, query in QUERIES.items())
        )
        return 0
    if (
        options.command == "daily"
        and options.stage in (None, "ingest")
        and not options.landing
    ):
        parser.error("ingestion needs --landing")
    if options.command == "query" and options.competitions:
        if "codes" not in inspect.signature(QUERIES[options.name]).parameters:
            parser.error(f"{options.name} takes no --competitions")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    return 1 if options.run(spark or build_session(), options) is False else 0
