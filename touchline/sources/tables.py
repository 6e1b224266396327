"""Read league tables, feeds and responses with their declared schemas.

A data folder stores each input as `<name>.parquet`, either a single file or a folder of files. The inputs are the
stored tables (e.g. `stored_matches`), the feeds (e.g. `match_feed`), `responses`, and optional archive tables
(e.g. `archive_matches`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.dates import utc_month_index
from touchline.schema import MATCHES, RESPONSE_DDL, SEASON_TEAMS, TABLES, League, Table
from touchline.session import configure_response_parsing
from touchline.sources.files import FileSystem
from touchline.sources.warehouse import PartitionSpec, Snapshot, Warehouse

# Partition by month, since daily updates affect only a few months. Cluster by season for single-league reads.
MATCH_PARTITION_SPEC = PartitionSpec(
    f"coalesce({utc_month_index('utc_date')}, 0)", ("season_id", "id")
)


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_stored_tables(spark: SparkSession, data_dir: str) -> League:
    """Read the five stored tables from a data folder, or from its latest commit if it is a warehouse root."""
    snapshot = Warehouse(spark, str(data_dir)).snapshot()
    if snapshot.tables:
        return read_league_tables(snapshot)
    return League(
        lambda table: spark.read.schema(table.ddl).parquet(
            get_input_path(data_dir, table.stored_name)
        )
    )


def read_feeds(spark: SparkSession, data_dir: str) -> League:
    """Read the five feeds from a data folder. Feeds hold unvalidated input rows for the stored tables."""
    return League(
        lambda table: spark.read.schema(table.feed_ddl).parquet(
            get_input_path(data_dir, table.feed)
        )
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses from a data folder."""
    return read_landing(spark, get_input_path(data_dir, "responses"))


def read_landing(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses from `path` as Parquet, JSON Lines or any other format Spark supports."""
    reader = configure_response_parsing(spark).read.schema(RESPONSE_DDL)
    return reader.option("mode", "FAILFAST").format(file_format).load(path)


def read_archive(spark: SparkSession, data_dir: str) -> League:
    """Read the archive tables from a data folder, treating missing tables as empty."""

    def read_table(table: Table) -> DataFrame:
        path = get_input_path(data_dir, table.archive_name)
        if FileSystem(spark, path).exists(path):
            return spark.read.schema(table.ddl).parquet(path)
        return spark.createDataFrame([], table.ddl).limit(0)

    return League(read_table)


def get_archive_only_rows(archive: League, stored: League) -> League:
    """Return archive rows whose keys are not in the stored tables, with roster pairs deduplicated."""

    def exclude_stored_keys(table: Table) -> DataFrame:
        archive_df = archive.roster if table is SEASON_TEAMS else archive[table]
        return archive_df.join(stored[table], list(table.key), "anti")

    return League(exclude_stored_keys)


def union_with_archive(stored: League, archive: League) -> League:
    """Union the stored rows with those from `get_archive_only_rows`, flagging the latter with `is_archived`."""
    archive_only = get_archive_only_rows(archive, stored)
    return League(
        lambda table: stored[table]
        .selectExpr("*", "false AS is_archived")
        .union(archive_only[table].selectExpr("*", "true"))
    )


def create_league_tables(
    warehouse: Warehouse, data_dir: str | None = None, tables: Iterable[Table] = TABLES
) -> None:
    """Create any league tables missing from the warehouse, leaving existing tables unchanged.

    A new table references the files of the stored table in `data_dir` without copying them, or starts empty if
    there is none. Its declared schema is extended with `load_seq`, which identifies the run that wrote each row and
    is null for the initial rows.

    Raises:
        FileNotFoundError: If `data_dir` contains no stored tables, which usually means the path is wrong.
    """
    locations = {}
    if data_dir:
        fs = FileSystem(warehouse.spark, str(data_dir))
        paths = {table: get_input_path(data_dir, table.stored_name) for table in TABLES}
        locations = {table: path for table, path in paths.items() if fs.exists(path)}
        if not locations:
            raise FileNotFoundError(f"{data_dir} holds no stored table.")
    with warehouse.transaction() as txn:
        for table in tables:
            partition_spec = (
                MATCH_PARTITION_SPEC if table is MATCHES else PartitionSpec()
            )
            txn.create(
                table.name,
                f"{table.ddl}, load_seq bigint",
                locations.get(table),
                partition_spec,
            )


def read_league_tables(snapshot: Snapshot) -> League:
    """Read the five league tables from a warehouse snapshot."""
    return League(lambda table: snapshot.table(table.name).drop("load_seq"))
