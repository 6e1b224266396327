"""File stream sources and a runner that commits each micro-batch as one warehouse transaction.

These jobs set no watermark, because corrections and redeliveries must be handled however late they arrive. Job
state is therefore stored on disk, in warehouse tables or RocksDB, and never on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import FileSystem
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.warehouse import Snapshot, Transaction, Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class LandingSource:
    """A landing directory or single file to stream from, with its rate limit and trigger interval.

    Attributes:
        max_files: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as "1 minute", for polling until the job is stopped. By default the job
            processes the files available at startup and then exits.
    """

    path: str
    file_format: str = "parquet"
    max_files: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession, ddl: str) -> DataFrame:
        # By default Spark ignores files more than a week older than the newest file it has seen.
        reader = (
            spark.readStream.schema(ddl)
            .format(self.file_format)
            .options(mode="FAILFAST", maxFileAge="36500d")
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # A file stream requires a directory or glob, so pass a single file as a glob that matches only that file.
        is_file = FileSystem(spark, self.path).is_file(self.path)
        return reader.load(
            f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        )


def commit_batches(
    job_name: str,
    stream: DataFrame,
    landing: LandingSource,
    warehouse: Warehouse,
    apply_batch: Callable[[Transaction, DataFrame], None],
    aggregated: bool = False,
) -> None:
    """Run a stream from the job's checkpoint, calling `apply_batch` in one transaction per micro-batch.

    Each commit records its batch id, which makes writes idempotent. If the job stops between the warehouse commit
    and Spark's checkpoint commit, the replayed batch is detected and skipped.

    Args:
        aggregated: Whether the stream ends in an aggregation, in which case each batch holds the updated groups.
    """
    spark = warehouse.spark
    marker_key = f"{job_name}_batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so they are only unique within a query id.
        batch_marker = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with scratch_scope(spark), warehouse.transaction() as change:
            if aggregated:
                # Evaluating the batch updates the aggregation state, so evaluate it exactly once, even on replay.
                batch = materialize(batch, session=spark)
            if change.before.marks.get(marker_key) != batch_marker:
                apply_batch(change, batch)
                change.mark(**{marker_key: batch_marker})

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update" if aggregated else "append")
            .option("checkpointLocation", f"{warehouse.root}/_progress/{job_name}")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter `history` to the batch's min/max range of an integer column.

    If the column increases with arrival order, Parquet statistics let the scan skip all but the latest files.
    """
    min_value, max_value = batch.selectExpr(f"min({column})", f"max({column})").first()
    return (
        history.limit(0)
        if min_value is None
        else history.filter(f"{column} >= {min_value} AND {column} <= {max_value}")
    )


def deduplicate_feed_rows(
    batch: DataFrame, snapshot: Snapshot, history_table: str
) -> DataFrame:
    """Deduplicate the batch and drop rows whose `feed_id` is already in `history_table`.

    Unlike a streaming `dropDuplicates`, this deduplicates within each input partition before the shuffle, so a row
    delivered millions of times does not cause skew.
    """
    rows = batch.distinct()
    if not snapshot.has_files(history_table):
        return rows
    return rows.join(
        filter_to_batch_range(snapshot.table(history_table), batch, "feed_id"),
        "feed_id",
        "anti",
    )
