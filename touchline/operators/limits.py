"""Size thresholds that operators use to choose a strategy and partition their work. All are session-configurable."""

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.touchline.broadcastRows"
LARGE_GROUP_SETTING = "spark.touchline.largeGroupRows"
TASK_ROWS_SETTING = "spark.touchline.taskRows"


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count at which a narrow DataFrame is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, "250000"))


def large_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(LARGE_GROUP_SETTING, "20000"))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count high enough to use every core and to bound the rows each task holds in memory."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-row_count // int(spark.conf.get(TASK_ROWS_SETTING, "250000"))),
    )
