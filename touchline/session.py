"""Spark session setup for the command-line interface."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A daily run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Applications are single-user, so streams can share the session's class loader and codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults, applied only when not already set by the cluster or the caller.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Keep the last value when a response has duplicate JSON keys. Spark only exposes this as a session setting.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# On a cluster, start with many shuffle partitions and let adaptive query execution coalesce the small ones.
_PARTITIONS_PER_CORE = 8
_MIN_CLUSTER_PARTITIONS = 2000


def build_session(
    name: str = "touchline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's settings. Master and resources come from `spark-submit` or `settings`."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    num_partitions = spark.sparkContext.defaultParallelism
    if not spark.sparkContext.master.startswith("local"):
        num_partitions = max(
            _PARTITIONS_PER_CORE * num_partitions, _MIN_CLUSTER_PARTITIONS
        )
    for key, value in {
        **PREFERRED_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_response_parsing(spark)


def configure_response_parsing(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys when parsing responses. Called by `build_session` and the response readers."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run inside the block, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
