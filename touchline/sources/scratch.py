"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from touchline.functions.sql import to_columns
from touchline.sources.files import FileSystem, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="touchline-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_temp_folder().name


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).new_temporary_folder(parent)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = _create_scratch_folder(spark)
    return _application_folders[parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in the block, so long-running jobs don't leak storage."""
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer the table's actual size, so joins broadcast it exactly when
    it is small enough. Downstream reads also benefit from column pruning.

    Args:
        session: The session used to read the table back. Defaults to the session of `rows`.
    """
    spark = session or rows.sparkSession
    folder = _scope_folder.get() or _get_application_folder(spark)
    path = f"{folder.location}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Save the DataFrame as a reliable checkpoint, so it is computed only once.

    This has less overhead than `materialize` and preserves partitioning and ordering, but does not give the
    optimizer the actual size.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def get_checkpoint_strategy(iteration: int) -> Callable[[DataFrame], DataFrame]:
    """Return the function used to persist a loop's state after the given iteration.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so the number of digits in the
    estimate can double on every iteration until planning stalls. Materializing periodically resets the estimate.
    """
    return materialize if iteration % 8 == 7 else checkpoint


def materialize_with_metrics(
    rows: DataFrame,
    *aggregates: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist the DataFrame with `keep`, and collect named SQL aggregates as observed metrics in the same pass."""
    observation = Observation()
    return keep(rows.observe(observation, *to_columns(*aggregates))), observation.get
