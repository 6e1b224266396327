"""A Parquet warehouse with atomic multi-table transactions.

Data folders are immutable. A transaction writes new folders, then publishes a small, versioned JSON commit file
listing the folders of every table. Readers use the latest commit, so they never see partial writes, and an
interrupted job leaves the previous state intact. Assumes a single writer at a time.
"""

from __future__ import annotations

import contextvars
import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.sources.files import FileSystem
from touchline.sources.scratch import create_output_folder
from touchline.sources.table_files import (
    REMOVED_COLUMN,
    TableFiles,
    TableStore,
    get_schema_ddl,
)

# Number of patches a streaming job's table accumulates before compaction.
INCREMENTAL_PATCHES = 8

_MAX_CONCURRENT_WRITES = 8


class PartitionSpec(NamedTuple):
    """A table's partition expression and sort order. Upserts rewrite individual partitions. See `TableFiles`."""

    part_by: str = ""
    sort_by: Sequence[str] = ()


class Warehouse:
    """A collection of tables under one root folder.

    Args:
        max_patches: The number of patches a table can accumulate before compaction. Below this limit, an upsert
            writes only the incoming rows, as a merge-on-read patch. With 0, every upsert is merged immediately.
    """

    def __init__(self, spark: SparkSession, root: str, max_patches: int = 0):
        self.spark = spark
        self.max_patches = max_patches
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.store = TableStore(spark, self.root)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str, max_patches: int = 0) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, create_output_folder(spark, prefix), max_patches)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest. It remains readable after later commits."""
        version = self._latest_version() if version is None else version
        if not version:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(self.files.read_text(self._commit_path(version)))
        tables = {name: TableFiles(**files) for name, files in commit["tables"].items()}
        return Snapshot(self, version, tables, commit["marks"])

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them atomically if the block and all of its writes succeed."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as writer_pool:
            txn = Transaction(self.snapshot(), writer_pool)
            yield txn
            tables, marks = txn.outcome()
        if (tables, marks) != (txn.before.tables, txn.before.marks):
            manifests = {name: asdict(files) for name, files in tables.items()}
            commit_json = json.dumps(
                {"version": txn.version, "tables": manifests, "marks": marks}, indent=1
            )
            self.files.publish_text(self._commit_path(txn.version), commit_json)

    def compact(self) -> None:
        """Merge all patches into their tables to speed up reads. Table contents are unchanged."""
        with self.transaction() as txn:
            for name in txn.before.tables:
                txn.compact(name)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        version, step = 0, 1
        while self.files.exists(self._commit_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self.files.exists(self._commit_path(version + step))
        return version


@dataclass(frozen=True)
class Snapshot:
    """The tables and job progress markers as of one commit."""

    warehouse: Warehouse
    version: int
    tables: dict[str, TableFiles]
    marks: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def has_files(self, name: str) -> bool:
        """Return whether the table exists and has any folders, partitions or patches."""
        return name in self.tables and not self.tables[name].is_blank

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise LookupError(
                f"The warehouse at {self.warehouse.root} has no table {name}."
            )
        return self.warehouse.store.read(self.tables[name])

    def changed_since(self, base_snapshot: Snapshot, name: str) -> DataFrame:
        """Return the rows inserted or deleted since `base_snapshot`. An update yields both the old and new row."""
        return self.warehouse.store.difference(
            base_snapshot.tables[name], self.tables[name]
        )


class Transaction:
    """A set of staged changes, at most one per table. Writes run concurrently in background threads.

    Attributes:
        version: The version number this transaction will have once committed.
    """

    def __init__(self, base_snapshot: Snapshot, writer_pool: Executor):
        self.before = base_snapshot
        self.version = base_snapshot.version + 1
        self._warehouse = base_snapshot.warehouse
        self._store = base_snapshot.warehouse.store
        self._writers = writer_pool
        self._writes: dict[str, Future[TableFiles]] = {}
        self._marks = dict(base_snapshot.marks)

    def create(
        self,
        name: str,
        ddl: str,
        location: str | None = None,
        layout: PartitionSpec = PartitionSpec(),
    ) -> None:
        """Create a table if it does not exist. If `location` is given, reference its Parquet files without copying."""
        if name not in self.before:
            folders = (
                [FileSystem(self._warehouse.spark, location).qualified(location)]
                if location
                else []
            )
            self._start(
                name,
                lambda: TableFiles(
                    ddl, folders, part_by=layout.part_by, sort_by=list(layout.sort_by)
                ),
            )

    def branch(self, name: str, source: str, ddl: str) -> None:
        """Create a table, if it does not exist, as a shallow clone that shares the files and layout of `source`.

        Columns in `ddl` that are missing from the source are null.
        """
        if name not in self.before:
            self._start(name, lambda: replace(self.before.tables[source], ddl=ddl))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self._start(name, lambda: self._store.write(name, rows))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        self._start(
            name, lambda: self._store.appended(name, self._files(name, rows), rows)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        as_patch: bool = False,
    ) -> None:
        """Upsert rows, replacing all stored rows with matching keys and creating the table if needed.

        Args:
            removed: Keys whose stored rows are deleted even if `rows` has no replacement for them.
            as_patch: Write a patch regardless of `max_patches`, so existing rows are never rewritten.
        """
        files = self._files(name, rows)
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*key, lit(True).alias(REMOVED_COLUMN)),
                allowMissingColumns=True,
            )
        is_patch = not files.is_blank and (
            as_patch or len(files.patches) < self._warehouse.max_patches
        )
        write_fn = self._store.patched if is_patch else self._store.merged
        self._start(name, lambda: write_fn(name, files, rows, key))

    def compact(self, name: str) -> None:
        """Merge a table's patches into it."""
        self._start(name, lambda: self._store.compacted(name, self.before.tables[name]))

    def clear(self, name: str) -> None:
        """Truncate a table."""
        files = self.before.tables[name]
        self._start(
            name,
            lambda: TableFiles(files.ddl, part_by=files.part_by, sort_by=files.sort_by),
        )

    def mark(self, **marks: Any) -> None:
        """Record progress markers. They are committed atomically with the tables, so the two stay consistent."""
        self._marks.update(marks)

    def table(self, name: str) -> DataFrame:
        """Read a table with this transaction's changes applied, blocking until its write completes."""
        if name in self._writes:
            return self._store.read(self._writes[name].result())
        return self.before.table(name)

    def outcome(self) -> tuple[dict[str, TableFiles], dict[str, Any]]:
        """Wait for all writes, then return the table manifests and progress markers to commit."""
        updated_tables = {
            name: future.result() for name, future in self._writes.items()
        }
        return {**self.before.tables, **updated_tables}, self._marks

    def _files(self, name: str, rows: DataFrame) -> TableFiles:
        return self.before.tables.get(name) or TableFiles(get_schema_ddl(rows))

    def _start(self, name: str, write_fn: Callable[[], TableFiles]) -> None:
        if name in self._writes:
            raise ValueError(f"This transaction already changes {name}.")
        thread_target = inheritable_thread_target(self._warehouse.spark)(write_fn)
        self._writes[name] = self._writers.submit(
            contextvars.copy_context().run, thread_target
        )
