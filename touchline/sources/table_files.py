"""Parquet storage for warehouse tables, with incremental updates that limit write amplification.

Folders are immutable. Each operation writes new folders and returns an updated manifest for a commit to publish.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, expr, lit

from touchline.operators.joins import lookup
from touchline.operators.merge import upsert_patches, keep_latest_patch_rows
from touchline.sources.files import FileSystem
from touchline.sources.scratch import materialize_with_metrics

# Tombstone flag: an incoming row with this column set to true deletes the stored rows with its key.
REMOVED_COLUMN = "_removed"

# Appended folders are only merged once their count exceeds this threshold.
_MAX_UNMERGED_FOLDERS = 8


@dataclass(frozen=True)
class TableFiles:
    """A manifest of the folders that make up a table.

    Attributes:
        folders: Base folders, holding the rows of every partition not listed in `parts`.
        sizes: Row counts for the base folders written by the warehouse itself.
        part_by, sort_by: An optional partition expression and sort order. The expression is SQL for a
            low-cardinality integer, such as a month.
        parts: The folders of each rewritten partition. An emptied partition maps to an empty list.
        patches: Patch folders, applied in order. Each replaces the rows with matching keys.
    """

    ddl: str
    folders: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    part_by: str = ""
    sort_by: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patch_key: list[str] = field(default_factory=list)

    @property
    def is_blank(self) -> bool:
        return not (self.folders or self.parts or self.patches)


class TableStore:
    """Reads and writes table folders under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def read(self, files: TableFiles) -> DataFrame:
        """Read a table, applying rewritten partitions and patches on top of its base folders."""
        df = self._scan(files.ddl, files.folders)
        if files.parts:
            rewritten_df = self._scan(
                files.ddl, list(itertools.chain(*files.parts.values()))
            )
            base_filter = f"{files.part_by} NOT IN ({', '.join(files.parts)})"
            df = (
                df.filter(base_filter).unionByName(rewritten_df)
                if files.folders
                else rewritten_df
            )
        return (
            _apply_changes(df, self._patch_rows(files), files.patch_key)
            if files.patches
            else df
        )

    def difference(self, old: TableFiles, new: TableFiles) -> DataFrame:
        """Return the symmetric difference of two table versions, skipping unchanged partitions."""
        if old == new:
            return self._scan(new.ddl, [])
        unchanged_parts = {
            part: []
            for part, folders in old.parts.items()
            if new.parts.get(part) == folders
        }
        if old.patches == new.patches:
            old, new = (
                replace(files, parts=files.parts | unchanged_parts)
                for files in (old, new)
            )
        old_df, new_df = self.read(old), self.read(new)
        signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
            new_df.withColumn("_sign", lit(1))
        )
        return (
            signed_df.groupBy(*new_df.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign <> 0")
            .drop("_sign")
        )

    def write(self, name: str, rows: DataFrame) -> TableFiles:
        """Write the rows to a new folder and return the manifest of a table containing only those rows."""
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self._root}/{folder}"
        )
        sizes = {folder: observation.get["rows"]} if observation.get["rows"] else {}
        return TableFiles(get_schema_ddl(rows), list(sizes), sizes)

    def appended(self, name: str, files: TableFiles, rows: DataFrame) -> TableFiles:
        """Append rows to an unpartitioned table and return the updated manifest.

        Uses size-tiered compaction: the newest folders are merged with the preceding one whenever their combined
        row count exceeds half of its own. The folder count and the number of times a row is written therefore grow
        logarithmically with table size.
        """
        if files.part_by:
            raise ValueError(
                f"{name} is laid out in parts, and takes rows by upsert only."
            )
        files = self.compacted(name, files)
        added = self.write(name, rows)
        folders, sizes = files.folders + added.folders, files.sizes | added.sizes
        if added.folders and len(folders) > _MAX_UNMERGED_FOLDERS:
            to_merge = [folders.pop()]
            while (
                folders
                and folders[-1] in sizes
                and sizes[folders[-1]] < 2 * sum(map(sizes.get, to_merge))
            ):
                to_merge.append(folders.pop())
            merged = (
                self.write(name, self._scan(files.ddl, to_merge).hint("rebalance"))
                if to_merge[1:]
                else added
            )
            folders, sizes = folders + merged.folders, sizes | merged.sizes
        return replace(
            files,
            folders=folders,
            sizes={folder: sizes[folder] for folder in folders if folder in sizes},
        )

    def patched(
        self, name: str, files: TableFiles, updates: DataFrame, key: Sequence[str]
    ) -> TableFiles:
        """Upsert using merge-on-read: write only the updates, as a patch for readers to apply."""
        if files.patch_key != list(key):
            files = self.compacted(name, files)
        patch_folders = self.write(name, updates).folders
        return (
            replace(files, patches=files.patches + patch_folders, patch_key=list(key))
            if patch_folders
            else files
        )

    def merged(
        self, name: str, files: TableFiles, updates: DataFrame, key: Sequence[str]
    ) -> TableFiles:
        """Upsert using copy-on-write, leaving no patches. For partitioned tables, rewrite only affected partitions."""
        if files.patch_key == list(key):
            flagged_df = (
                updates
                if REMOVED_COLUMN in updates.columns
                else updates.withColumn(REMOVED_COLUMN, lit(False))
            )
            updates = upsert_patches(self._patch_rows(files), [flagged_df], key)
            files = replace(files, patches=[], patch_key=[])
        files = self.compacted(name, files)
        if not files.part_by:
            return self.write(name, _apply_changes(self.read(files), updates, key))

        not_removed = (
            f"{REMOVED_COLUMN} IS NOT TRUE"
            if REMOVED_COLUMN in updates.columns
            else "true"
        )
        updates, metrics = materialize_with_metrics(
            updates, f"collect_set(IF({not_removed}, {files.part_by}, NULL)) AS parts"
        )
        matched_df = lookup(self.read(files), updates.select(*key), key, "semi")
        matched_parts = [
            part
            for (part,) in matched_df.selectExpr(files.part_by).distinct().collect()
        ]
        affected_parts = {str(part) for part in (*metrics["parts"], *matched_parts)}
        if not affected_parts:
            return files
        pruned_files = replace(
            files,
            folders=files.folders if affected_parts - files.parts.keys() else [],
            parts={
                part: folders if part in affected_parts else []
                for part, folders in files.parts.items()
            },
        )
        stored_df = self.read(pruned_files).filter(
            f"{files.part_by} IN ({', '.join(sorted(affected_parts))})"
        )
        rewritten_parts = self._write_parts(
            name, files, _apply_changes(stored_df, updates, key)
        )
        return replace(
            files,
            parts=files.parts | {part: [] for part in affected_parts} | rewritten_parts,
        )

    def compacted(self, name: str, files: TableFiles) -> TableFiles:
        """Merge any patches into the table without changing its contents, and return the updated manifest."""
        if not files.patches:
            return files
        return self.merged(
            name,
            replace(files, patches=[], patch_key=[]),
            self._patch_rows(files),
            files.patch_key,
        )

    def _write_parts(
        self, name: str, files: TableFiles, rows: DataFrame
    ) -> dict[str, list[str]]:
        folder = f"{name}/{uuid.uuid4().hex}"
        # Rebalance so that large partitions are split across tasks and small ones produce a single file.
        rebalanced_df = rows.withColumn("part", expr(files.part_by)).hint(
            "rebalance", "part"
        )
        rebalanced_df.sortWithinPartitions("part", *files.sort_by).write.parquet(
            f"{self._root}/{folder}", None, "part"
        )
        entries = FileSystem(self._spark, self._root).names(f"{self._root}/{folder}")
        return {
            entry.removeprefix("part="): [f"{folder}/{entry}"]
            for entry in entries
            if entry.startswith("part=")
        }

    def _patch_rows(self, files: TableFiles) -> DataFrame:
        """Read all patches in a single scan, keeping the rows from the latest patch for each key."""
        df = self._scan(f"{files.ddl}, {REMOVED_COLUMN} boolean", files.patches)
        if len(files.patches) == 1:
            return df
        patch_names = lit([patch.rpartition("/")[2] for patch in files.patches])
        patch_index = array_position(
            patch_names, expr("split_part(_metadata.file_path, '/', -2)")
        )
        return keep_latest_patch_rows(
            df.withColumn("_patch", patch_index), files.patch_key
        )

    def _scan(self, ddl: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], ddl).limit(0)
        paths = [
            folder if urlparse(folder).scheme else f"{self._root}/{folder}"
            for folder in folders
        ]
        return self._spark.read.schema(ddl).parquet(*paths)


def get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {data_type}" for column, data_type in rows.dtypes)


def _apply_changes(
    stored_df: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    if REMOVED_COLUMN not in updates.columns:
        return upsert_patches(stored_df, [updates], key)
    flagged_df = stored_df.withColumn(REMOVED_COLUMN, lit(False))
    return (
        upsert_patches(flagged_df, [updates], key)
        .filter(f"{REMOVED_COLUMN} IS NOT TRUE")
        .drop(REMOVED_COLUMN)
    )
