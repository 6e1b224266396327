"""File utilities for any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the names of the files and subfolders in a folder."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def new_temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named temporary folder under `parent`."""
        return TemporaryFolder(
            self._system, self._path(f"{parent}/scratch-{uuid.uuid4().hex}")
        )


class TemporaryFolder:
    """A folder created by this application and deleted by `remove` or on application exit."""

    def __init__(self, hadoop_fs, path):
        self._system = hadoop_fs
        self._path = path
        hadoop_fs.mkdirs(path)
        hadoop_fs.deleteOnExit(path)
        self.location: str = path.toString()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
