"""Utilities for small metadata files on any file system that Spark supports."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modification_times(self, directory: str) -> dict[str, float]:
        """Return the modification time of each directory entry, in epoch seconds."""
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1_000
            for entry in entries
        }

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def delete(self, directory: str) -> None:
        """Recursively delete a scratch directory that the caller created during this run."""
        self._fs.delete(self._path(directory), True)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write ``value`` to a new JSON file, failing if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(json.dumps(value), "utf-8"))
        finally:
            stream.close()
