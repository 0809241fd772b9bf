"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path whose file system is resolved from the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        fs, path = (self / name)._resolve()
        fs.create(path, True).close()

    def matches(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match a glob pattern."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path) or []
        return [
            HadoopPath(self.spark, status.getPath().toString()) for status in statuses
        ]

    @contextmanager
    def temporary_child(self) -> Iterator[HadoopPath]:
        """Yield a new, uniquely named subdirectory, deleted on success and kept on failure."""
        temp_dir = self / uuid.uuid4().hex
        temp_dir.create()
        yield temp_dir
        fs, path = temp_dir._resolve()
        fs.delete(path, True)
