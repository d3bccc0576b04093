"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration, so HDFS and object stores are supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path.getFileSystem(self._settings)

    def full_name(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every application."""
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def parquet_columns(self, name: str) -> list[str]:
        """Read column names from a Parquet file's footer. Unlike schema inference, this triggers no Spark job."""
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_cls.open(self._settings, self._child(name))) as reader:
            return [
                column.getName()
                for column in reader.getFileMetaData().getSchema().getFields().toArray()
            ]

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self.location}/{name} was published by another writer"
            )

    def _child(self, name: str):
        return self._path_type(self._path, name)


class TempDirectory(HadoopDirectory):
    """A uniquely named temporary directory owned by this run. A run may only delete directories of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class CommitLog:
    """An append-only log of commit files numbered consecutively from 1. The highest version is current."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = HadoopDirectory(spark, location)

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Uses binary search because a long-running stream produces many commits.
        """
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def current(self) -> str | None:
        return self.read(version) if (version := self.last_number()) else None

    def read(self, version: int) -> str:
        return self._folder.read_text(self._name(version))

    def add(self, version: int, text: str) -> None:
        self._folder.publish_text(self._name(version), text)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
