"""Folder operations on the cluster's file system (HDFS, an object store or a shared mount)."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that `text` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class _FileSystem:
    """JVM handles for Hadoop's file system API, looked up once and shared by all folders under one root."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.api = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials.

    Used only for path operations and small control files. Data is always read and written by Spark.
    """

    spark: SparkSession
    path: str
    _fs: _FileSystem

    @staticmethod
    def at(spark: SparkSession, path: str) -> Folder:
        fs = _FileSystem(spark, str(path))
        return Folder(spark, fs.api.makeQualified(fs.path(str(path))).toString(), fs)

    def __truediv__(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{relative_path}", self._fs)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def url_path(self) -> str:
        """The path without scheme and host, percent-encoded as in Spark's `_metadata.file_path`."""
        return self._at().toUri().getRawPath()

    def exists(self, relative_path: str = "") -> bool:
        return self._fs.api.exists(self._at(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and folders that match `pattern`."""
        return sorted(self._matches(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the total size in bytes of each file or folder that matches `pattern`."""
        return {
            path: (
                status.getLen()
                if status.isFile()
                else self._fs.api.getContentSummary(status.getPath()).getLength()
            )
            for path, status in self._matches(pattern).items()
        }

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.api.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._at(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.api.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(relative_path) and self._fs.api.rename(
            temp_path, self._at(relative_path)
        ):
            return True
        self._fs.api.delete(temp_path, False)
        return False

    def create(self) -> None:
        self._fs.api.mkdirs(self._at())

    def move_to(self, destination: Folder) -> None:
        """Rename this folder to `destination`, which must not exist yet."""
        target_path = destination._at()
        self._fs.api.mkdirs(target_path.getParent())
        if destination.exists() or not self._fs.api.rename(self._at(), target_path):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a subfolder with a unique name that starts with `prefix`."""
        return ManagedFolder(
            self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex[:16]}", self._fs
        )

    def _matches(self, pattern: str) -> dict[str, JavaObject]:
        statuses = self._fs.api.globStatus(
            self._fs.path(f"{escape_glob(self.path)}/{pattern}")
        )
        return {
            status.getPath().toString()[len(self.path) + 1 :]: status
            for status in statuses or ()
        }

    def _at(self, relative_path: str = "") -> JavaObject:
        return self._fs.path(
            f"{self.path}/{relative_path}" if relative_path else self.path
        )


class ManagedFolder(Folder):
    """A folder whose name was generated by this process. These are the only folders the library can delete."""

    def remove(self) -> None:
        self._fs.api.delete(self._at(), True)

    def remove_at_exit(self) -> None:
        self.create()
        self._fs.api.deleteOnExit(self._at())
