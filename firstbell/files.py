"""Path utilities for small non-table files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass
class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.path = os.fspath(self.path)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def unused_child(self, prefix: str) -> OwnedPath:
        """Return a unique child path that will not collide with other runs. The path is not created."""
        return OwnedPath(self.spark, (self / f"{prefix}-{uuid.uuid4().hex[:12]}").path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isDirectory()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._matches(pattern))

    def children(self, pattern: str) -> list[HadoopPath]:
        """List the entries in this directory that match a glob pattern."""
        return [self / status.getPath().getName() for status in self._matches(pattern)]

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or ()

    def publish_as(self, target: HadoopPath) -> None:
        """Rename a fully written file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")


class OwnedPath(HadoopPath):
    """A path generated by the current run, and therefore the only kind the run is allowed to delete."""

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
