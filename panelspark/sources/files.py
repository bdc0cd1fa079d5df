"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from panelspark.session import new_scratch_path


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._system.isDirectory(self._child(""))

    def is_taken(self) -> bool:
        """Return whether the path exists, as either a folder or a file."""
        return self._system.exists(self._child(""))

    def size(self) -> int:
        """Return the size in bytes of the file at the path, or of all files under it."""
        return self._system.getContentSummary(self._child("")).getLength()

    def modified_at(self) -> int:
        """Return the path's modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(self._child("")).getModificationTime()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, or ``[]`` if it's missing."""
        folder = self._child(subfolder)
        if not self._system.isDirectory(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(folder)
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job has written {self.path}/{name}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder shared by all executors, and delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark))
    folder._system.mkdirs(folder._child(""))
    try:
        yield folder.path
    finally:
        folder._system.delete(folder._child(""), True)


class VersionLog:
    """Append-only log of numbered JSON records in a folder. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def _newest_number(self) -> int:
        names = [name for name in self._folder.names() if name.endswith(".json")]
        return int(names[-1].removesuffix(".json")) if names else 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the log is empty."""
        version = self._newest_number()
        return self._folder.read_json(f"{version:010d}.json") if version else None

    def add(self, record: dict[str, Any]) -> None:
        """Atomically append ``record`` as the latest version."""
        self._folder.create_json(f"{self._newest_number() + 1:010d}.json", record)
