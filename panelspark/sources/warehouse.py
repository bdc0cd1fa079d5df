"""Parquet tables with atomic commits.

Spark writes new files alongside the old ones, then a small manifest lists the folders that make up
the table. This allows staged rows to be validated before readers see them. An interrupted job
leaves the last published snapshot intact, and no job deletes anything.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelspark.session import new_scratch_path
from panelspark.sources.files import Folder, VersionLog

PROCESSED_AT_COLUMN = "_processed_at"
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class Snapshot:
    """A table version: its data folders (or their remaining active files) and last batch ID."""

    schema: StructType
    folders: tuple[str, ...]
    batch: int = -1
    published_at: float = 0.0


def _extract_partition(folder: str) -> str:
    """Extract the partition, e.g. 'ano=2024' from 'write=<id>/ano=2024' or a file under it."""
    return f"{folder}/".split("/")[1]


class Table:
    """A single-writer table, partitioned by the ``year`` column if one is given."""

    def __init__(self, spark: SparkSession, path: str, year: str | None = None) -> None:
        self.path = path
        self.year = year
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._history = VersionLog(spark, f"{path}/published")

    def snapshot(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none."""
        manifest = self._history.latest()
        if manifest is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            schema,
            tuple(manifest["folders"]),
            manifest["batch"],
            manifest["published_at"],
        )

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self.snapshot() is not None

    def years(self) -> list[int]:
        """List the published year partitions without scanning any data."""
        snapshot = self.snapshot()
        values = {
            _extract_partition(f).partition("=")[2]
            for f in (snapshot.folders if snapshot else ())
        }
        return sorted(int(value) for value in values if value.lstrip("-").isdigit())

    def has_batch(self, batch: int) -> bool:
        """Return whether a micro-batch has already been committed to the table."""
        snapshot = self.snapshot()
        return snapshot is not None and batch <= snapshot.batch

    def locations(self, snapshot: Snapshot | None = None) -> list[str]:
        """List the Parquet paths of the published table or a staged snapshot."""
        return [
            f"{self._data.path}/{name}"
            for name in (snapshot or self._current()).folders
        ]

    def _current(self) -> Snapshot:
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return snapshot

    def read(
        self, snapshot: Snapshot | None = None, located: bool = False
    ) -> DataFrame:
        """Read the published table or a staged snapshot. ``located`` adds a source file column."""
        snapshot = snapshot or self._current()
        if snapshot.folders:
            reader = self._spark.read.schema(snapshot.schema).option(
                "basePath", self._data.path
            )
            df = reader.parquet(*self.locations(snapshot))
        else:
            df = self._spark.createDataFrame([], snapshot.schema)
        columns = [f"`{name}`" for name in snapshot.schema.names]
        if located:
            columns.append(
                f"substring_index(_metadata.file_path, '/', -3) AS {FILE_COLUMN}"
            )
        return df.selectExpr(*columns)

    def stage(self, rows: DataFrame) -> Snapshot:
        """Write rows to a staged snapshot that is not yet visible to readers."""
        folder = f"write=w{uuid.uuid4().hex}"
        if self.year is None:
            rows.write.parquet(f"{self._data.path}/{folder}")
            return Snapshot(rows.schema, (folder,))
        rows.write.partitionBy(self.year).parquet(f"{self._data.path}/{folder}")
        partitions = [
            name
            for name in self._data.names(folder)
            if name.startswith(f"{self.year}=")
        ]
        return Snapshot(rows.schema, tuple(f"{folder}/{name}" for name in partitions))

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a snapshot as the current table version."""
        schema = snapshot.schema.jsonValue()
        self._history.add(
            {**vars(snapshot), "schema": schema, "published_at": time.time()}
        )

    def replace(self, rows: DataFrame, batch: int = -1) -> DataFrame:
        """Overwrite the whole table and read it back."""
        staged = replace(self.stage(rows), batch=batch)
        self.publish(staged)
        return self.read(staged)

    def _folders(self) -> tuple[str, ...]:
        snapshot = self.snapshot()
        return snapshot.folders if snapshot else ()

    def _extend(
        self, retained_paths: Iterable[str], staged: Snapshot, batch: int = -1
    ) -> None:
        self.publish(
            replace(staged, folders=(*retained_paths, *staged.folders), batch=batch)
        )

    def replace_years(self, rows: DataFrame) -> None:
        """Overwrite the year partitions present in ``rows``, leaving the others untouched."""
        staged = self.stage(rows)
        staged_partitions = {_extract_partition(folder) for folder in staged.folders}
        self._extend(
            (
                f
                for f in self._folders()
                if _extract_partition(f) not in staged_partitions
            ),
            staged,
        )

    def append(
        self, rows: DataFrame, batch: int, instead_of: Collection[str] = ()
    ) -> None:
        """Append a micro-batch idempotently, replacing any files listed in ``instead_of``."""
        if self.has_batch(batch):
            return
        active_paths = set(self._folders())
        for folder in active_paths & {file.rpartition("/")[0] for file in instead_of}:
            active_paths.remove(folder)
            active_paths.update(
                f"{folder}/{n}"
                for n in self._data.names(folder)
                if n.endswith(".parquet")
            )
        self._extend(
            sorted(active_paths.difference(instead_of)), self.stage(rows), batch
        )

    def unused_locations(self) -> list[str]:
        """List superseded and unpublished write folders, safe to delete while no job is running."""
        referenced = {folder.partition("/")[0] for folder in self._folders()}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]


class Warehouse:
    """The output folder of one run, with tables in layers such as ``gold`` and ``reports``.

    ``root`` defaults to a new scratch folder under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self.started_at = datetime.now(UTC)

    def table(self, layer: str, name: str, year: str | None = None) -> Table:
        """Return the named table in a layer."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", year)

    def _tables(self, layer: str) -> list[Table]:
        return [
            self.table(layer, name)
            for name in Folder(self.spark, self.root).names(layer)
        ]

    def unused_locations(self) -> list[str]:
        """List the folders that no published table references, across all layers."""
        tables = (
            t
            for layer in Folder(self.spark, self.root).names()
            for t in self._tables(layer)
        )
        return [location for table in tables for location in table.unused_locations()]

    def last_published(self, layer: str) -> float:
        """Return the latest publish time of any table in a layer, in seconds since the epoch."""
        snapshots = (table.snapshot() for table in self._tables(layer))
        return max(
            (snapshot.published_at for snapshot in snapshots if snapshot), default=0.0
        )

    def model_path(self, name: str) -> str:
        """Return the storage path for a fitted model or its learned statistics."""
        return f"{self.root}/models/{name}"

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add a processing timestamp column set to this run's start time."""
        return rows.withColumn(PROCESSED_AT_COLUMN, lit(self.started_at))

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a report and read it back, so that it is computed only once."""
        return self.table("reports", name).replace(rows)

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish rejected rows to the quarantine layer with the run's timestamp."""
        return self.table("quarantine", name).replace(self.stamp(rows))
