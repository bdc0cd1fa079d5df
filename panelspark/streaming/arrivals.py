"""Read student records as a file stream and run streaming queries over all available input."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelspark.plans.students import RECORDS
from panelspark.sources.files import Folder, VersionLog
from panelspark.sources.raw import SEQUENCE, table_path
from panelspark.sources.warehouse import Warehouse

RECORD_SCHEMA = ", ".join(
    (
        f"{SEQUENCE} long",
        *(f"{name} string" for name in RECORDS.cells),
        "enviado_em timestamp",
        "arquivo string",
    )
)
BYTES_PER_BATCH = 32 << 30
ROWS_PER_LANDED_FILE = 5_000_000
# Cap each micro-batch at this fraction of the table, however small, to limit work lost on failure.
MAX_BATCH_FRACTION = 0.4


def _sync_landing_folder(warehouse: Warehouse, source: Folder) -> Folder:
    """Split a single source file into landing files, appending only rows not already landed."""
    spark = warehouse.spark
    root = f"{warehouse.root}/landing/{RECORDS.name}"
    landing = Folder(spark, f"{root}/files")
    version_log = VersionLog(spark, f"{root}/versions")
    source_version = {"bytes": source.size(), "modified_at": source.modified_at()}
    if source_version != version_log.latest():
        reader = spark.read.schema(RECORD_SCHEMA)
        df = reader.parquet(source.path)
        rows_per_task = (
            df.count()
            * MAX_BATCH_FRACTION
            / (spark.sparkContext.defaultParallelism + 1)
        )
        if landing.exists():
            df = df.exceptAll(reader.parquet(landing.path))
        rows_per_file = min(math.ceil(rows_per_task), ROWS_PER_LANDED_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing.path, mode="append"
        )
        version_log.add(source_version)
    return landing


def read_student_stream(
    warehouse: Warehouse, data_dir: str, bytes_per_batch: int
) -> DataFrame:
    """Read the raw student table as a stream with size-limited micro-batches.

    A source folder is monitored for new files. A micro-batch reads at least one whole file, so a
    single-file table is first split into landing files, with new rows appended whenever it changes.
    """
    spark = warehouse.spark
    RECORDS.read(spark, data_dir)
    source = Folder(spark, table_path(data_dir, RECORDS.name))
    folder = source if source.exists() else _sync_landing_folder(warehouse, source)
    max_bytes = min(bytes_per_batch, math.ceil(folder.size() * MAX_BATCH_FRACTION))
    # By default Spark ignores files that are a week older than the newest one.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader.schema(RECORD_SCHEMA).parquet(folder.path, recursiveFileLookup=True)


def catch_up(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available micro-batches with ``write_batch``, resuming from the checkpoint.

    After an interruption, the last micro-batch may be replayed with the same batch ID.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
