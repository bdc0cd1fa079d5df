"""Session settings, reliable checkpoints and concurrent submission of Spark jobs."""

from __future__ import annotations

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8

# Records compress to about ten bytes each in Parquet but take twenty times that during a sort,
# so with Spark's defaults of 128 MB and 64 MB a single task would need gigabytes of memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
INPUT_BYTES_PER_SHUFFLE_TASK = 8 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SETTINGS = {
    **PARTITION_SIZE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Compile generated classes once per session and reduce codegen cache evictions.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parsing costs far more than I/O, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_folder_lock = threading.Lock()
_size_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("panelspark")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partitioning(spark: SparkSession, input_bytes: int) -> None:
    """Scale the partition count with input size, for the rest of the session.

    Partition sizes already configured on the session are preserved. Shuffles start with enough
    partitions for the input, and adaptive query execution coalesces the small ones.
    """
    required_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_SHUFFLE_TASK)
    with _size_lock:
        for setting, size in PARTITION_SIZE_SETTINGS.items():
            if spark.conf.get(setting, None) is None:
                spark.conf.set(setting, size)
        default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        if required_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or default_partitions
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="panelspark-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/panelspark-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    *funcs: Callable[[], Any], at_once: int = CONCURRENT_JOBS
) -> list[Any]:
    """Run independent callables in a thread pool so that their Spark jobs share the cluster."""
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once) as pool:
        return [
            future.result()
            for future in [pool.submit(make_inheritable(func)) for func in funcs]
        ]


def map_concurrently(
    func: Callable[[Any], Any], items: Iterable[Any], at_once: int = CONCURRENT_JOBS
) -> list[Any]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(*(partial(func, item) for item in items), at_once=at_once)


def task_count(spark: SparkSession, total_work: int, work_per_task: int) -> int:
    """Return the task count for a workload whose cost is not proportional to its input size."""
    return max(
        math.ceil(total_work / work_per_task), spark.sparkContext.defaultParallelism
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. one row per check or column."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
