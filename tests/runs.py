"""Run a test module's jobs concurrently, since a single job would leave most cores idle."""

import inspect
from collections.abc import Callable
from concurrent.futures import Executor, Future
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse


class JobRuns:
    """Submit and track jobs, each with its own output directory."""

    def __init__(self, spark: SparkSession, pool: Executor, folder: Path) -> None:
        self._spark = spark
        self._pool = pool
        self._folder = folder
        self._started: dict[Callable, Future] = {}

    def start(self, job: Callable, data_dir: str, **options) -> None:
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = self.output(job).root
        self._started[job] = self._pool.submit(
            lambda: checkpoint(job(self._spark, data_dir, **options))
        )

    def rows(self, job: Callable) -> DataFrame:
        """Wait for the job and return its DataFrame, or re-raise its exception."""
        return self._started[job].result()

    def output(self, job: Callable) -> Warehouse:
        return Warehouse(self._spark, self._folder / job.__name__)

    def report(self, job: Callable, name: str) -> DataFrame:
        """Wait for the job and read the named report table from its output."""
        self.rows(job)
        return self.output(job).table("reports", name).read()
