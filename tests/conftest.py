"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from panelspark.plans.panel import model_matrix
from panelspark.session import build_session
from tests.comparison import defined
from tests.deliveries import write_corrupted_copy

# Tests run many short jobs, for which the optimising JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=512m"
    " -XX:+UseParallelGC -Xms3g -Xmn1g"
)


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles are partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def delivery(tmp_path_factory):
    """Write a corrupted sample dataset, skewed so one municipality has a third of the students."""
    folder = tmp_path_factory.mktemp("delivery")
    write_corrupted_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def students(delivery):
    return defined("students_gold", delivery).to_pandas()


@pytest.fixture(scope="session")
def matrix(delivery):
    pdf = defined("model_matrix", delivery).to_pandas()
    return pdf.set_index(["id_uf", "id_municipio"]).sort_index()
