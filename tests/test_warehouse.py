"""Test atomic table writes and resolution of the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from panelspark.session import literal_frame, new_scratch_path, get_checkpoint_dir
from panelspark.sources.raw import read_dataset
from panelspark.sources.warehouse import Table


def rows(spark, *records):
    return literal_frame(spark, records, "ano int, name string")


def content(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), "ano")
    table.replace(rows(spark, (2023, "a"), (2024, "b")))
    return table


def test_failed_and_staged_writes_are_not_visible_to_readers(spark, table):
    table.stage(rows(spark, (2025, "staged")))
    failing_df = spark.range(4).selectExpr(
        "2025 AS ano", "IF(id < 3, 'x', raise_error('stop')) AS name"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert content(table) == [(2023, "a"), (2024, "b")]


def test_replace_years_preserves_other_partitions(spark, table):
    unchanged_paths = [path for path in table.locations() if path.endswith("2023")]
    table.replace_years(rows(spark, (2024, "c"), (2025, "d")))
    assert content(table) == [(2023, "a"), (2024, "c"), (2025, "d")]
    assert table.years() == [2023, 2024, 2025]
    assert set(unchanged_paths) < set(table.locations())


def test_superseded_and_uncommitted_directories_are_listed_as_unused(spark, table):
    initial_dir = table.locations()[0].rpartition("/")[0]
    staged_dir = table.locations(table.stage(rows(spark, (2025, "x"))))[0].rpartition(
        "/"
    )[0]
    table.replace_years(rows(spark, (2024, "c")))
    assert table.unused_locations() == [staged_dir]
    table.replace_years(rows(spark, (2023, "d")))
    assert set(table.unused_locations()) == {initial_dir, staged_dir}


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (0, 0, 1):
        table.append(rows(spark, (2025, str(batch_id))), batch_id)
    assert content(table)[2:] == [(2025, "0"), (2025, "1")]


def test_empty_table_preserves_schema(spark, table):
    assert table.replace(rows(spark)).dtypes == [("ano", "int"), ("name", "string")]
    assert content(table) == []


def test_read_dataset_infers_format_from_path(spark, table, tmp_path):
    (tmp_path / "rows.csv").write_text("ano,name\n2023,a\n")
    parquet_file = next(Path(table.locations()[0]).glob("*.parquet"))
    paths = (tmp_path, parquet_file.parent, parquet_file, tmp_path / "rows.csv")
    assert [read_dataset(spark, path).count() for path in paths] == [2, 1, 1, 1]
    with pytest.raises(ValueError, match="neither"):
        read_dataset(spark, tmp_path / "rows.xlsx")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
