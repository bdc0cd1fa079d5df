"""Helpers to run the reference SQL and compare tables regardless of row or column order."""

from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.definitions import build_job_sql


@cache
def defined(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(build_job_sql(name)).to_arrow_table()


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def index_by_municipality(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(["id_uf", "id_municipio"]).sort_index()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = pdf.round(6).sort_values([field.name for field in sort_fields]).index
    return pdf.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, with a float tolerance to allow for summation order."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    expected = expected.select(actual.column_names)
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-7, atol=1e-8
    )
