"""Readers for raw tables, which store source values as unparsed strings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.keys import require_columns
from panelspark.session import literal_frame, tune_partitioning
from panelspark.sources.files import Folder
from panelspark.sources.warehouse import Table

log = logging.getLogger(__name__)

# Every raw table numbers its rows in delivery order; deduplication keeps the lowest number.
SEQUENCE = "linha"

# Whole-stage codegen fuses a projection into one method, and the JVM doesn't JIT-compile methods
# above 8 KB. A lambda keeps a wide table's parsers in small methods, which run three times as fast.
WIDE_TABLE_THRESHOLD = 20
_CODEGEN_BARRIER = f"transform(array({SEQUENCE}), same -> same)[0] AS {SEQUENCE}"

CellParser = Callable[[str], str]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class RawTable:
    """Schema of a raw table, mapping each declared column to its parser.

    ``optional`` columns occur in only some publications. They are read with schema merging, and
    are null if no file contains them. A missing table is read as empty unless it is ``required``.
    """

    name: str
    year: str
    cells: Mapping[str, CellParser]
    optional: tuple[str, ...] = ()
    lineage: tuple[str, ...] = (SEQUENCE,)
    required: bool = True

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the untyped rows, raising an error that lists any missing required columns.

        Also tunes the session's partitioning for the table's size; see ``tune_partitioning``.
        """
        path = table_path(data_dir, self.name)
        folder = Folder(spark, path)
        if not self.required and not folder.is_taken():
            log.error("%s is missing; going on without its rows", path)
            columns_ddl = ", ".join(f"{name} string" for name in self.cells)
            return literal_frame(spark, [], f"{SEQUENCE} long, {columns_ddl}")
        raw_df = spark.read.option("mergeSchema", bool(self.optional)).parquet(path)
        required_columns = [
            name for name in (*self.lineage, *self.cells) if name not in self.optional
        ]
        require_columns(raw_df, required_columns, self.name)
        if folder.is_taken():
            tune_partitioning(spark, folder.size())
        return raw_df

    def typed(self, raw_df: DataFrame, every_cell: bool = False) -> DataFrame:
        """Parse the declared columns into bronze types, keeping all rows and source column names.

        Set ``every_cell`` if all columns will be used downstream rather than just a few.
        """
        available_columns = set(raw_df.columns)
        string_exprs = {
            name: f"string({name if name in available_columns else 'NULL'})"
            for name in self.cells
        }
        typed_exprs = (
            f"{parser(string_exprs[name])} AS {name}"
            for name, parser in self.cells.items()
        )
        is_wide = every_cell or len(string_exprs) > WIDE_TABLE_THRESHOLD
        lineage_exprs = (
            _CODEGEN_BARRIER if is_wide and name == SEQUENCE else name
            for name in self.lineage
        )
        return raw_df.selectExpr(*lineage_exprs, *typed_exprs)

    def bronze(
        self, spark: SparkSession, data_dir: str, every_cell: bool = False
    ) -> DataFrame:
        """Read the table from ``data_dir`` and return its typed rows."""
        return self.typed(self.read(spark, data_dir), every_cell)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, a Parquet folder, a Parquet file or a CSV file with a header."""
    path = str(path)
    if Folder(spark, path).exists():
        table = Table(spark, path)
        return (
            table.read()
            if table.exists()
            else spark.read.parquet(path, mergeSchema=True)
        )
    if path.lower().endswith((".parquet", ".pq")):
        return spark.read.parquet(path)
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    raise ValueError(f"{path} is neither a folder, a Parquet file nor a CSV file")
