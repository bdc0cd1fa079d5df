"""Ingestion of landed source files into typed bronze tables.

Each job reads its files from ``folder`` if given, otherwise from the landing table in
``data_dir``. If a header is missing a declared column, the entire file is quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import YEARS
from panelspark.operators.quality import Check, covers_years, rule
from panelspark.plans.class_sizes import MUNICIPAL_CLASS_SIZES
from panelspark.plans.development import DEVELOPMENT_INDICATORS
from panelspark.plans.layers import Run
from panelspark.plans.students import ABSENT_WITH_SCORE, DECLARED_CELLS
from panelspark.session import run_concurrently
from panelspark.sources import delimited
from panelspark.sources.delimited import FileFormat

STUDENT_FILES = FileFormat(
    "aluno", "nu_ano_avaliacao", DECLARED_CELLS, encoding="ISO-8859-1"
)
INDICATOR_FILES = FileFormat(
    "atlas",
    "ano",
    DEVELOPMENT_INDICATORS.raw.cells,
    headers={"codmun7": "Codmun7", "municipio": "Município"},
)
CLASS_SIZE_SHEETS = FileFormat(
    "atu", "nu_ano_censo", MUNICIPAL_CLASS_SIZES.raw.cells, header_line=9
)


def _ingest(
    run: Run,
    file_format: FileFormat,
    folder: str | None,
    checks: Sequence[Check],
    keep_other_columns: bool = False,
) -> DataFrame:
    if folder is None:
        chunks = delimited.read_chunks_from_table(
            run.spark, run.data_dir, file_format.kind
        )
    else:
        chunks = delimited.read_chunks_from_folder(run.spark, folder)
    table_name = f"arquivos_{file_format.kind}"
    parsed_df = delimited.read_rows(chunks, file_format)
    if not keep_other_columns:
        parsed_df = parsed_df.drop("other_columns")
    stored_df, _ = run_concurrently(
        lambda: run.publish_checked(
            "bronze", table_name, parsed_df, checks, file_format.year
        ),
        lambda: run.warehouse.quarantine(
            table_name, delimited.rejected_files(chunks, file_format)
        ),
    )
    return stored_df.drop("other_columns")


def student_files_to_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest ISO-8859-1 student files, publishing only if every assessment year is present."""
    checks = (
        *covers_years(YEARS, STUDENT_FILES.year),
        rule("absent_with_score", ABSENT_WITH_SCORE, critical=False),
    )
    return _ingest(Run(spark, data_dir, output_dir), STUDENT_FILES, folder, checks)


def indicator_files_to_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest indicator files with decimal commas, retaining undeclared indicators in the table."""
    checks = (Check("min_count", "min_count", value=1, critical=False),)
    run = Run(spark, data_dir, output_dir)
    return _ingest(run, INDICATOR_FILES, folder, checks, keep_other_columns=True)


def class_size_sheets_to_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    header_line: int = CLASS_SIZE_SHEETS.header_line,
) -> DataFrame:
    """Ingest class size sheets, skipping footnotes and the title rows above the header."""
    file_format = replace(CLASS_SIZE_SHEETS, header_line=header_line)
    return _ingest(
        Run(spark, data_dir, output_dir),
        file_format,
        folder,
        covers_years(YEARS, file_format.year),
    )
