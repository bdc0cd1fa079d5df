"""Data quality metrics for incoming student records, by the date schools submitted them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import YEARS
from panelspark.functions.cells import (
    MUNICIPALITY_CODE_PATTERN,
    matches,
    municipality_code,
)
from panelspark.functions.expressions import to_aliased_columns, is_in
from panelspark.plans.students import ABSENT_WITH_SCORE, RECORDS, label_conflict
from panelspark.sources.warehouse import Warehouse
from panelspark.streaming.arrivals import BYTES_PER_BATCH, read_student_stream, catch_up

# Derive the date from epoch seconds, because casting to a date would use the session time zone.
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(enviado_em) / 86400)))"

ERROR_CONDITIONS = {
    "bad_year": f"{is_in(RECORDS.year, YEARS)} IS NOT TRUE",
    "missing_id": "id_aluno IS NULL",
    "bad_code": f"{matches(municipality_code('co_municipio'), MUNICIPALITY_CODE_PATTERN)} IS NOT TRUE",
    "missing_score": "vl_proficiencia_lp IS NULL",
    "absent_with_score": ABSENT_WITH_SCORE,
    "label_conflicts": label_conflict("in_alfabetizado", "vl_proficiencia_lp"),
}


def count_daily_errors(records: DataFrame) -> DataFrame:
    """Count raw records and each error type per submission date, for batch or streaming input."""
    error_counts = {
        name: f"count_if({condition})" for name, condition in ERROR_CONDITIONS.items()
    }
    day = to_aliased_columns(sent_day=f"coalesce(string({_UTC_DAY}), 'unknown')")
    return (
        RECORDS.typed(records)
        .groupBy(*day)
        .agg(*to_aliased_columns(row_count="count(*)", **error_counts))
    )


def stream_delivery_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Track errors per submission date. State is one row per day, so late data is never dropped."""
    warehouse = Warehouse(spark, output_dir)
    name = "delivery_quality"
    report = warehouse.table("reports", name)
    counts = count_daily_errors(
        read_student_stream(warehouse, data_dir, bytes_per_batch)
    )
    catch_up(warehouse, name, counts, report.replace, mode="complete")
    return report.read()
