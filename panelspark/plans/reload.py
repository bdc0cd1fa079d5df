"""Incremental reload of the student table by year partition."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.domain import TEST_YEAR, YEARS
from panelspark.functions.expressions import to_aliased_columns
from panelspark.plans.students import RECORDS, STUDENTS
from panelspark.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def _to_silver(raw_df: DataFrame) -> DataFrame:
    return STUDENTS.silver(RECORDS.typed(raw_df))


def apply_delivery(
    table: Table, raw_df: DataFrame, delivery_df: DataFrame
) -> list[int]:
    """Overwrite the year partitions with valid rows in ``delivery_df`` and return those years.

    Partitions are rebuilt from the full history in ``raw_df`` and replaced in one atomic commit.
    Late-arriving rows can affect earlier years.
    """
    years_df = STUDENTS.candidates(_to_silver(delivery_df)).select("ano").distinct()
    affected_years = sorted(year for (year,) in years_df.collect())
    if affected_years:
        table.replace_years(
            STUDENTS.gold(_to_silver(raw_df).filter(col("ano").isin(affected_years)))
        )
    stored_years = table.years()
    log.info("stored years: %s", stored_years)
    if missing_years := sorted(set(YEARS) - set(stored_years)):
        log.warning("the student table lacks the years %s", missing_years)
    return affected_years


def year_partition_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_folder: str = str(TEST_YEAR),
) -> DataFrame:
    """Load earlier deliveries, apply the new one, and return yearly row counts before and after."""
    raw_df = RECORDS.read(spark, data_dir)
    is_new = col("arquivo").startswith(f"{delivery_folder}/")
    table = Warehouse(spark, output_dir).table("gold", STUDENTS.name, "ano")

    before_df = table.replace(STUDENTS.gold(_to_silver(raw_df.filter(~is_new))))
    affected_years = apply_delivery(table, raw_df, raw_df.filter(is_new))

    after_df = table.read().selectExpr("ano", "true AS is_after")
    return (
        after_df.union(before_df.selectExpr("ano", "false"))
        .groupBy("ano")
        .agg(
            *to_aliased_columns(
                rows_before="count_if(NOT is_after)", rows_after="count_if(is_after)"
            )
        )
        .withColumn("rewritten", col("ano").isin(affected_years))
    )
