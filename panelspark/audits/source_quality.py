"""Data quality reports for each source, before and after its rules are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import integer, number, text, trim_whitespace
from panelspark.functions.expressions import to_aliased_columns
from panelspark.operators.quality import (
    Check,
    QualityReport,
    not_null,
    report_frame,
    run_checks,
)
from panelspark.plans import census
from panelspark.plans.class_sizes import MUNICIPAL_CLASS_SIZES
from panelspark.plans.development import DEVELOPMENT_INDICATORS
from panelspark.plans.layers import TablePipeline
from panelspark.plans.population import (
    POPULATION,
    PopulationLimits,
    load_population,
    plausibility_checks,
    find_population_jumps,
)
from panelspark.plans.results import (
    MUNICIPAL_RESULTS,
    RESULT_CHECKS,
    STATE_RESULTS,
    load_municipal_results,
    load_state_results,
)
from panelspark.plans.socioeconomic import SOCIOECONOMIC_INDEX
from panelspark.plans.students import DECLARED_CELLS, RECORDS, STUDENTS
from panelspark.session import run_concurrently, map_concurrently
from panelspark.sources.warehouse import Warehouse

TYPE_NAMES = {integer: "int", number: "double", text: "string"}


def student_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_checks: tuple[Check, ...] = (),
    gate: bool = False,
) -> DataFrame:
    """Validate silver students, reporting violations and status per check and an overall score.

    If ``gate`` is set, critical failures raise a single error after the report is written.
    """
    checks = (*STUDENTS.silver_checks, *extra_checks)
    report = run_checks(STUDENTS.load_silver(spark, data_dir), checks, STUDENTS.name)
    report_df = report_frame(spark, report).drop("table_name")
    saved_df = Warehouse(spark, output_dir).report("student_quality", report_df)
    if gate:
        report.gate()
    return saved_df


def results_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate years, keys, goals and ranges in the gold municipal and state results."""

    def validate_source(source: TablePipeline, df: DataFrame) -> QualityReport:
        state_not_null = not_null("id_uf", critical="id_uf" in source.key)
        checks = (*RESULT_CHECKS, Check("unique", "unique", source.key), state_not_null)
        return run_checks(df, checks, source.name)

    reports = run_concurrently(
        lambda: validate_source(
            MUNICIPAL_RESULTS, load_municipal_results(spark, data_dir)
        ),
        lambda: validate_source(STATE_RESULTS, load_state_results(spark, data_dir)),
    )
    return Warehouse(spark, output_dir).report(
        "results_quality", report_frame(spark, *reports)
    )


def population_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: PopulationLimits = PopulationLimits(),
) -> DataFrame:
    """Run row-level, null-rate and yearly checks on the population table."""
    report = run_checks(
        load_population(spark, data_dir), plausibility_checks(limits), POPULATION
    )
    report_df = report_frame(spark, report).drop("table_name", "score")
    return Warehouse(spark, output_dir).report("population_quality", report_df)


def context_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule violations in the context sources before invalid rows are dropped.

    Covers class sizes, the socioeconomic index and development indicators.
    """

    def validate_source(source: TablePipeline) -> QualityReport:
        return run_checks(
            source.load_silver(spark, data_dir), source.silver_checks, source.raw.name
        )

    sources = (MUNICIPAL_CLASS_SIZES, SOCIOECONOMIC_INDEX, DEVELOPMENT_INDICATORS)
    report_df = report_frame(spark, *map_concurrently(validate_source, sources)).drop(
        "critical", "score"
    )
    return Warehouse(spark, output_dir).report("context_quality", report_df)


def cell_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type coercion outcomes per student column to expose values silently cast to null."""

    def outcome_expr(name: str) -> str:
        return (
            f"CASE WHEN {name} IS NULL THEN 'null' WHEN {trim_whitespace(name)} IN ('', '-') THEN 'blank'"
            + (
                ""
                if DECLARED_CELLS[name] is text
                else f" WHEN {cast_failed_expr(name)} THEN 'failed'"
            )
            + f" WHEN {trim_whitespace(name)} <> {name} THEN 'trimmed' ELSE 'clean' END"
        )

    def cast_failed_expr(name: str) -> str:
        return f"{DECLARED_CELLS[name](name)} IS NULL"

    def format_stack_entry(name: str) -> str:
        return f"'{name}', '{TYPE_NAMES[DECLARED_CELLS[name]]}', {name}"

    # Outcome combinations have low cardinality, so aggregate by combination before unpivoting.
    outcome_cols = to_aliased_columns(
        **{name: outcome_expr(name) for name in DECLARED_CELLS}
    )
    outcome_counts_df = RECORDS.read(spark, data_dir).groupBy(*outcome_cols).count()
    stack_args = (
        f"{len(DECLARED_CELLS)}, {', '.join(map(format_stack_entry, DECLARED_CELLS))}"
    )
    outcomes_by_metric = {
        "null_cells": "'null'",
        "blank_cells": "'blank'",
        "failed_cells": "'failed'",
        "valid_cells": "'clean', 'trimmed'",
        "trimmed_cells": "'trimmed'",
    }
    return (
        outcome_counts_df.selectExpr(
            "count", f"stack({stack_args}) AS (column_name, declared_type, fate)"
        )
        .groupBy("column_name", "declared_type")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"sum(IF(fate IN ({outcomes}), count, 0))"
                    for name, outcomes in outcomes_by_metric.items()
                }
            )
        )
    )


def delivery_year_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the records in each yearly delivery folder belong to that year."""
    folder_cols = to_aliased_columns(folder="substring_index(arquivo, '/', 1)")
    raw_year_counts_df = (
        RECORDS.read(spark, data_dir).groupBy(*folder_cols, RECORDS.year).count()
    )
    return (
        raw_year_counts_df.select(
            "*",
            *to_aliased_columns(
                year=integer(RECORDS.year), folder_year=integer("folder")
            ),
        )
        .groupBy("folder")
        .agg(
            *to_aliased_columns(
                row_count="sum(count)",
                null_years="sum(IF(year IS NULL, count, 0))",
                distinct_years="count(DISTINCT year)",
                min_year="min(year)",
                max_year="max(year)",
                foreign_rows="sum(IF(year IS NULL OR year <=> folder_year, 0, count))",
            )
        )
        .selectExpr("*", "null_years = 0 AND foreign_rows = 0 AS coherent")
    )


def population_jumps(
    spark: SparkSession,
    data_dir: str,
    limit_pct: float = PopulationLimits.max_change_pct,
) -> DataFrame:
    """Find municipalities whose yearly population change exceeds a limit (30% by default)."""
    return find_population_jumps(load_population(spark, data_dir), limit_pct)


def census_identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile census categories with their totals, and detect swapped mean and median incomes."""
    values_df = census.first_municipal_values(census.load_series(spark, data_dir))
    return census.check_identities(
        census.census_structure(census.pivot_municipal_values(values_df))
    )
