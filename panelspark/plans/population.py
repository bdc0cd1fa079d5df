"""Population, area, sanitation and income per municipality and year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import YEARS
from panelspark.functions.expressions import (
    any_of,
    to_aliased_columns,
    is_in,
    any_out_of_range,
    percent,
    state_of,
)
from panelspark.operators.quality import Check, primary_key, rule
from panelspark.plans import census
from panelspark.plans.census import ESTIMATE_YEARS, ESTIMATES, INCOME_COLUMNS, SHARES
from panelspark.plans.layers import CODE_CHECK, Run, read_if_published
from panelspark.plans.series_guards import GUARD_REPORT, find_absences, report_guards
from panelspark.session import checkpoint, run_concurrently
from panelspark.sources import series as responses

POPULATION = "populacao_municipios"
COMPLETE_SERIES = "series_complete"
MEASURES = ("populacao_residente", "area_km2", *SHARES, *INCOME_COLUMNS)


@dataclass(frozen=True)
class PopulationLimits:
    """Plausibility thresholds for the nationwide population dataset."""

    min_rows: int = 15_000
    min_municipalities: int = 5_500
    max_missing_share: float = 0.01
    population: tuple[float, float] = (1, 20_000_000)
    area_km2: tuple[float, float] = (0.1, 200_000)
    income: tuple[float, float] = (1, 20_000)
    national_area_km2: float = 8_510_418
    national_area_tolerance: float = 0.02
    max_change_pct: float = 30


def plausibility_checks(limits: PopulationLimits) -> tuple[Check, ...]:
    """Build the row-level, null-rate and per-year data quality checks.

    These include a check that population is not imputed for years without an estimate.
    """
    is_estimate_year = is_in("ano", ESTIMATE_YEARS)
    max_null_rate = limits.max_missing_share
    null_count = f"count_if({is_estimate_year} AND populacao_residente IS NULL)"
    area_deviation = f"abs(coalesce(sum(area_km2), 0) / {limits.national_area_km2} - 1)"
    yearly_violations = {
        "area_total": f"{area_deviation} > {limits.national_area_tolerance}",
        "coverage": f"count(*) < {limits.min_municipalities}",
    }
    range_violations = {
        "population_range": any_out_of_range(
            ["populacao_residente"], *limits.population
        ),
        "area_range": any_out_of_range(["area_km2"], *limits.area_km2),
        "income_range": any_out_of_range(INCOME_COLUMNS, *limits.income),
    }
    return (
        Check("min_count", "min_count", value=limits.min_rows),
        rule("population_not_positive", "populacao_residente <= 0"),
        rule("area_not_positive", "area_km2 <= 0"),
        rule(
            "population_imputed",
            f"NOT {is_estimate_year} AND populacao_residente IS NOT NULL",
        ),
        Check(
            "population_missing",
            "yearly",
            value=f"IF({null_count} / count(*) > {max_null_rate}, {null_count}, 0)",
        ),
        Check("area_missing", "share", value=("area_km2 IS NULL", max_null_rate)),
        Check(
            "census_missing",
            "share",
            value=(any_of(f"{s} IS NULL" for s in SHARES), max_null_rate),
        ),
        rule("share_range", any_out_of_range(SHARES, 0, 1)),
        *(
            rule(name, condition, critical=False)
            for name, condition in range_violations.items()
        ),
        *(
            Check(name, "yearly", value=f"IF({condition}, count(*), 0)", critical=False)
            for name, condition in yearly_violations.items()
        ),
    )


KEY_CHECKS = (
    Check("years", "years", ("ano",), YEARS),
    *primary_key("ano", "id_municipio"),
    CODE_CHECK,
    rule("state_prefix", f"NOT id_uf <=> {state_of()}"),
)


def population_by_year(measures_df: DataFrame) -> DataFrame:
    """Return one row per year and municipality listed in that year's population estimate.

    Years without an estimate use the census municipalities, with a null population.
    """
    year_map_args = ", ".join(
        f"{year}, {f'{ESTIMATES}_{year}' if year in ESTIMATE_YEARS else 'census'}"
        for year in YEARS
    )
    population_expr = "try_cast(bround(listing.value) AS BIGINT)"
    return (
        measures_df.selectExpr("*", f"explode(map({year_map_args})) AS (ano, listing)")
        .filter("listing IS NOT NULL")
        .select(
            "ano",
            "id_municipio",
            *to_aliased_columns(
                **census.parse_place_name("listing.place"),
                populacao_residente=f"IF({is_in('ano', ESTIMATE_YEARS)}, {population_expr}, NULL)",
                area_km2="bround(area_km2, 3)",
                **{
                    name: f"IF(census IS NULL, NULL, {name})"
                    for name in (*SHARES, *INCOME_COLUMNS)
                },
            ),
        )
    )


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published gold table, or derive it from raw data, without writing any tables."""
    published_df = read_if_published(spark, data_dir, "gold", POPULATION)
    if published_df is not None:
        return published_df
    values_df = census.first_municipal_values(census.load_series(spark, data_dir))
    return population_by_year(census.pivot_municipal_values(values_df))


def find_population_jumps(population_df: DataFrame, max_change_pct: float) -> DataFrame:
    """Return rows whose absolute year-over-year population change exceeds ``max_change_pct``.

    Only consecutive years are compared.
    """
    previous_year_window = "PARTITION BY id_municipio ORDER BY ano RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    change_expr = percent(
        "double(populacao_residente) - previous_population", "previous_population"
    )
    with_previous_df = population_df.selectExpr(
        "ano",
        "id_municipio",
        "nome_municipio",
        f"max(populacao_residente) OVER ({previous_year_window}) AS previous_population",
        "populacao_residente",
    )
    return with_previous_df.select(
        "*", *to_aliased_columns(change_pct=change_expr)
    ).filter(f"abs(change_pct) > {max_change_pct}")


def _ingest_series(run: Run) -> DataFrame:
    responses_df = responses.read_responses(run.spark, run.data_dir)
    run.warehouse.quarantine("series", responses.rejected_responses(responses_df))
    return responses.flatten_responses(responses_df)


def write_population(
    run: Run, limits: PopulationLimits = PopulationLimits()
) -> DataFrame:
    """Process the series responses through all layers and checks, and write quality reports."""
    series_df = run.land("series", "ano", lambda: _ingest_series(run))
    values_df = checkpoint(census.first_municipal_values(series_df))

    def write_silver() -> tuple[DataFrame, DataFrame]:
        measures_df = checkpoint(census.pivot_municipal_values(values_df))
        return measures_df, run.write(
            "silver", POPULATION, population_by_year(measures_df)
        )

    (measures_df, silver_df), absences = run_concurrently(
        write_silver, lambda: find_absences(run.warehouse, series_df, values_df)
    )
    completeness_check = Check(
        COMPLETE_SERIES, "found", value=sum(absence.findings for absence in absences)
    )
    checks = (completeness_check, *plausibility_checks(limits), *KEY_CHECKS)
    missing_census_df = population_by_year(measures_df.filter("census IS NULL"))
    write_report = run.warehouse.report
    return run_concurrently(
        lambda: run.publish_checked("gold", POPULATION, silver_df, checks),
        lambda: report_guards(run.warehouse, absences, measures_df, silver_df),
        lambda: run.check("silver", POPULATION, silver_df, KEY_CHECKS),
        lambda: write_report(
            "population_jumps", find_population_jumps(silver_df, limits.max_change_pct)
        ),
        lambda: write_report(
            "missing_from_census",
            missing_census_df.select("ano", "id_municipio", "nome_municipio"),
        ),
    )[0]


def population_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: PopulationLimits = PopulationLimits(),
) -> DataFrame:
    """Publish population, area, sanitation and income per municipality and year.

    Area, shares and incomes come from the census and apply to all years. Population is a time
    series, so a year without an estimate stays null rather than being imputed from another year.
    """
    return write_population(Run(spark, data_dir, output_dir), limits)


def population_guarded_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: PopulationLimits = PopulationLimits(),
) -> DataFrame:
    """Validate and publish the population table, returning guard findings and publish status.

    Only a missing year or category blocks publishing, leaving the existing table unchanged.
    Rejected responses, violated identities, missing areas and failed plausibility checks are
    only reported.
    """
    run = Run(
        spark, data_dir, output_dir, blocks=lambda check: check.name == COMPLETE_SERIES
    )
    write_population(run, limits)
    row_count = (
        0 if run.blocked else run.warehouse.table("gold", POPULATION).read().count()
    )
    findings_df = run.warehouse.table("reports", GUARD_REPORT).read().drop("absent")
    return findings_df.select(
        "*",
        *to_aliased_columns(
            published=f"{not run.blocked}", published_rows=f"{row_count}L"
        ),
    )
