"""Literacy rates by group, by municipality size and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.analysis.dimensions import (
    NETWORK_DIMENSION,
    REGION_DIMENSION,
    STATE_DIMENSION,
    TOTAL,
)
from panelspark.domain import TEST_YEAR, TRAIN_YEAR
from panelspark.functions.expressions import (
    array_of,
    bin_by_lower_bound,
    to_aliased_columns,
    percent,
    ratio,
    region,
)
from panelspark.operators.reshape import explode_dimensions, union_all
from panelspark.operators.summaries import with_median
from panelspark.plans.context import load_cells, load_students
from panelspark.plans.panel import MODEL_YEARS, RATE, municipal_rates
from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse

CANDIDATE_RISK_THRESHOLDS = (40, 50, 60, 70)
# Lower bound of each band: number of students tested, and population.
SAMPLE_SIZE_BANDS = {"<20": 0, "20-49": 20, "50-99": 50, "100-199": 100, "200+": 200}
POPULATION_BANDS = {
    "Até 5 mil": 0,
    "5 a 10 mil": 5_000,
    "10 a 20 mil": 10_000,
    "20 a 50 mil": 20_000,
    "50 a 100 mil": 50_000,
    "100 a 500 mil": 100_000,
    "Mais de 500 mil": 500_000,
}


def literacy_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly literacy rate, mean score and class balance for each reporting group.

    Groups are the national total and each region, state and network.
    """
    base_agg_df = checkpoint(
        load_students(spark, data_dir)
        .groupBy("ano", "id_uf", "dependencia_administrativa")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                literate="sum(label_alfabetizado)",
                points="sum(label_proficiencia)",
            )
        )
    )
    unmapped_states_df = (
        base_agg_df.filter(f"{region()} IS NULL")
        .groupBy("id_uf")
        .agg(*to_aliased_columns(students="sum(n)"))
    )
    Warehouse(spark, output_dir).report("states_without_region", unmapped_states_df)

    group_totals_df = (
        explode_dimensions(
            base_agg_df, TOTAL | REGION_DIMENSION | STATE_DIMENSION | NETWORK_DIMENSION
        )
        .groupBy("ano", "dimension", "group_name")
        .agg(
            *to_aliased_columns(
                alunos="sum(n)", alfabetizados="sum(literate)", points="sum(points)"
            )
        )
    )
    class_counts_sql = "alfabetizados, alunos - alfabetizados"
    return group_totals_df.select(
        "*",
        *to_aliased_columns(
            taxa_alfabetizacao=f"bround({RATE}, 2)",
            proficiencia_media="points / alunos",
            share_pct=percent(
                "alunos", "sum(alunos) OVER (PARTITION BY ano, dimension)"
            ),
            imbalance=ratio(
                f"greatest({class_counts_sql})", f"least({class_counts_sql})"
            ),
        ),
    ).drop("points")


def sample_size_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spread of municipal rates with the expected sampling noise, by sample size."""
    rates_df = municipal_rates(load_students(spark, data_dir))
    rates_df = checkpoint(
        rates_df.select(
            "*",
            *to_aliased_columns(band=bin_by_lower_bound("alunos", SAMPLE_SIZE_BANDS)),
        )
    )
    band_stats_df = rates_df.groupBy("ano", "band").agg(
        *to_aliased_columns(
            municipalities="count(*)",
            students="sum(alunos)",
            literate="sum(alfabetizados)",
            mean_rate="avg(taxa_realizada)",
            min_rate="min(taxa_realizada)",
            max_rate="max(taxa_realizada)",
            std_rate="stddev(taxa_realizada)",
            imprecision="avg(1 / sqrt(alunos))",
        )
    )
    year_window = "OVER (PARTITION BY ano)"
    return (
        with_median(
            band_stats_df, rates_df, ["ano", "band"], "taxa_realizada", "median_rate"
        )
        .selectExpr(
            "*", f"sum(literate) {year_window} / sum(students) {year_window} AS p"
        )
        .selectExpr(
            "ano",
            "band",
            "municipalities",
            f"{percent('municipalities', f'sum(municipalities) {year_window}')} AS share_pct",
            *(f"{stat}_rate" for stat in ("mean", "median", "min", "max", "std")),
            "100 * sqrt(p * (1 - p)) * imprecision AS noise_std",
        )
    )


def risk_cut_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipalities at educational risk for each candidate threshold and year."""
    at_risk_expr = "count_if(taxa_realizada < cut)"
    return (
        municipal_rates(load_students(spark, data_dir))
        .selectExpr("*", f"explode({array_of(CANDIDATE_RISK_THRESHOLDS)}) AS cut")
        .groupBy("ano", "cut")
        .agg(
            *to_aliased_columns(
                municipalities="count(*)",
                at_risk=at_risk_expr,
                not_at_risk=f"count(*) - {at_risk_expr}",
                at_risk_pct=percent(at_risk_expr, "count(*)"),
            )
        )
    )


def change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the 2024-2025 literacy change to separate within-group and composition effects."""
    count_exprs = {
        f"students_{year}": f"count_if(ano = {year})" for year in MODEL_YEARS
    } | {
        f"literate_{year}": f"sum(IF(ano = {year}, label_alfabetizado, 0))"
        for year in MODEL_YEARS
    }
    sum_cols = [F.sum(name).alias(name) for name in count_exprs]
    school_counts_df = checkpoint(
        load_students(spark, data_dir, MODEL_YEARS)
        .groupBy("id_uf", "id_municipio", "id_escola", "dependencia_administrativa")
        .agg(*to_aliased_columns(**count_exprs))
    )

    def classify_panel_membership(dimension: str, entity_key: str) -> DataFrame:
        membership_expr = f"""CASE
            WHEN {entity_key} IS NULL THEN 'unknown'
            WHEN students_{TRAIN_YEAR} = 0 THEN 'new'
            WHEN students_{TEST_YEAR} = 0 THEN 'gone'
            ELSE 'stable'
        END"""
        return explode_dimensions(
            school_counts_df.groupBy(entity_key).agg(*sum_cols),
            {dimension: membership_expr},
        )

    breakdown_dfs = (
        explode_dimensions(
            school_counts_df, TOTAL | REGION_DIMENSION | NETWORK_DIMENSION
        ),
        classify_panel_membership("municipio", "id_municipio"),
        classify_panel_membership("escola", "id_escola"),
    )
    group_keys = ["dimension", "group_name"]
    rate_exprs = {
        f"rate_{year}": percent(f"literate_{year}", f"students_{year}")
        for year in MODEL_YEARS
    }
    return (
        union_all(df.select(*group_keys, *count_exprs) for df in breakdown_dfs)
        .groupBy(*group_keys)
        .agg(*sum_cols)
        .select(
            *group_keys,
            *(f"students_{year}" for year in MODEL_YEARS),
            *to_aliased_columns(**rate_exprs),
        )
        .selectExpr("*", f"rate_{TEST_YEAR} - rate_{TRAIN_YEAR} AS delta")
    )


def population_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare literacy rate and population density across population size bands."""
    population_col = "ctx_ibge_populacao_residente"
    area_col = "ctx_ibge_area_km2"
    derived_cols = to_aliased_columns(
        band=f"coalesce({bin_by_lower_bound(population_col, POPULATION_BANDS)}, 'unknown')",
        density=ratio(population_col, area_col),
    )
    municipalities_df = checkpoint(
        load_cells(spark, data_dir, features=[population_col, area_col])
        .groupBy("ano", "id_municipio", *derived_cols)
        .agg(
            *to_aliased_columns(
                alunos="sum(alunos)", alfabetizados="sum(alfabetizados)"
            )
        )
    )
    band_stats_df = municipalities_df.groupBy("ano", "band").agg(
        *to_aliased_columns(
            municipalities="count(*)",
            students="sum(alunos)",
            rate=percent("sum(alfabetizados)", "sum(alunos)"),
        )
    )
    return with_median(
        band_stats_df, municipalities_df, ["ano", "band"], "density", "median_density"
    )
