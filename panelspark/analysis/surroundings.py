"""Context feature distributions, year-over-year drift and correlation with the literacy rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.analysis.dimensions import REGION_DIMENSION, STATE_DIMENSION
from panelspark.domain import TEST_YEAR, TRAIN_YEAR
from panelspark.functions.expressions import to_aliased_columns, percent, ratio
from panelspark.operators.correlation import spearman
from panelspark.operators.reshape import explode_dimensions, melt, name_features
from panelspark.operators.summaries import QUARTILES, describe, histogram
from panelspark.plans.context import FEATURES, load_cells
from panelspark.plans.panel import (
    MODEL_YEARS,
    RATE,
    municipal_context,
    student_weighted_mean,
)

# Below this many tested students, the literacy rate is dominated by sampling noise.
MIN_STUDENTS = 20
PROFILE_COLUMNS = {
    "idhm": "ctx_atlas_idhm",
    "pct_pobres": "ctx_atlas_percentual_pobres",
    "nse_municipio": "ctx_fundeb_nse_municipio",
    "taxa_lag1": "ctx_inep_mun_taxa_alfabetizacao_lag1",
}


def context_quartiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of each context feature by literacy label."""
    stack_expr = (
        "stack(2, 0, alunos - alfabetizados, 1, alfabetizados) AS (label, students)"
    )
    cells_df = (
        load_cells(spark, data_dir).selectExpr("*", stack_expr).filter("students > 0")
    )
    long_df = melt(cells_df, FEATURES, keep=["label", "students"])
    stats_df = describe(long_df, ["feature", "label"], "value", "students", QUARTILES)
    return name_features(stats_df, FEATURES).select(
        "feature", "label", "n", "minimum", *QUARTILES, "maximum"
    )


def context_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count municipalities in equal-width bins of each context feature for 2024, ignoring nulls."""
    municipalities_df = municipal_context(load_cells(spark, data_dir, [TRAIN_YEAR]))
    long_df = melt(municipalities_df, FEATURES).dropna()
    counts_df = histogram(
        long_df, "feature", "value", bins, {"municipalities": "count(*)"}
    )
    return name_features(counts_df, FEATURES)


def context_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in context feature coverage, mean and median from training to test year.

    ``shift`` is the change in the student-weighted mean, in training-year standard deviations.
    """
    long_df = melt(
        load_cells(spark, data_dir, MODEL_YEARS), FEATURES, keep=["ano", "alunos"]
    )
    yearly_stats_df = describe(long_df, ["feature", "ano"], "value", "alunos")

    def year_metric_expr(year: int, metric: str) -> str:
        return f"max(IF(ano = {year}, {metric}, NULL))"

    metrics = {
        "coverage_pct": percent("n", "n + missing"),
        "mean": "mean",
        "median": "median",
    }
    pivot_exprs = {
        f"{name}_{y}": year_metric_expr(y, sql)
        for name, sql in metrics.items()
        for y in MODEL_YEARS
    }
    train_std_expr = year_metric_expr(TRAIN_YEAR, f"sqrt({ratio('m2', 'n')})")
    shift_expr = ratio(
        f"{year_metric_expr(TEST_YEAR, 'mean')} - {year_metric_expr(TRAIN_YEAR, 'mean')}",
        train_std_expr,
    )
    return name_features(
        yearly_stats_df.groupBy("feature").agg(
            *to_aliased_columns(**pivot_exprs, shift=shift_expr)
        ),
        FEATURES,
    )


def municipal_rate_correlations(
    spark: SparkSession, data_dir: str, min_students: int = MIN_STUDENTS
) -> DataFrame:
    """Compute each context feature's Spearman correlation with municipality-year literacy rates."""
    municipalities_df = municipal_context(load_cells(spark, data_dir)).filter(
        f"alunos >= {min_students}"
    )
    long_df = melt(municipalities_df, FEATURES, keep=[f"{RATE} AS rate"])
    return name_features(spearman(long_df, ["feature"], "value", "rate"), FEATURES)


def territory_context_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute literacy and student-weighted context means by region and state, pooling years."""
    cells_df = load_cells(spark, data_dir, features=PROFILE_COLUMNS.values()).select(
        "*", *to_aliased_columns(**REGION_DIMENSION)
    )
    mean_exprs = {
        name: student_weighted_mean(column) for name, column in PROFILE_COLUMNS.items()
    }
    return (
        explode_dimensions(cells_df, REGION_DIMENSION | STATE_DIMENSION)
        .groupBy("dimension", "group_name", "regiao")
        .agg(
            *to_aliased_columns(
                alunos="sum(alunos)",
                literate_share="sum(alfabetizados) / sum(alunos)",
                **mean_exprs,
            )
        )
    )
