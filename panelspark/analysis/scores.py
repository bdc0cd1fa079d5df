"""Exact and approximate score distributions, plus fast profiling of large datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelspark.analysis.dimensions import (
    NETWORK_DIMENSION,
    REGION_DIMENSION,
    STATE_DIMENSION,
    TOTAL,
)
from panelspark.domain import SEED
from panelspark.functions.expressions import array_of, seeded_hash, to_aliased_columns
from panelspark.operators.reshape import explode_dimensions
from panelspark.operators.summaries import SAMPLE_STD, describe_continuous, histogram
from panelspark.plans.context import load_students
from panelspark.plans.students import STUDENTS
from panelspark.session import checkpoint

SCORE_COLUMN = "label_proficiencia"
GROUP_KEYS = ["ano", "dimension", "group_name"]

PERCENTILES = {
    f"p{percent:02d}": percent / 100 for percent in (5, 10, 25, 50, 75, 90, 95)
}
ESTIMATED_PERCENTILES = {
    name: PERCENTILES[name] for name in ("p05", "p25", "p50", "p75", "p95")
}
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4_000
# Theta sketches retain 2^13 hashes: exact up to that cardinality, and within about 1% above it.
SKETCH_BITS = 13


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score percentiles and spread per year by region, state, network and label."""
    dimensions = (
        TOTAL
        | REGION_DIMENSION
        | STATE_DIMENSION
        | NETWORK_DIMENSION
        | {"label": "label_alfabetizado"}
    )
    students_df = checkpoint(
        load_students(spark, data_dir).drop("id_municipio", "id_escola", "id_aluno")
    )
    scores_df = explode_dimensions(students_df, dimensions)
    return describe_continuous(
        scores_df, GROUP_KEYS, SCORE_COLUMN, PERCENTILES
    ).selectExpr(
        *GROUP_KEYS,
        "n",
        "mean",
        f"{SAMPLE_STD} AS std",
        "minimum",
        *PERCENTILES,
        "maximum",
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 35) -> DataFrame:
    """Count total and literate students per year in equal-width score bins."""
    scores_df = load_students(spark, data_dir).select(
        "ano", SCORE_COLUMN, "label_alfabetizado"
    )
    count_exprs = {"students": "count(*)", "literate": "sum(label_alfabetizado)"}
    return histogram(scores_df, "ano", SCORE_COLUMN, bins, count_exprs)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate municipal, state and national score percentiles in a single pass.

    Each estimate is an observed score in its group, with a rank error of at most 0.1%.
    """
    percentiles_expr = array_of(ESTIMATED_PERCENTILES.values())
    return (
        explode_dimensions(
            load_students(spark, data_dir),
            TOTAL | STATE_DIMENSION | {"municipio": "id_municipio"},
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            *to_aliased_columns(
                n="count(*)",
                found=f"percentile_approx({SCORE_COLUMN}, {percentiles_expr}, {RANK_ACCURACY})",
            )
        )
        .selectExpr(
            *GROUP_KEYS,
            "n",
            *(f"found[{i}] AS {name}" for i, name in enumerate(ESTIMATED_PERCENTILES)),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students, schools and municipalities by year and state, with totals.

    Sketches are built once per year and state, then merged to produce the totals.
    """
    id_cols = {
        "students": "id_aluno",
        "schools": "id_escola",
        "municipalities": "id_municipio",
    }
    sketch_exprs = {
        name: f"theta_sketch_agg({column}, {SKETCH_BITS})"
        for name, column in id_cols.items()
    }
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
        for name in id_cols
    }
    return (
        STUDENTS.load_silver(spark, data_dir)
        .groupBy("ano", "id_uf")
        .agg(*to_aliased_columns(row_count="count(*)", **sketch_exprs))
        .selectExpr("*", "explode(array(string(ano), 'all')) AS period")
        .selectExpr(
            "*", "explode(array(coalesce(string(id_uf), 'none'), 'all')) AS state"
        )
        .groupBy("period", "state")
        .agg(*to_aliased_columns(row_count="sum(row_count)", **estimate_exprs))
    )


def seeded_student_sample(
    spark: SparkSession, data_dir: str, size: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Draw a simple random sample of students that is deterministic for a given seed."""
    students_df = load_students(spark, data_dir)
    return students_df.orderBy(
        expr(seeded_hash(seed, *STUDENTS.key)), *STUDENTS.key
    ).limit(size)
