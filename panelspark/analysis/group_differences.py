"""Significance tests for differences in mean score between regions, states and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.analysis.dimensions import NETWORK_DIMENSION, STATE_DIMENSION
from panelspark.domain import TRAIN_YEAR
from panelspark.functions.expressions import to_aliased_columns, region
from panelspark.operators import hypothesis
from panelspark.operators.reshape import explode_dimensions
from panelspark.plans.context import load_students
from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse


def _compute_group_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and variance for each group with at least two distinct scores."""
    students_df = load_students(spark, data_dir, [TRAIN_YEAR])
    return (
        explode_dimensions(
            students_df, {"regiao": region()} | STATE_DIMENSION | NETWORK_DIMENSION
        )
        .groupBy("dimension", "group_name")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                mean="avg(label_proficiencia)",
                variance="variance(label_proficiencia)",
                varies="min(label_proficiencia) < max(label_proficiencia)",
            )
        )
        .filter("varies AND group_name IS NOT NULL")
    )


def welch_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean scores differ within each dimension, without assuming equal variances."""
    return hypothesis.welch_anova(_compute_group_score_stats(spark, data_dir))


def pairwise_welch_holm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run pairwise Welch tests with Holm correction for dimensions with a significant ANOVA."""
    warehouse = Warehouse(spark, output_dir)
    group_stats_df = checkpoint(_compute_group_score_stats(spark, data_dir))
    leaders_df = (
        hypothesis.welch_anova(group_stats_df)
        .filter("significant")
        .select("dimension", "leader")
    )
    pairs_df = hypothesis.pairwise_welch_holm(group_stats_df).join(
        leaders_df, "dimension"
    )
    pairs_df = pairs_df.selectExpr("*", "group_a = leader AS with_leader").drop(
        "leader"
    )
    pairs_df = warehouse.report("pairwise_differences", pairs_df)
    tied_with_leader_df = pairs_df.filter("with_leader AND NOT significant").selectExpr(
        "dimension",
        "group_a AS leader",
        "group_b AS group_name",
        "mean_difference",
        "p_holm",
    )
    warehouse.report("level_with_leader", tied_with_leader_df)
    return pairs_df
