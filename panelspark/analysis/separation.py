"""Measures of how well each context feature separates literate from non-literate students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import TRAIN_YEAR
from panelspark.functions.expressions import to_aliased_columns, percent, ratio
from panelspark.operators.correlation import class_statistics
from panelspark.operators.hypothesis import two_class_tests
from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.reshape import melt, name_features
from panelspark.plans.context import FEATURES, load_cells, feature_source
from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse

MIN_CLASS_SIZE = 30


def _melt_features_with_class_counts(cells_df: DataFrame, *id_cols: str) -> DataFrame:
    return melt(
        cells_df,
        FEATURES,
        [*id_cols, "alunos - alfabetizados AS n0", "alfabetizados AS n1"],
    )


def _median_per_source(df: DataFrame, value_expr: str) -> DataFrame:
    """Compute the count, median and maximum of ``value_expr`` per feature source.

    Each source has only a few dozen features, so Spark's in-memory median is safe here.
    """
    return df.groupBy(*to_aliased_columns(source=feature_source())).agg(
        *to_aliased_columns(
            features=f"count({value_expr})",
            median=f"median({value_expr})",
            largest=f"max({value_expr})",
        )
    )


def class_separation_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each context feature for a class difference and report its rank-biserial effect size.

    With millions of students nearly every test is significant, so focus on the effect size.
    """
    warehouse = Warehouse(spark, output_dir)
    long_df = _melt_features_with_class_counts(
        load_cells(spark, data_dir, [TRAIN_YEAR])
    )
    stats_df = class_statistics(long_df, ["feature"]).filter(
        f"least(n0, n1) >= {MIN_CLASS_SIZE}"
    )
    results_df = name_features(two_class_tests(stats_df), FEATURES).select(
        "feature",
        "n0",
        "n1",
        "mean0",
        "mean1",
        "u",
        "rank_biserial",
        "p_rank",
        "p_welch",
    )
    results_df = warehouse.report("class_separation", results_df)
    warehouse.report(
        "effect_by_source", _median_per_source(results_df, "abs(rank_biserial)")
    )
    return results_df


def compute_mean_differences(cells_df: DataFrame) -> DataFrame:
    """Compute class means, their standardised difference and Spearman's rho per context feature."""
    between_ss_expr = "pow(mean1 - mean0, 2) * n0 * n1 / (n0 + n1)"
    std_expr = (
        f"sqrt({ratio(f'squares0 + squares1 + {between_ss_expr}', 'n0 + n1 - 1')})"
    )
    stats_df = class_statistics(_melt_features_with_class_counts(cells_df), ["feature"])
    return name_features(stats_df, FEATURES).selectExpr(
        "feature",
        "n0 + n1 AS n",
        "mean0",
        "mean1",
        "mean1 - mean0 AS difference",
        f"{ratio('mean1 - mean0', std_expr)} AS standardised",
        "rho",
    )


def class_mean_differences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank context features by the absolute standardised mean difference between classes."""
    differences_df = compute_mean_differences(load_cells(spark, data_dir))
    sorted_df = differences_df.orderBy(F.abs("standardised").desc(), "feature").limit(
        len(FEATURES)
    )
    return Warehouse(spark, output_dir).report("class_mean_differences", sorted_df)


def _with_state_z_score(cells_df: DataFrame) -> DataFrame:
    """Return feature values with class counts and a student-weighted, within-state z-score."""
    group_keys = ["feature", "id_uf"]
    value_counts = _melt_features_with_class_counts(cells_df, "id_uf").groupBy(
        *group_keys, "value"
    )
    value_counts = checkpoint(
        value_counts.agg(*to_aliased_columns(n0="sum(n0)", n1="sum(n1)"))
    )
    non_null_df = value_counts.filter("value IS NOT NULL").selectExpr(
        "*", "n0 + n1 AS n"
    )
    means_df = non_null_df.groupBy(*group_keys).agg(
        *to_aliased_columns(mean="IF(count(*) > 1, sum(n * value) / sum(n), NULL)")
    )
    state_stats_df = (
        non_null_df.join(broadcast_if_small(checkpoint(means_df)), group_keys)
        .groupBy(*group_keys, "mean")
        .agg(
            *to_aliased_columns(
                std=f"sqrt({ratio('sum(n * pow(value - mean, 2))', 'sum(n) - 1')})"
            )
        )
    )
    joined_df = value_counts.join(
        broadcast_if_small(checkpoint(state_stats_df)), group_keys, "left"
    )
    return joined_df.select(
        "*", *to_aliased_columns(z=f"bround({ratio('value - mean', 'std')}, 9)")
    )


def state_controlled_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each feature's correlation with literacy before and after controlling for state."""
    warehouse = Warehouse(spark, output_dir)
    raw_and_scaled_df = _with_state_z_score(load_cells(spark, data_dir)).selectExpr(
        "feature", "n0", "n1", "posexplode(array(value, z)) AS (within, value)"
    )
    correlations_df = (
        class_statistics(raw_and_scaled_df, ["feature", "within"])
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                rho_raw="max(IF(within = 0, rho, NULL))",
                n_within="sum(within * (n0 + n1))",
                rho_within="max(IF(within = 1, rho, NULL))",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                retention_pct=percent("abs(rho_within)", "abs(rho_raw)")
            ),
        )
    )
    correlations_df = warehouse.report(
        "state_controlled_correlation", name_features(correlations_df, FEATURES)
    )
    warehouse.report(
        "retention_by_source", _median_per_source(correlations_df, "retention_pct")
    )
    return correlations_df
