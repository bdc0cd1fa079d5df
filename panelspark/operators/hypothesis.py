"""Hypothesis tests for differences between groups, computed from per-group summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelspark.functions.distributions import (
    f_upper_tail,
    normal_two_sided,
    zero_small_p_value,
    t_two_sided,
)
from panelspark.functions.expressions import to_aliased_columns, ratio

ALPHA = 0.05


def welch_t(
    difference: str, var_a: str, n_a: str, var_b: str, n_b: str
) -> tuple[str, str]:
    """Build SQL for Welch's t and its degrees of freedom; both are null if both variances are 0."""
    se_sq_a = f"(({var_a}) / {n_a})"
    se_sq_b = f"(({var_b}) / {n_b})"
    dof_denominator = (
        f"pow({se_sq_a}, 2) / ({n_a} - 1) + pow({se_sq_b}, 2) / ({n_b} - 1)"
    )
    return (
        ratio(difference, f"sqrt({se_sq_a} + {se_sq_b})"),
        ratio(f"pow({se_sq_a} + {se_sq_b}, 2)", dof_denominator),
    )


def welch_anova(group_stats: DataFrame) -> DataFrame:
    """Run Welch's ANOVA per ``dimension`` and identify the group with the highest mean.

    ``group_stats`` must have ``dimension``, ``group_name``, ``n``, ``mean`` and a positive
    ``variance``.
    """
    window = "OVER (PARTITION BY dimension)"
    weighted_df = group_stats.selectExpr("*", "n / variance AS weight").selectExpr(
        "*",
        f"weight / sum(weight) {window} AS share",
        f"sum(weight * mean) {window} / sum(weight) {window} AS grand_mean",
    )
    sums_df = weighted_df.groupBy("dimension").agg(
        *to_aliased_columns(
            k="count(*)",
            students="sum(n)",
            between="sum(weight * pow(mean - grand_mean, 2))",
            unevenness="sum(pow(1 - share, 2) / (n - 1))",
            leader="min_by(group_name, struct(-mean, group_name))",
            leader_mean="max(mean)",
        )
    )
    anova_df = sums_df.filter("k > 1").select(
        "*",
        *to_aliased_columns(
            f_statistic="`between` / (k - 1) / (1 + 2 * (k - 2) * unevenness / (k * k - 1))",
            df_within="(k * k - 1) / (3 * unevenness)",
        ),
    )
    p_value_columns = to_aliased_columns(
        p=f_upper_tail("f_statistic", "k - 1", "df_within")
    )
    return anova_df.select("*", *p_value_columns).selectExpr(
        "dimension",
        "int(k) AS group_count",
        "students",
        "f_statistic",
        "int(k - 1) AS df_between",
        "df_within",
        f"{zero_small_p_value('p')} AS p_value",
        f"p < {ALPHA} AS significant",
        "leader",
        "leader_mean",
    )


def pairwise_welch_holm(group_stats: DataFrame) -> DataFrame:
    """Run pairwise Welch's t-tests with Holm correction within each dimension.

    Self-joins group summaries only, never individual records. ``group_a`` has the higher mean.
    """

    def with_suffix(suffix: str) -> DataFrame:
        aliases = {
            "group_name": "group",
            "n": "n",
            "mean": "mean",
            "variance": "variance",
        }
        return group_stats.selectExpr(
            "dimension", *(f"{c} AS {alias}_{suffix}" for c, alias in aliases.items())
        )

    t, dof = welch_t("mean_a - mean_b", "variance_a", "n_a", "variance_b", "n_b")
    window = "PARTITION BY dimension ORDER BY p, group_a, group_b"
    holm_multiplier = (
        f"count(*) OVER ({window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    return (
        with_suffix("a")
        .join(with_suffix("b"), "dimension")
        .filter("mean_a > mean_b OR mean_a = mean_b AND group_a < group_b")
        .select("*", *to_aliased_columns(t_statistic=t, df=dof))
        .select("*", *to_aliased_columns(p=t_two_sided("t_statistic", "df")))
        .selectExpr("*", f"p * {holm_multiplier} AS scaled")
        .selectExpr("*", f"least(max(scaled) OVER ({window}), 1D) AS adjusted")
        .selectExpr(
            "dimension",
            "group_a",
            "group_b",
            "mean_a - mean_b AS mean_difference",
            "t_statistic",
            "df",
            f"{zero_small_p_value('p')} AS p_value",
            f"{zero_small_p_value('adjusted')} AS p_holm",
            f"adjusted <= {ALPHA} AS significant",
        )
    )


def two_class_tests(class_stats: DataFrame) -> DataFrame:
    """Add Mann-Whitney U and Welch's t-test results to the output of ``class_statistics``.

    Requires at least two observations per class. ``u`` is the U statistic for class 0, and
    ``p_rank`` includes tie and continuity corrections.
    """
    num_pairs = "(double(n0) * n1)"
    z = ratio(
        "abs(rank_sum) - 0.5",
        f"sqrt({num_pairs} / (n0 + n1) / (n0 + n1 - 1) * rank_squares)",
    )
    t, dof = welch_t(
        "mean0 - mean1", "squares0 / (n0 - 1)", "n0", "squares1 / (n1 - 1)", "n1"
    )
    return (
        class_stats.select("*", *to_aliased_columns(z=z, t=t, df=dof))
        .select(
            "*",
            *to_aliased_columns(
                rank_tail=normal_two_sided("z"), welch_tail=t_two_sided("t", "df")
            ),
        )
        .select(
            *class_stats.columns,
            *to_aliased_columns(
                u=f"{num_pairs} / 2 - rank_sum",
                rank_biserial=f"2 * rank_sum / {num_pairs}",
                p_rank=zero_small_p_value("rank_tail"),
                p_welch=zero_small_p_value("welch_tail"),
            ),
        )
    )
