"""Naive and rule-based baselines used to benchmark the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.expressions import (
    literal,
    to_aliased_columns,
    is_in,
    percent,
    ratio,
)
from panelspark.models.problems import GOAL_RISK, RATE_PROBLEM
from panelspark.operators.metrics import (
    classifier_metrics,
    regression_metrics,
    counts_by_threshold,
)
from panelspark.plans.context import load_cells
from panelspark.plans.panel import MODEL_YEARS, load_targets
from panelspark.session import checkpoint


def rate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts: training mean, prior-year rate, and that rate with mean fallback."""
    eligibility_filter = f"{RATE_PROBLEM.eligible} AND {is_in('ano', MODEL_YEARS)}"
    eligible_df = checkpoint(load_targets(spark, data_dir).filter(eligibility_filter))
    (mean,) = (
        RATE_PROBLEM.development_rows(eligible_df)
        .selectExpr(f"avg({RATE_PROBLEM.label})")
        .first()
    )
    mean = "double(NULL)" if mean is None else literal(mean)
    forecasts_expr = (
        f"stack(3, 'mean', {mean}, 'previous', taxa_lag1,"
        f" 'previous_or_mean', coalesce(taxa_lag1, {mean})) AS (baseline, forecast)"
    )
    return (
        eligible_df.selectExpr("ano", RATE_PROBLEM.label, forecasts_expr)
        .groupBy("ano", "baseline")
        .agg(
            *to_aliased_columns(
                n="count(forecast)",
                coverage_pct=percent("count(forecast)", "count(*)"),
                **regression_metrics(
                    f"IF(forecast IS NULL, NULL, {RATE_PROBLEM.label})", "forecast"
                ),
            )
        )
        .filter("n > 0")
    )


def goal_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic that a goal above the prior-year rate will be missed."""
    eligible_df = checkpoint(
        load_targets(spark, data_dir)
        .filter(GOAL_RISK.eligible)
        .select(
            "ano", *to_aliased_columns(score="esforco_pactuado", truth=GOAL_RISK.label)
        )
    )
    metrics_df = classifier_metrics(
        eligible_df.dropna(subset="score"), ["ano"], flagged="score > 0"
    )
    return metrics_df.join(eligible_df.groupBy("ano").count(), "ano").select(
        "ano",
        "n",
        *to_aliased_columns(coverage_pct=percent("n", "count")),
        *("tp", "fp", "tn", "fn"),
        *("recall", "precision", "f1", "accuracy", "balanced_accuracy"),
        *("average_precision", "roc_auc"),
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PR curve for predicting student illiteracy from the prior-year municipal rate."""
    lagged_rate = "ctx_inep_mun_taxa_alfabetizacao_lag1"
    cells = load_cells(spark, data_dir, MODEL_YEARS, [lagged_rate]).dropna(
        subset=lagged_rate
    )
    counts_df = counts_by_threshold(
        cells, ["ano"], f"-{lagged_rate}", "alunos - alfabetizados", "alfabetizados"
    )
    return counts_df.select(
        "ano",
        *to_aliased_columns(
            threshold="0 - score",
            flagged="tp + fp",
            tp="tp",
            precision="tp / (tp + fp)",
            recall=ratio("tp", "positives_total"),
            false_positive_rate=ratio("fp", "negatives_total"),
            prevalence="positives_total / (positives_total + negatives_total)",
        ),
    )
