"""Exact regression and classification metrics for many models or folds in one aggregation.

Unlike MLlib's evaluators, these do not need a pass per model, bin the scores or interpolate the
precision-recall curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.functions.expressions import to_aliased_columns, ratio
from panelspark.operators.ordering import running_totals

_RECALL = ratio("tp", "tp + fn")
_SPECIFICITY = ratio("tn", "tn + fp")

# Rates derived from the tp, fp, tn and fn counts; each is 0 when its denominator is 0.
CONFUSION_RATES = {
    "recall": f"coalesce({_RECALL}, 0D)",
    "precision": f"coalesce({ratio('tp', 'tp + fp')}, 0D)",
    "f1": f"coalesce({ratio('2 * tp', '2 * tp + fp + fn')}, 0D)",
    "accuracy": f"coalesce({ratio('tp + tn', 'tp + fp + tn + fn')}, 0D)",
    "balanced_accuracy": f"coalesce(({_RECALL} + {_SPECIFICITY}) / 2, {_RECALL}, {_SPECIFICITY})",
    "specificity": f"coalesce({_SPECIFICITY}, 0D)",
    "prevalence": f"coalesce({ratio('tp + fn', 'tp + fp + tn + fn')}, 0D)",
}


def regression_metrics(label: str, prediction: str, prefix: str = "") -> dict[str, str]:
    """Build SQL aggregates for ``mae``, ``rmse`` and ``r2``; ``r2`` is null for constant labels."""
    mse = f"avg(pow({prediction} - {label}, 2))"
    r2 = f"bround(1 - try_divide({mse}, var_pop({label})), 9)"
    return {
        f"{prefix}mae": f"avg(abs({prediction} - {label}))",
        f"{prefix}rmse": f"sqrt({mse})",
        f"{prefix}r2": f"IF(min({label}) < max({label}), {r2}, NULL)",
    }


def confusion_counts(flagged: str, positives: str, negatives: str) -> dict[str, str]:
    """Build SQL aggregates for ``tp``, ``fp``, ``tn`` and ``fn`` from per-row class counts."""
    return {
        "tp": f"sum(IF({flagged}, {positives}, 0L))",
        "fp": f"sum(IF({flagged}, {negatives}, 0L))",
        "tn": f"sum(IF({flagged}, 0L, {negatives}))",
        "fn": f"sum(IF({flagged}, 0L, {positives}))",
    }


def confusion_label(flagged: str, label: str) -> str:
    """Build a SQL expression that classifies a row as 'TP', 'FP', 'TN' or 'FN'."""
    return f"concat(IF({flagged} = ({label} = 1), 'T', 'F'), IF({flagged}, 'P', 'N'))"


def counts_by_threshold(
    df: DataFrame, group_cols: Sequence[str], score: str, positives: str, negatives: str
) -> DataFrame:
    """Compute ``tp`` and ``fp`` per group at each distinct ``score`` threshold (inclusive)."""
    score_counts_df = df.groupBy(*group_cols, *to_aliased_columns(score=score)).agg(
        *to_aliased_columns(
            positives=f"sum(bigint({positives}))", negatives=f"sum(bigint({negatives}))"
        )
    )
    return running_totals(
        score_counts_df, group_cols, "score", ["positives", "negatives"]
    ).selectExpr(
        "*",
        "positives_total - positives_before AS tp",
        "negatives_total - negatives_before AS fp",
    )


def classifier_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    flagged: str = "score >= 0.5",
    positives: str = "truth",
    negatives: str = "1 - truth",
) -> DataFrame:
    """Compute n, positives, confusion counts and rates, average_precision and roc_auc per group.

    ``df`` must have a ``score`` column. ``flagged`` is the SQL condition for a positive prediction
    and may reference ``score`` and the group columns. Tied scores form a single threshold in
    average precision and get half credit in ROC AUC.
    """
    thresholds_df = counts_by_threshold(df, group_cols, "score", positives, negatives)
    mann_whitney_u = "sum(positives * (negatives_before + negatives / 2))"
    metrics_df = (
        thresholds_df.selectExpr("*", "tp / (tp + fp) AS step_precision")
        .drop("tp", "fp")
        .groupBy(*group_cols)
        .agg(
            *to_aliased_columns(
                n="sum(positives + negatives)",
                positives="sum(positives)",
                **confusion_counts(flagged, "positives", "negatives"),
                average_precision=ratio(
                    "sum(positives * step_precision)", "sum(positives)"
                ),
                roc_auc=ratio(
                    mann_whitney_u, "double(sum(positives)) * sum(negatives)"
                ),
            )
        )
    )
    return metrics_df.select("*", *to_aliased_columns(**CONFUSION_RATES))
