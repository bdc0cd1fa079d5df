"""Analysis of municipal goal attainment, as distinct from absolute literacy performance."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from panelspark.analysis.dimensions import STATE_ROLLUP_EXPR
from panelspark.domain import LEVEL_THRESHOLDS, MUNICIPALITY_KEYS, TRAIN_YEAR
from panelspark.functions.expressions import (
    bin_by_lower_bound,
    to_aliased_columns,
    percent,
    rounded_difference,
)
from panelspark.operators.reshape import union_all
from panelspark.operators.summaries import with_median
from panelspark.plans import context, panel
from panelspark.plans.panel import GOAL_ELIGIBLE, MODEL_YEARS, load_targets
from panelspark.plans.results import load_municipal_results
from panelspark.session import checkpoint, run_concurrently, literal_frame

# Lower bound of each band: distance from the goal in points, and percentage of students tested.
PERFORMANCE_BANDS = {
    "Muito abaixo": float("-inf"),
    "Próximo": -5,
    "Acima": 0,
    "Muito acima": 5,
}
PARTICIPATION_BANDS = {"Baixa": float("-inf"), "Média": 80, "Alta": 95}


def goal_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each municipality's published result by distance from its goal and participation."""
    distance_expr = rounded_difference("taxa_alfabetizacao", "meta", 2)
    return (
        load_municipal_results(spark, data_dir)
        .select("*", *to_aliased_columns(distancia_meta=distance_expr))
        .select(
            "ano",
            "id_municipio",
            "distancia_meta",
            *to_aliased_columns(
                atingiu_meta="distancia_meta >= 0",
                categoria_desempenho=bin_by_lower_bound(
                    "distancia_meta", PERFORMANCE_BANDS
                ),
                faixa_participacao=bin_by_lower_bound(
                    "percentual_participacao", PARTICIPATION_BANDS
                ),
            ),
        )
    )


def goal_attainment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missed goals, literacy rates and targeted improvement by state.

    All municipalities are weighted equally.
    """
    with_goal_df = checkpoint(load_targets(spark, data_dir).filter("meta IS NOT NULL"))
    exploded_df = with_goal_df.selectExpr("*", STATE_ROLLUP_EXPR)
    state_stats_df = exploded_df.groupBy("ano", "state").agg(
        *to_aliased_columns(
            municipalities="count(*)",
            missed_pct=percent("sum(risco_nao_atingir_meta)", "count(*)"),
            at_risk_pct=percent("sum(risco_educacional)", "count(*)"),
            low_level_pct=percent("count_if(nivel_realizado <= 1)", "count(*)"),
            mean_rate="avg(taxa_realizada)",
            mean_goal="avg(meta)",
        )
    )
    return with_median(
        state_stats_df,
        exploded_df,
        ["ano", "state"],
        "esforco_pactuado",
        "median_effort",
    )


def level_goal_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate literacy level and goal attainment.

    This identifies high performers that miss their goal and low performers that meet it.
    """

    def level_count_expr(missed_flag: str) -> str:
        return f"sum(IF(own_level = nivel_realizado AND missed_goal <=> {missed_flag}, count, 0))"

    counts_df = (
        load_targets(spark, data_dir)
        .groupBy(
            "ano",
            *to_aliased_columns(
                own_level="nivel_realizado", missed_goal="risco_nao_atingir_meta"
            ),
        )
        .count()
    )
    return (
        counts_df.selectExpr(
            "*", f"explode(sequence(0, {len(LEVEL_THRESHOLDS)})) AS nivel_realizado"
        )
        .groupBy("ano", "nivel_realizado")
        .agg(
            *to_aliased_columns(
                met=level_count_expr("0"),
                missed=level_count_expr("1"),
                no_goal=level_count_expr("NULL"),
            ),
            *to_aliased_columns(n="sum(count)"),
        )
        .select(
            "*",
            *to_aliased_columns(
                municipalities="met + missed + no_goal",
                level_share_pct=percent("met + missed + no_goal", "n"),
                missed_pct=percent("missed", "met + missed"),
            ),
        )
        .drop("n")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2024-2025 transitions in municipal risk status and in literacy per student ID."""
    students_df, lookups = run_concurrently(
        lambda: context.load_materialised_students(
            spark, data_dir, MODEL_YEARS, ["id_escola"]
        ),
        lambda: context.load_lookups(
            spark, data_dir, panel.TARGET_FEATURES, MODEL_YEARS
        ),
    )
    targets_df = panel.aggregate_to_municipality(
        context.student_cells(students_df), lookups
    )
    status_sources = {
        "risco_educacional": (targets_df, MUNICIPALITY_KEYS),
        "risco_nao_atingir_meta": (targets_df.filter(GOAL_ELIGIBLE), MUNICIPALITY_KEYS),
        "label_alfabetizado": (students_df, ("id_aluno",)),
    }
    status_cols = [f"status_{year}" for year in MODEL_YEARS]

    def build_transitions(label_col: str) -> DataFrame:
        df, entity_keys = status_sources[label_col]
        status_exprs = {
            f"status_{y}": f"int(max(IF(ano = {y}, {label_col}, NULL)))"
            for y in MODEL_YEARS
        }
        pivoted_df = (
            df.groupBy(*entity_keys)
            .agg(*to_aliased_columns(**status_exprs))
            .dropna(subset=status_cols)
        )
        return pivoted_df.selectExpr(
            f"'{label_col}' AS subject", *status_cols, "1L AS units"
        )

    zero_counts_df = literal_frame(
        spark,
        product(status_sources, (0, 1), (0, 1), [0]),
        f"subject string, {status_cols[0]} int, {status_cols[1]} int, units long",
    )
    grouped = union_all(
        [zero_counts_df, *map(build_transitions, status_sources)]
    ).groupBy("subject", *status_cols)
    return grouped.agg(*to_aliased_columns(units="sum(units)")).select(
        "*",
        *to_aliased_columns(
            share_pct=percent("units", "sum(units) OVER (PARTITION BY subject)"),
            row_pct=percent(
                "units", f"sum(units) OVER (PARTITION BY subject, status_{TRAIN_YEAR})"
            ),
        ),
    )
