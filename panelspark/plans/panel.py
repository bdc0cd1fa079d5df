"""The municipality-year panel: targets, context features and the model matrix."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import (
    MUNICIPAL_NETWORK,
    MUNICIPALITY_YEAR_KEYS,
    RISK_THRESHOLD,
    TEST_YEAR,
    TRAIN_YEAR,
    YEARS,
)
from panelspark.errors import DataQualityError, LeakageError
from panelspark.functions.expressions import (
    literacy_level,
    to_aliased_columns,
    is_in,
    percent,
    region,
    rounded_difference,
)
from panelspark.operators.joins import Lookup, enrich
from panelspark.operators.keys import first_per_key
from panelspark.operators.quality import Check, covers_years, primary_key, rule
from panelspark.plans import context
from panelspark.plans.context import FEATURES, LAG_SUFFIX, NETWORK
from panelspark.plans.layers import Run
from panelspark.plans.results import MUNICIPAL_RESULTS
from panelspark.session import checkpoint, run_concurrently
from panelspark.sources.raw import SEQUENCE
from panelspark.sources.warehouse import PROCESSED_AT_COLUMN, Warehouse

MODEL_YEARS = (TRAIN_YEAR, TEST_YEAR)
MATRIX = "model_matrix"

# Short aliases for context columns in the panel.
SHORT_NAMES = {
    "ctx_inep_mun_meta": "meta",
    "ctx_inep_mun_taxa_alfabetizacao_lag1": "taxa_lag1",
    "ctx_inep_mun_percentual_participacao_lag1": "participacao_lag1",
    "ctx_inep_mun_media_portugues_lag1": "proficiencia_lag1",
    "ctx_ibge_populacao_residente": "populacao",
}

# Predictors for all municipal models. The list is fixed so that new data can't change it.
PREDICTORS = (
    "taxa_lag1",
    "participacao_lag1",
    "proficiencia_lag1",
    "populacao",
    "ctx_atlas_idhm_longevidade",
    "ctx_atlas_indice_gini",
    "ctx_atlas_taxa_fora_escola_4a5",
    "ctx_atlas_taxa_fora_escola_6a14",
    "ctx_atu_educacao_infantil",
    "ctx_atu_fundamental_anos_iniciais",
    "ctx_fundeb_ponderador_nse_uf",
    "ctx_ibge_area_km2",
    "ctx_ibge_pct_esgoto_adequado",
    "ctx_ibge_pct_populacao_rural",
    "ctx_ibge_renda_domiciliar_per_capita_media",
    "ctx_inep_uf_media_portugues_lag1",
    "ctx_inep_uf_percentual_participacao_lag1",
)
# Effort is the goal minus the lagged rate, so drop one of the three to avoid perfect collinearity.
GOAL_PREDICTORS = (
    *(p for p in PREDICTORS if p != "taxa_lag1"),
    "meta",
    "esforco_pactuado",
)

LOG_POPULATION = "log_populacao"

RATE = percent("alfabetizados", "alunos")
TARGETS = {
    "nivel_realizado": literacy_level("taxa_realizada"),
    "risco_educacional": f"int(taxa_realizada < {RISK_THRESHOLD})",
    "risco_nao_atingir_meta": "int(taxa_realizada < meta)",
    "distancia_ate_a_meta": "taxa_realizada - meta",
    "esforco_pactuado": rounded_difference("meta", "taxa_lag1", 6),
}
RISKS = ("risco_educacional", "risco_nao_atingir_meta")
# A goal of 0 is always met, and a rate of 0 suggests a faulty assessment rather than a real result.
GOAL_ELIGIBLE = "meta <> 0 AND taxa_realizada <> 0"

MATRIX_COLUMNS = (
    *MUNICIPALITY_YEAR_KEYS,
    "nome_municipio",
    "regiao",
    "alunos",
    "pct_rede_municipal",
    "taxa_realizada",
    *RISKS,
    "meta",
    "esforco_pactuado",
    *PREDICTORS,
)
TARGET_FEATURES = [
    name for name, alias in SHORT_NAMES.items() if alias in ("meta", "taxa_lag1")
]
MATRIX_FEATURES = [
    name for name in FEATURES if SHORT_NAMES.get(name, name) in MATRIX_COLUMNS
]

PANEL_CHECKS = (
    *primary_key(*MUNICIPALITY_YEAR_KEYS),
    *(rule(f"rule_{name}", f"NOT {name} <=> {TARGETS[name]}") for name in RISKS),
)


def require_no_leakage(predictors: Iterable[str]) -> None:
    """Raise ``LeakageError`` if a predictor is an identifier, a target or a same-year outcome."""
    context_cols = (
        name
        for name in FEATURES
        if not name.startswith("ctx_inep_") or name.endswith((LAG_SUFFIX, "_meta"))
    )
    allowed = {
        *context_cols,
        *SHORT_NAMES.values(),
        "esforco_pactuado",
        LOG_POPULATION,
        NETWORK,
    }
    if forbidden := [name for name in predictors if name not in allowed]:
        raise LeakageError(f"not known before the test: {', '.join(forbidden)}")


def _weighted_mean(column: str) -> str:
    return f"sum({column} * double(alunos)) / sum(IF({column} IS NULL, NULL, alunos))"


def student_weighted_mean(column: str) -> str:
    """Return SQL for the student-weighted mean over cells, exact when all values are equal."""
    return f"IF(min({column}) = max({column}), min({column}), {_weighted_mean(column)})"


def municipal_context(cells_df: DataFrame) -> DataFrame:
    """Compute student counts and student-weighted feature means by year and municipality code.

    The means are rounded so that floating-point error doesn't break ties between municipalities.
    """
    mean_exprs = {name: f"bround({_weighted_mean(name)}, 6)" for name in FEATURES}
    return cells_df.groupBy("ano", "id_municipio").agg(
        *to_aliased_columns(
            alunos="sum(alunos)", alfabetizados="sum(alfabetizados)", **mean_exprs
        )
    )


def municipal_rates(students_df: DataFrame) -> DataFrame:
    """Compute the student count, literate count and literacy rate by year and municipality."""
    count_exprs = to_aliased_columns(
        alunos="count(*)", alfabetizados="sum(label_alfabetizado)"
    )
    counts_df = students_df.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(*count_exprs)
    return counts_df.select("*", *to_aliased_columns(taxa_realizada=RATE))


def aggregate_to_municipality(
    cells_df: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Aggregate cells by year and municipality, with targets and student-weighted feature means.

    Only lookups keyed by network are joined before the aggregation.
    """
    network_lookups = [lookup for lookup in lookups if NETWORK in lookup.key]
    location_lookups = [lookup for lookup in lookups if NETWORK not in lookup.key]
    municipal_count_expr = f"sum(IF({NETWORK} = {MUNICIPAL_NETWORK}, alunos, 0))"
    aggregated_df = (
        enrich(cells_df, network_lookups)
        .groupBy(*MUNICIPALITY_YEAR_KEYS)
        .agg(
            *to_aliased_columns(
                alunos="sum(alunos)",
                alfabetizados="sum(alfabetizados)",
                pct_rede_municipal=percent(municipal_count_expr, "sum(alunos)"),
                **{
                    name: student_weighted_mean(name)
                    for lookup in network_lookups
                    for name in lookup.columns
                },
            )
        )
    )
    features = [name for lookup in lookups for name in lookup.columns]
    panel_df = enrich(aggregated_df, location_lookups).select(
        *MUNICIPALITY_YEAR_KEYS,
        *to_aliased_columns(regiao=region()),
        "alunos",
        "alfabetizados",
        "pct_rede_municipal",
        *to_aliased_columns(
            taxa_realizada=RATE,
            **{SHORT_NAMES.get(f, f): f"double({f})" for f in features},
        ),
    )
    return panel_df.select("*", *to_aliased_columns(**TARGETS))


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates, goals and targets for every municipality and year, without writing a table."""
    panel_df = aggregate_to_municipality(
        *context.load_cells_and_lookups(spark, data_dir, TARGET_FEATURES, YEARS)
    )
    metric_cols = ("alunos", "alfabetizados", "taxa_realizada")
    return panel_df.select(
        *MUNICIPALITY_YEAR_KEYS, *metric_cols, "meta", "taxa_lag1", *TARGETS
    )


def _load_names(spark: SparkSession, data_dir: str) -> Lookup:
    pipeline = MUNICIPAL_RESULTS
    candidates_df = pipeline.candidates(pipeline.load_silver(spark, data_dir))
    names_df = first_per_key(candidates_df, pipeline.key, SEQUENCE).select(
        *pipeline.key, "nome_municipio"
    )
    return Lookup(checkpoint(names_df), pipeline.key)


def build_matrix(
    students_df: DataFrame, data_dir: str, years: Sequence[int] = MODEL_YEARS
) -> DataFrame:
    """Build the model matrix from the given years' students, including literate student counts."""
    require_no_leakage({*PREDICTORS, *GOAL_PREDICTORS})
    spark = students_df.sparkSession
    cells_df, lookups, name_lookup = run_concurrently(
        lambda: checkpoint(context.student_cells(students_df)),
        lambda: context.load_lookups(spark, data_dir, MATRIX_FEATURES, years),
        lambda: _load_names(spark, data_dir),
    )
    return enrich(aggregate_to_municipality(cells_df, lookups), [name_lookup]).select(
        *MATRIX_COLUMNS, "alfabetizados"
    )


def load_matrix(
    spark: SparkSession, data_dir: str, years: Sequence[int] = MODEL_YEARS
) -> DataFrame:
    """Load the model matrix, materialised for reuse.

    The published matrix is used if it is newer than every gold table; otherwise it is rebuilt.
    """
    warehouse = Warehouse(spark, data_dir)
    table = warehouse.table("model", MATRIX)
    snapshot = table.snapshot()
    if snapshot and snapshot.published_at > warehouse.last_published("gold"):
        return (
            table.read(snapshot).drop(PROCESSED_AT_COLUMN).filter(is_in("ano", years))
        )
    return checkpoint(
        build_matrix(context.load_students(spark, data_dir, years), data_dir, years)
    )


def _publish(
    run: Run, table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    stored_df = run.publish_checked("model", table_name, df, checks)
    if run.blocked:
        raise DataQualityError(
            f"{table_name} fails its checks; see {run.warehouse.root}/quality"
        )
    return stored_df


def municipality_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the literacy rate, literacy level and both risk flags by municipality and year.

    Raises ``DataQualityError`` if a stored risk flag does not match its definition.
    """
    run = Run(spark, data_dir, output_dir)
    return _publish(
        run, "municipality_targets", load_targets(spark, data_dir), PANEL_CHECKS
    )


def municipality_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets, school count, mean score and all feature means by municipality and year."""
    students_df, lookups = run_concurrently(
        lambda: context.load_materialised_students(
            spark, data_dir, without=["id_aluno"]
        ),
        lambda: context.load_lookups(spark, data_dir),
    )
    metrics_df = students_df.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(
        *to_aliased_columns(
            proficiencia_media="avg(label_proficiencia)",
            escolas="count(DISTINCT id_escola)",
        )
    )
    panel_df = aggregate_to_municipality(context.student_cells(students_df), lookups)
    return enrich(panel_df, [Lookup(metrics_df, MUNICIPALITY_YEAR_KEYS)])


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the shared model matrix: fixed predictors and targets for the train and test years.

    Nulls are preserved because each model must fit its imputation on its own training data. Raises
    ``DataQualityError`` if a year is missing or a key is duplicated.
    """
    matrix_df = build_matrix(
        context.load_students(spark, data_dir, MODEL_YEARS), data_dir
    )
    checks = (*covers_years(MODEL_YEARS), *PANEL_CHECKS)
    stored_df = _publish(Run(spark, data_dir, output_dir), MATRIX, matrix_df, checks)
    return stored_df.select(*MATRIX_COLUMNS)
