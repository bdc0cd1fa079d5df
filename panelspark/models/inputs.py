"""Model inputs: preprocessed predictors, student feature vectors and cross-validation folds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import (
    MUNICIPALITY_KEYS,
    MUNICIPALITY_YEAR_KEYS,
    SEED,
    TRAIN_YEAR,
)
from panelspark.functions.expressions import to_aliased_columns
from panelspark.ml.folds import with_grouped_folds, with_random_folds
from panelspark.ml.preparation import Categories, Feature, fit_categories, fit_features
from panelspark.models.roles import TARGETS, assign_column_roles
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.plans import context, panel
from panelspark.plans.context import CELL_KEY
from panelspark.session import checkpoint, run_concurrently, map_concurrently
from panelspark.sources.files import VersionLog
from panelspark.sources.warehouse import Warehouse


def predictor_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, null-flag and standardise both years' predictors using training-year statistics."""
    matrix = panel.load_matrix(spark, data_dir)
    features = fit_features(
        matrix.filter(f"ano = {TRAIN_YEAR}"), panel.PREDICTORS, flags=True
    )
    version_log = VersionLog(
        spark, Warehouse(spark, output_dir).model_path("predictor_preparation")
    )
    version_log.add({feature.name: asdict(feature) for feature in features})

    stack_args = ", ".join(
        f"'{f.name}', {f.filled}, {f.standardised}" for f in features
    )
    return matrix.selectExpr(
        *MUNICIPALITY_YEAR_KEYS,
        f"stack({len(features)}, {stack_args}) AS (feature, filled, standardised)",
    )


def fit_student_features(
    cells: DataFrame, target: str
) -> tuple[dict[str, str], list[Feature | Categories]]:
    """Return each student feature's SQL expression and the transforms fitted on training data."""
    roles = assign_column_roles([*cells.columns, *TARGETS], target)
    panel.require_no_leakage([*roles.numeric, *roles.categorical])
    train_df = cells.filter(f"ano = {TRAIN_YEAR}")
    numeric_features, categorical_features = run_concurrently(
        lambda: fit_features(train_df, roles.numeric, flags=False, weight="alunos"),
        lambda: map_concurrently(
            lambda name: fit_categories(train_df, name, "alunos"), roles.categorical
        ),
    )
    feature_exprs = {feature.name: feature.standardised for feature in numeric_features}
    for encoding in categorical_features:
        feature_exprs |= encoding.indicators
    return feature_exprs, [*numeric_features, *categorical_features]


def student_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGETS[0],
) -> DataFrame:
    """Build each student's vector of standardised numeric and one-hot encoded features.

    Statistics are weighted by training student count. Vectors are computed once per cell and
    then joined to the students.
    """
    students, cells = context.load_students_and_cells(
        spark, data_dir, panel.MODEL_YEARS
    )
    feature_exprs, fitted_features = fit_student_features(cells, target)
    version_log = VersionLog(
        spark, Warehouse(spark, output_dir).model_path("student_features")
    )
    version_log.add(
        {
            "entries": list(feature_exprs),
            "learned": [asdict(f) for f in fitted_features],
        }
    )

    vectors_df = cells.select(
        *CELL_KEY,
        "alunos",
        *to_aliased_columns(features=f"array({', '.join(feature_exprs.values())})"),
    )
    student_features_df = skew_aware_join(
        students.select(*CELL_KEY, "id_aluno", target),
        Lookup(checkpoint(vectors_df), CELL_KEY),
        size="alunos",
        spread_by="id_aluno",
    )
    return student_features_df.select("ano", "id_aluno", target, "features")


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign training municipalities to five folds: shuffled, risk-stratified and state-grouped."""
    risk_col = "risco_educacional"
    rates_df = panel.municipal_rates(
        context.load_students(spark, data_dir, [TRAIN_YEAR])
    )
    df = rates_df.select(
        *MUNICIPALITY_KEYS, *to_aliased_columns(**{risk_col: panel.TARGETS[risk_col]})
    )
    df = with_random_folds(df, MUNICIPALITY_KEYS, seed, name="fold_shuffled")
    df = with_random_folds(
        df, MUNICIPALITY_KEYS, seed, strata=[risk_col], name="fold_stratified"
    )
    return with_grouped_folds(df, *MUNICIPALITY_KEYS, name="fold_by_state")
