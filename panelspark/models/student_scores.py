"""Student score prediction, with literacy labels derived from a configurable threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import (
    LITERACY_THRESHOLD,
    MUNICIPALITY_KEYS,
    TEST_YEAR,
    TRAIN_YEAR,
)
from panelspark.functions.expressions import literal, to_aliased_columns
from panelspark.ml.learners import least_squares
from panelspark.ml.model import Model
from panelspark.ml.preparation import Feature
from panelspark.ml.training import TrainingSet
from panelspark.models.inputs import fit_student_features
from panelspark.models.roles import TARGETS
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.operators.metrics import regression_metrics
from panelspark.plans.context import CELL_KEY, load_students_and_cells
from panelspark.plans.panel import MODEL_YEARS
from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse

SCORE, LITERATE = TARGETS


def _fit_ridge(cells: DataFrame, feature_columns: Sequence[str]) -> Model:
    """Fit ridge regression on mean scores per cell, weighted by student count.

    Students in a cell have identical features, so the optimum matches a student-level fit.
    """
    train_df = cells.selectExpr(
        *feature_columns, "mean_score AS label", "double(alunos) AS weight"
    )
    weight, mean = train_df.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).first()
    sum_squares = train_df.selectExpr(
        f"sum(weight * pow(label - {literal(mean)}, 2))"
    ).first()[0]
    features = [Feature(name, fill=0.0) for name in feature_columns]
    return least_squares(
        TrainingSet(train_df, features, weight, mean, (sum_squares / weight) ** 0.5),
        1.0,
    )


def student_score_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: float = LITERACY_THRESHOLD,
) -> DataFrame:
    """Predict each 2025 student's score using ridge regression trained on all 2024 students.

    Students with a predicted score at or above ``cut`` are classified as literate. Reports
    R-squared for the score, and classification accuracy alongside a majority-class baseline.
    """
    students, cells = load_students_and_cells(
        spark, data_dir, MODEL_YEARS, without=["id_escola"]
    )
    feature_exprs, _ = fit_student_features(cells, SCORE)
    feature_exprs = {
        f"entry_{index}": sql for index, sql in enumerate(feature_exprs.values())
    }
    cells = checkpoint(
        cells.select(*CELL_KEY, "alunos", *to_aliased_columns(**feature_exprs))
    )
    train_df = students.filter(f"ano = {TRAIN_YEAR}")
    mean_scores_df = train_df.groupBy(*CELL_KEY).agg(
        *to_aliased_columns(mean_score=f"avg({SCORE})")
    )
    model = _fit_ridge(
        checkpoint(cells.join(mean_scores_df, list(CELL_KEY))), list(feature_exprs)
    )

    cell_predictions_df = model.predict(cells.filter(f"ano = {TEST_YEAR}")).select(
        *CELL_KEY, "alunos", "predicted"
    )
    test_df = students.filter(f"ano = {TEST_YEAR}")
    predictions_df = skew_aware_join(
        test_df, Lookup(checkpoint(cell_predictions_df), CELL_KEY), "alunos", "id_aluno"
    ).select(
        "id_aluno",
        *MUNICIPALITY_KEYS,
        *TARGETS,
        *to_aliased_columns(
            predicted="predicted", predicted_label=f"int(predicted >= {literal(cut)})"
        ),
    )
    metrics = to_aliased_columns(
        **regression_metrics(SCORE, "predicted"),
        accuracy=f"avg(int(predicted_label = {LITERATE}))",
        majority_accuracy=f"greatest(avg({LITERATE}), 1 - avg({LITERATE}))",
    )
    Warehouse(spark, output_dir).report(
        "student_score_quality", predictions_df.agg(*metrics)
    )
    return predictions_df
