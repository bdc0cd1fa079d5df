"""Separate training and batch scoring entry points that share only the saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelspark.domain import MUNICIPALITY_KEYS, TEST_YEAR, TRAIN_YEAR
from panelspark.functions.cells import number
from panelspark.ml.learners import logistic
from panelspark.ml.model import Model
from panelspark.models.problems import LITERACY_PROBABILITY
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.operators.keys import require_columns
from panelspark.plans import context, panel
from panelspark.session import checkpoint, run_concurrently
from panelspark.sources.raw import read_dataset
from panelspark.sources.warehouse import Warehouse

LITERACY_MODEL = "literacy_chance"


def _fit_and_save(matrix: DataFrame, model_dir: str) -> Model:
    years = {"training_year": TRAIN_YEAR, "scoring_year": TEST_YEAR}
    model = replace(
        logistic(LITERACY_PROBABILITY.development_set(matrix)), settings=years
    )
    model.save(matrix.sparkSession, model_dir)
    return model


def train_literacy_model(spark: SparkSession, data_dir: str, model_dir: str) -> Model:
    """Train the literacy probability model and save it with its imputation and scaling values."""
    return _fit_and_save(panel.load_matrix(spark, data_dir, [TRAIN_YEAR]), model_dir)


def score_dataset(
    spark: SparkSession, model_dir: str, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Score a directory, Parquet file or CSV file with any saved model, without refitting.

    Adds a ``predicted`` column and overwrites previous scores. Predictor values that are not
    finite numbers are treated as missing.
    """
    model = Model.load(spark, model_dir)
    input_df = read_dataset(spark, input_path)
    require_columns(input_df, model.predictors, str(input_path))
    typed_df = input_df.withColumns(
        {p: expr(number(f"string({p})")) for p in model.predictors}
    )
    return (
        Warehouse(spark, output_dir)
        .table("scores", "dataset")
        .replace(model.predict(typed_df))
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then reload it to predict each 2025 student's literacy probability.

    Predictors are municipality-level, so each municipality is scored once and the result is
    joined to its students.
    """
    warehouse = Warehouse(spark, output_dir)
    unused_columns = "id_escola", "label_proficiencia"
    students = context.load_materialised_students(
        spark, data_dir, panel.MODEL_YEARS, unused_columns
    )
    matrix = checkpoint(panel.build_matrix(students, data_dir))
    model_dir = warehouse.model_path(LITERACY_MODEL)
    input_table = warehouse.table("model", "to_score")
    input_columns = (*MUNICIPALITY_KEYS, "alunos", *LITERACY_PROBABILITY.predictors)
    run_concurrently(
        lambda: _fit_and_save(matrix, model_dir),
        lambda: input_table.replace(
            LITERACY_PROBABILITY.test_rows(matrix).select(*input_columns)
        ),
    )

    scores_df = score_dataset(spark, model_dir, input_table.path, warehouse.root)
    probabilities_df = scores_df.selectExpr(
        *MUNICIPALITY_KEYS, "alunos", "predicted AS probability"
    )
    test_df = students.filter(f"ano = {TEST_YEAR}").select(
        "id_aluno", *MUNICIPALITY_KEYS
    )
    student_scores_df = skew_aware_join(
        test_df,
        Lookup(probabilities_df, MUNICIPALITY_KEYS),
        size="alunos",
        spread_by="id_aluno",
    )
    return warehouse.table("scores", "students").replace(student_scores_df)
