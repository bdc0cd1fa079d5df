"""Tests that block scoring matches MLlib's predictions on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest

from panelspark.ml import training
from panelspark.ml.block_scoring import (
    build_block_scorer,
    build_path_scorer,
    predict_in_blocks,
)
from panelspark.ml.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    least_squares,
    training_mean,
)
from panelspark.ml.model import Model
from panelspark.session import checkpoint

PROBLEM = training.Problem("y", ["a", "b"])
ESTIMATORS = {
    "forest": RandomForestLearner(trees=4, max_depth=6, parts=2),
    "bare_root": RandomForestLearner(trees=1, min_leaf=500),
    "boosting": GradientBoostingLearner(0.1, trees=3, max_depth=2),
    "boosted_chance": GradientBoostingLearner(0.1, logistic=True, trees=3, max_depth=2),
    "line": least_squares,
    "mean": training_mean,
}


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "IF(id % 7 = 0, NULL, sin(id)) AS a",
        "id % 11 AS b",
        "int(id % 5) AS fold",
    )
    features_df = spark.range(300, numPartitions=2).selectExpr("id", *columns)
    return checkpoint(features_df.selectExpr("*", "coalesce(abs(a), 1) * b / 10 AS y"))


@pytest.mark.parametrize("name", ESTIMATORS)
def test_block_predictions_match_row_wise_predictions(rows, name):
    model = replace(ESTIMATORS[name](PROBLEM.training_set(rows)), scale=100.0)
    actual = predict_in_blocks(model, rows)
    expected = model.predict(rows)
    assert actual.columns == expected.columns
    np.testing.assert_allclose(
        actual.toPandas().predicted, expected.toPandas().predicted, 0, 1e-10
    )


def test_cross_validation_uses_block_scoring_for_large_inputs_with_same_results(
    rows, monkeypatch
):
    def run_cross_validation():
        estimators = {"forest": RandomForestLearner(trees=3, max_depth=2)}
        return sorted(
            training.cross_validate(PROBLEM, rows, estimators, ["id"], True).collect()
        )

    row_wise_results = run_cross_validation()
    monkeypatch.setattr(training, "ROWS_WORTH_BLOCKS", 300)
    monkeypatch.delattr(Model, "predict")
    assert run_cross_validation() == row_wise_results


@pytest.mark.parametrize(
    "learner",
    [*ESTIMATORS.values(), RandomForestLearner(trees=9, min_leaf=1)],
    ids=[*ESTIMATORS, "deep_forest"],
)
def test_path_scorer_matches_block_scorer(spark, rows, learner):
    model = learner(PROBLEM.training_set(rows))
    rng = np.random.default_rng(1)
    n_paths = 200
    n_steps = 4
    n_features = len(model.features)
    start, end = rng.normal(size=(2, n_paths, 1, n_features))
    changed = (
        rng.integers(n_steps - 1, size=(n_paths, 1, n_features))
        < np.arange(n_steps)[:, None]
    )
    points = np.where(changed, end, start).reshape(n_paths * n_steps, n_features)
    actual = build_path_scorer(spark, model)(points, changed)
    np.testing.assert_array_equal(actual, build_block_scorer(spark, model)(points))
