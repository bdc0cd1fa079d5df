"""Tests that boosted models trained in shared data passes match MLlib's on synthetic data."""

import numpy as np
import pytest

from panelspark.ml import boosting
from panelspark.ml.block_scoring import predict_in_blocks
from panelspark.ml.folds import FOLDS
from panelspark.ml.learners import GradientBoostingLearner, training_mean
from panelspark.ml.model import Model
from panelspark.ml.training import Problem, balanced, select_best_model
from panelspark.session import checkpoint

PROBLEM = Problem("y", ["a", "b"], weight="copies")


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(400, numPartitions=2).selectExpr(
        *("id", "IF(id % 35 = 0, NULL, sin(id)) AS a", "id % 11 AS b"),
        *(f"int(id % {FOLDS}) AS fold", "IF(id = 8, 500, 1 + id % 9) AS copies"),
    )
    label_expr = "coalesce(abs(a), 1) * b / 12 + abs(cos(7 * id)) / 6 AS y"
    return checkpoint(features_df.selectExpr("*", label_expr))


@pytest.fixture(scope="module")
def with_and_without_nulls(rows):
    return [PROBLEM.training_set(rows), PROBLEM.training_set(rows.where("fold <> 0"))]


def predicted(scored_df):
    return scored_df.toPandas().sort_values("id").predicted.to_numpy()


@pytest.mark.parametrize("logistic", [False, True])
def test_fit_together_matches_individual_fits(
    rows, with_and_without_nulls, logistic, monkeypatch
):
    monkeypatch.setattr(boosting, "MOST_ROWS_PER_TASK", 250)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    learner = GradientBoostingLearner(0.3, logistic, trees=4, max_depth=4)
    models = learner.fit_together(with_and_without_nulls)
    for training_set, model in zip(with_and_without_nulls, models, strict=True):
        expected = predicted(learner(training_set).predict(rows))
        np.testing.assert_allclose(predicted(model.predict(rows)), expected, 0, 1e-10)
        np.testing.assert_allclose(
            predicted(predict_in_blocks(model, rows)), expected, 0, 1e-10
        )


def test_folds_and_refit_share_one_pass_per_tree_level(
    spark, rows, monkeypatch, tmp_path
):
    reduce_calls = []
    tree_reduce = boosting.RDD.treeReduce
    monkeypatch.setattr(
        boosting.RDD,
        "treeReduce",
        lambda *args: reduce_calls.append(args) or tree_reduce(*args),
    )
    learner = GradientBoostingLearner(0.3, logistic=True, trees=3, max_depth=2)
    selection = select_best_model(
        PROBLEM, rows, {"trees": learner, "mean": training_mean}, ["mean", "trees"]
    )
    assert (selection.winner, len(reduce_calls)) == ("trees", 3 * 2)

    selection.model.save(spark, str(tmp_path))
    actual = predicted(Model.load(spark, str(tmp_path)).predict(rows))
    np.testing.assert_allclose(
        actual, predicted(learner(PROBLEM.training_set(rows)).predict(rows))
    )


def test_fit_together_handles_single_class_and_two_class_training_sets(rows):
    problem = Problem("int(b > 7)", ["a", "b"])
    one_class = problem.training_set(rows.where("b > 7"))
    two_class = problem.training_set(rows)
    learner = balanced(
        GradientBoostingLearner(0.3, logistic=True, trees=2, max_depth=1)
    )
    constant_model, boosted_model = learner.fit_together([one_class, two_class])
    assert set(predicted(constant_model.predict(rows))) == {1}
    expected = predicted(learner(two_class).predict(rows))
    np.testing.assert_allclose(predicted(boosted_model.predict(rows)), expected)
