"""Tests for preprocessing, cross-validation folds and learners.

The synthetic data includes nulls, outliers and uninformative columns.
"""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.errors import DataQualityError, SchemaError
from panelspark.ml import learners
from panelspark.ml.folds import with_grouped_folds, with_random_folds
from panelspark.ml.learners import GradientBoostingLearner, RandomForestLearner
from panelspark.ml.model import Model
from panelspark.ml.preparation import Feature, fit_categories
from panelspark.ml.training import Problem, balanced, cross_validate
from panelspark.session import checkpoint, literal_frame
from tests import by_hand
from tests.comparison import to_spark

PREDICTORS = ["a", "b", "twin", "outlier", "constant", "empty"]


def generate_synthetic_data(n_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=["a", "b", "outlier"])
    rows["y"] = 3 * rows.a + 4 * rows.b.abs() + rng.normal(size=n_rows) / 2
    rows["high"] = (rows.y > 6).astype(int)
    rows.loc[::9, "a"] = np.nan
    rows.loc[0, "outlier"] = 1e6
    return rows.assign(twin=2 * rows.b, constant=0.1, empty=np.nan, unit=range(n_rows))


TRAINING = generate_synthetic_data(400, 1)
TEST = generate_synthetic_data(200, 2)
FEATURES = by_hand.preprocess_features(TRAINING[PREDICTORS], TRAINING, flags=True)
TEST_FEATURES = by_hand.preprocess_features(TRAINING[PREDICTORS], TEST, flags=True)


@pytest.fixture(scope="module")
def rows(spark):
    return checkpoint(to_spark(spark, TRAINING).repartition(2))


@pytest.fixture(scope="module")
def amounts(rows):
    return Problem("y", PREDICTORS).training_set(rows)


@pytest.fixture(scope="module")
def classes(rows):
    return Problem("high", PREDICTORS).training_set(rows)


def collect_predictions(spark, model):
    return model.predict(to_spark(spark, TEST)).toPandas().predicted.to_numpy()


def test_features_use_training_statistics_only(spark, amounts):
    columns = (
        f"{feature.standardised} AS {feature.name}" for feature in amounts.features
    )
    actual = to_spark(spark, TEST).selectExpr(*columns).toPandas()
    pd.testing.assert_frame_equal(actual, TEST_FEATURES, check_like=True)


def test_empty_training_set_raises(rows):
    with pytest.raises(DataQualityError, match="no rows"):
        Problem("y", PREDICTORS).training_set(rows.where("false"))


def test_one_hot_encoding_imputes_smallest_mode_and_ignores_unseen_values(spark):
    encoder = fit_categories(
        literal_frame(spark, zip([5, 5, 2, 2, 1, None]), "x long"), "x"
    )
    encoded = literal_frame(spark, zip([None, 5, 7]), "x long").selectExpr(
        *encoder.indicators.values()
    )
    assert list(map(tuple, encoded.collect())) == [(0, 1, 0), (0, 0, 1), (0, 0, 0)]


@pytest.mark.parametrize("penalty", [0, 1, 50])
def test_least_squares_matches_reference_solution(spark, amounts, penalty):
    coefs = by_hand.fit_ridge_regression(FEATURES, TRAINING.y, penalty)
    actual = collect_predictions(spark, learners.least_squares(amounts, penalty))
    np.testing.assert_allclose(
        actual, by_hand.add_intercept(TEST_FEATURES) @ coefs, atol=1e-6
    )


@pytest.mark.parametrize(
    ("newton_steps", "tolerance"), [(learners.NEWTON_STEPS, 1e-6), (1, 1e-3)]
)
def test_both_logistic_solvers_match_reference_solution(
    spark, classes, monkeypatch, newton_steps, tolerance
):
    monkeypatch.setattr(learners, "NEWTON_STEPS", newton_steps)
    weights = by_hand.balanced_sample_weights(TRAINING.high)
    coefs = by_hand.fit_logistic_regression(FEATURES, TRAINING.high, weights)
    actual = collect_predictions(spark, balanced(learners.logistic)(classes))
    np.testing.assert_allclose(
        actual, by_hand.predict_probability(TEST_FEATURES, coefs), atol=tolerance
    )


def test_single_class_training_set_yields_constant_predictions(spark, rows):
    training_set = Problem("high", PREDICTORS).training_set(rows.where("high = 1"))
    for learner in (
        learners.logistic,
        learners.majority,
        GradientBoostingLearner(0.1, logistic=True),
    ):
        assert set(collect_predictions(spark, balanced(learner)(training_set))) == {1}


def test_random_forest_fits_nonlinear_target_and_round_trips_to_disk(
    spark, amounts, tmp_path
):
    model = RandomForestLearner(trees=20, feature_share="all", parts=2)(amounts)
    forest_preds = collect_predictions(spark, model)
    linear_preds = collect_predictions(spark, learners.least_squares(amounts))
    assert (
        np.abs(forest_preds - TEST.y).mean()
        < 0.6 * np.abs(linear_preds - TEST.y).mean()
    )

    Model(0.0).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    assert loaded.settings == model.settings
    np.testing.assert_array_equal(collect_predictions(spark, loaded), forest_preds)
    with pytest.raises(SchemaError, match="twin"):
        loaded.predict(to_spark(spark, TEST).drop("twin"))


def test_boosting_fits_200_sequential_trees_with_given_learning_rate(spark):
    grid = spark.range(80, numPartitions=1).selectExpr(
        "id % 2 AS a", "id DIV 2 % 2 AS b"
    )
    model = GradientBoostingLearner(0.01, max_depth=1)(
        Problem("10 * a + b", ["a", "b"]).training_set(grid)
    )
    assert [ensemble.getNumTrees for ensemble in model.forests] == [200]
    # The first stump splits on a. Each later stump removes 1% of the remaining residual from b.
    b_effect = 1 - 0.99**199
    for a, b, predicted in model.predict(grid.limit(4)).collect():
        assert predicted == pytest.approx(10 * a + 0.5 + b_effect * (b - 0.5))


def test_boosted_probabilities_have_high_auc_and_match_base_rate(spark, classes):
    probabilities = collect_predictions(
        spark,
        GradientBoostingLearner(0.1, logistic=True, trees=50, max_depth=4)(classes),
    )
    assert by_hand.roc_auc(TEST.high, probabilities) > 0.93
    assert probabilities.mean() == pytest.approx(TEST.high.mean(), abs=0.05)


def test_random_folds_are_stratified_and_independent_of_row_order(
    rows, many_partitions
):
    def assign_folds(df, seed):
        folds_df = with_random_folds(df, ["unit"], seed, strata=["high"])
        return folds_df.toPandas().set_index("unit").sort_index()

    actual = assign_folds(rows, 42)
    sizes = pd.crosstab(actual.fold, actual.high)
    assert len(sizes) == 5 and (sizes.max() - sizes.min()).max() <= 1
    assert actual.fold.equals(assign_folds(rows.repartition(7, "y"), 42).fold)
    assert not actual.fold.equals(assign_folds(rows, 43).fold)


def test_grouped_folds_never_split_a_group(rows, many_partitions):
    grouped = rows.selectExpr("unit", "IF(unit % 3 = 0, -1, int(sqrt(unit))) AS state")
    actual = with_grouped_folds(grouped, "state", "unit").toPandas()
    sizes = actual.fold.value_counts()
    assert actual.groupby("state").fold.nunique().max() == 1
    assert (
        len(sizes) == 5
        and sizes.max() - sizes.min() <= actual.state.value_counts().max()
    )


def test_cross_validation_excludes_held_out_rows_from_training(rows):
    folds_df = rows.selectExpr("*", "int(unit % 5) AS fold")
    estimators = {"mean": learners.training_mean}
    actual = cross_validate(
        Problem("y", ["a"]), folds_df, estimators, keep=["unit"]
    ).collect()
    expected = [TRAINING.y[TRAINING.unit % 5 != fold].mean() for fold in range(5)]
    assert [row.predicted for row in sorted(actual)] == pytest.approx(expected * 80)


def test_rows_with_identical_features_share_a_leaf_and_balancing_reweights_classes(
    spark,
):
    df = spark.range(300).selectExpr(
        "int(id % 5) AS fold", "IF(id < 200, 0, id) AS x", "int(id < 50) AS y"
    )
    estimators = {
        "plain": learners.DECISION_TREE,
        "balanced": balanced(learners.DECISION_TREE),
    }
    scored_df = cross_validate(
        Problem("y", ["x"]), df, estimators, score_training_rows=True
    )
    actual = scored_df.groupBy("model", F.round("predicted", 9)).count().collect()
    assert sorted(map(tuple, actual)) == [
        ("balanced", 0, 500),
        ("balanced", 0.625, 1_000),
        ("plain", 0, 500),
        ("plain", 0.25, 1_000),
    ]


LINEAR_MODEL = Model(
    1.0, [Feature("b", 0.0), Feature("y", 0.0), Feature("a", 0.0)], [2.0, -1.0, 0.0]
)


def exact_shapley_values(model, rows, background_df, predictors):
    """Compute exact Shapley values from each coalition's mean prediction over background rows."""
    coalitions = rows.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(predictors) - 1})) AS known"
    )
    masked_exprs = (
        f"IF(getbit(known, {i}) = 1, own.{p}, other.{p}) AS {p}"
        for i, p in enumerate(predictors)
    )
    pairs_df = coalitions.alias("own").crossJoin(background_df.alias("other"))
    scored_df = model.predict(pairs_df.selectExpr("own.unit", "known", *masked_exprs))
    mean_preds = scored_df.groupBy("unit", "known").avg("predicted").toPandas()
    mean_preds = mean_preds.pivot(
        index="unit", columns="known", values="avg(predicted)"
    )
    orders = list(permutations(range(len(predictors))))
    shapley = pd.DataFrame(0.0, mean_preds.index, predictors)
    for order in orders:
        mask = 0
        for i in order:
            shapley[predictors[i]] += (
                mean_preds[mask | 1 << i] - mean_preds[mask]
            ) / len(orders)
            mask |= 1 << i
    return shapley
