"""Tests for the risk ranking and classifier validation jobs against an exact reference solution."""

import numpy as np
import pandas as pd
import pytest

from panelspark.ml.learners import GradientBoostingLearner, RandomForestLearner
from panelspark.plans.panel import GOAL_PREDICTORS, PREDICTORS
from panelspark.session import checkpoint
from tests import by_hand

LOW_RATE = "risco_educacional"
MISSED_GOAL = "risco_nao_atingir_meta"
FOREST = RandomForestLearner(trees=10, max_depth=4, feature_share="sqrt")
BOOSTING = GradientBoostingLearner(
    learning_rate=0.1, logistic=True, trees=10, max_depth=2
)


def select_eligible_rows(matrix, target, year):
    year_df = matrix[matrix.ano == year]
    is_eligible = (
        year_df.meta.notna() & (year_df.meta != 0) & (year_df.taxa_realizada != 0)
    )
    return year_df if target == LOW_RATE else year_df[is_eligible]


def fit_and_score_reference(target, train_df, test_df):
    """Fit the reference logistic regression and return its coefficients and test set scores."""
    columns = list(PREDICTORS if target == LOW_RATE else GOAL_PREDICTORS)
    features = [
        by_hand.preprocess_features(train_df[columns], df, target == LOW_RATE)
        for df in (train_df, test_df)
    ]
    weights = by_hand.balanced_sample_weights(train_df[target])
    coefs = by_hand.fit_logistic_regression(features[0], train_df[target], weights)
    scores = pd.Series(
        by_hand.predict_probability(features[1], coefs), test_df.index
    ).clip(1e-6)
    return pd.Series(coefs[1:], features[0].columns), scores


@pytest.fixture(scope="module")
def tested(matrix):
    """Return the 2025 rows for each target, with their ``truth`` label and reference ``score``."""
    results = {}
    for target in (LOW_RATE, MISSED_GOAL):
        train_df, test_df = (
            select_eligible_rows(matrix, target, year) for year in (2024, 2025)
        )
        results[target] = test_df.assign(
            score=fit_and_score_reference(target, train_df, test_df)[1],
            truth=test_df[target],
        )
    return results


def assert_ranked(actual, expected, threshold):
    pd.testing.assert_series_equal(actual.score, expected.score, rtol=1e-4)
    assert actual.flagged.equals(actual.score >= threshold)
    ordered = actual.sort_values(
        ["score", "id_municipio", "id_uf"], ascending=[False, True, True]
    )
    assert list(ordered.position) == list(range(1, len(actual) + 1))
