"""Tests for the literacy rate forecasting, model selection and explainability jobs.

Small forests keep these tests fast; the learners are tested separately.
"""

import numpy as np
import pandas as pd
import pytest

from panelspark.errors import LeakageError
from panelspark.ml.learners import GradientBoostingLearner, RandomForestLearner
from panelspark.models.problems import YearlyProblem
from panelspark.plans.panel import PREDICTORS
from tests import by_hand

FOREST = RandomForestLearner(trees=20, max_depth=5)
BOOSTING = GradientBoostingLearner(
    learning_rate=0.1, logistic=True, trees=10, max_depth=2
)
SEARCH_SPACE = {
    "trees": (4, 12),
    "max_depth": (4,),
    "min_split": (2,),
    "min_leaf": (5, 500),
    "feature_share": ("0.5",),
}


@pytest.fixture(scope="module")
def training(matrix):
    return matrix.query("ano == 2024 and taxa_realizada > 0")


@pytest.fixture(scope="module")
def test(matrix):
    return matrix.query("ano == 2025 and taxa_realizada > 0")


@pytest.fixture(scope="module")
def student_chance(matrix):
    """Return each 2025 municipality's probability from a student-weighted reference logistic fit."""
    train_df, test_df = (matrix[matrix.ano == year] for year in (2024, 2025))
    features = [
        by_hand.preprocess_features(train_df[[*PREDICTORS]], df, flags=False)
        for df in (train_df, test_df)
    ]
    coefs = by_hand.fit_logistic_regression(
        features[0], train_df.taxa_realizada / 100, train_df.alunos
    )
    return pd.Series(by_hand.predict_probability(features[1], coefs), test_df.index)


@pytest.mark.parametrize(
    "column", ["taxa_realizada", "id_uf", "alunos", "risco_educacional"]
)
def test_leaky_predictor_raises(column):
    with pytest.raises(LeakageError, match=column):
        YearlyProblem("taxa_realizada", [*PREDICTORS, column])
