"""Prediction problem definitions. Each is developed on one year and tested on the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelspark.domain import TEST_YEAR, TRAIN_YEAR
from panelspark.ml.training import Problem, TrainingSet
from panelspark.plans.panel import (
    GOAL_ELIGIBLE,
    GOAL_PREDICTORS,
    PREDICTORS,
    require_no_leakage,
)


@dataclass(frozen=True)
class YearlyProblem(Problem):
    """A problem on the ``eligible`` model matrix rows. Rejects predictors that leak the target."""

    eligible: str = "true"

    def __post_init__(self) -> None:
        require_no_leakage(self.predictors)

    def development_rows(self, matrix: DataFrame) -> DataFrame:
        """Return the eligible training-year rows, used for fitting and model selection."""
        return matrix.filter(f"ano = {TRAIN_YEAR} AND {self.eligible}")

    def test_rows(self, matrix: DataFrame) -> DataFrame:
        """Return the eligible test-year rows, whose labels must not be used for training."""
        return matrix.filter(f"ano = {TEST_YEAR} AND {self.eligible}")

    def development_set(self, matrix: DataFrame) -> TrainingSet:
        """Build a training set from all development rows."""
        return self.training_set(self.development_rows(matrix))


@dataclass(frozen=True)
class RiskProblem(YearlyProblem):
    """A binary classification problem where scores at or above ``threshold`` raise an alert."""

    threshold: float = 0.5


RATE_PROBLEM = YearlyProblem(
    "taxa_realizada", PREDICTORS, eligible="taxa_realizada > 0"
)
# Weight municipalities by student count so that every student contributes equally.
LITERACY_PROBABILITY = YearlyProblem(
    "alfabetizados / alunos", PREDICTORS, flags=False, weight="alunos"
)

LITERACY_RISK = RiskProblem("risco_educacional", PREDICTORS)
# Use a lower threshold: a false negative costs more than a false positive (an unnecessary visit).
GOAL_RISK = RiskProblem(
    "risco_nao_atingir_meta",
    GOAL_PREDICTORS,
    flags=False,
    eligible=GOAL_ELIGIBLE,
    threshold=0.4,
)
RISKS = (LITERACY_RISK, GOAL_RISK)
