"""Baseline, linear, random forest and gradient boosting learners.

Training uses MLlib, except for boosters fitted together. Forests always use regression trees: for
binary labels these pick the same splits as Gini impurity, and the leaf mean is the probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from panelspark.domain import SEED
from panelspark.functions.expressions import literal, to_aliased_columns
from panelspark.ml.boosting import fit_boosters
from panelspark.ml.model import Model
from panelspark.ml.preparation import Feature, standardised_array
from panelspark.ml.training import TrainingSet
from panelspark.operators.reshape import union_all
from panelspark.session import map_concurrently

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Default depth limit, which bounds model size regardless of the number of training rows.
DEFAULT_TREE_DEPTH = 12
# Enough regularisation to stabilise collinear features' coefficients without affecting forecasts.
MIN_REG_PARAM = 1e-11
# With log odds this close to zero, a prior row's log loss is quadratic to nine digits.
PRIOR_SCALE = 1e-4
NEWTON_STEPS = 30
TREES_PER_CHECKPOINT = 5

# Expands a row with a fractional label into one weighted row per class.
_STACK_CLASSES_SQL = (
    "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
)


def training_mean(training: TrainingSet) -> Model:
    """Predict the mean label for every row."""
    return Model(training.mean)


def majority(training: TrainingSet) -> Model:
    """Predict the majority class for every row, or class 0 on a tie."""
    return Model(float(training.mean > 0.5))


def fit_persistence_baseline(training: TrainingSet, lag_col: str) -> Model:
    """Predict the value of ``lag_col``, falling back to the mean label where it is null."""
    return Model(0.0, [Feature(lag_col, fill=training.mean)], [1.0])


def least_squares(training: TrainingSet, penalty: float = 0.0) -> Model:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared coefficients."""
    nonconstant_features = [
        feature for feature in training.features if feature.deviation
    ]
    if not nonconstant_features or not training.deviation:
        return training_mean(training)
    # Rescale the penalty, since MLlib minimises the mean error on a unit-variance label.
    reg_param = max(penalty / training.weight, MIN_REG_PARAM) * training.deviation
    model = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False, solver="normal"
    ).fit(replace(training, features=nonconstant_features).vectors())
    return Model(
        model.intercept, nonconstant_features, model.coefficients.toArray().tolist()
    )


def _fit_logistic_newton(training: TrainingSet) -> list[float] | None:
    """Return the intercept and coefficients, or None if Newton's method does not converge.

    Takes about eight passes. MLlib's Newton solver lacks the required penalty, so each coefficient
    gets a pseudo-observation with label 0.5 that adds half the squared coefficient to the loss: a
    data augmentation prior (Greenland, 2007).
    """
    num_params = len(training.features) + 1
    total_weight = literal(training.weight)
    observed_df = training.rows.selectExpr(
        f"array_prepend({standardised_array(training.features)}, 1D) AS features",
        "label",
        f"weight / {total_weight} AS weight",
    )
    prior_df = observed_df.sparkSession.range(
        1, num_params, numPartitions=1
    ).selectExpr(
        f"transform(sequence(0, {num_params - 1}), i -> IF(i = id, {literal(PRIOR_SCALE)}, 0D))",
        "0.5D",
        f"{literal(4 / PRIOR_SCALE**2)} / {total_weight}",
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        fitIntercept=False,
        tol=1e-5,
        maxIter=NEWTON_STEPS,
    ).fit(
        observed_df.union(prior_df).withColumn("features", array_to_vector("features"))
    )
    converged = model.summary.numIterations < NEWTON_STEPS
    return model.coefficients.toArray().tolist() if converged else None


def _fit_logistic_lbfgs(training: TrainingSet) -> list[float]:
    """Find the same optimum with L-BFGS, which takes ten times the passes but never overshoots."""
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / training.weight,
        standardization=False,
        tol=1e-9,
        maxIter=1_000,
    ).fit(training.vectors().selectExpr("features", _STACK_CLASSES_SQL))
    return [model.intercept, *model.coefficients.toArray().tolist()]


def logistic(training: TrainingSet) -> Model:
    """Minimise the total weighted log loss plus half the sum of squared coefficients."""
    if training.mean in (0, 1):
        return Model(training.mean, training.features, [0.0] * len(training.features))
    intercept, *coefficients = _fit_logistic_newton(training) or _fit_logistic_lbfgs(
        training
    )
    return Model(intercept, training.features, coefficients, logistic=True)


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest. ``feature_share`` is 'all', 'sqrt', 'onethird' or a fraction such as '0.5'.

    The trees are trained in ``parts`` concurrent jobs, each on the full dataset.
    """

    trees: int = 200
    max_depth: int | None = DEFAULT_TREE_DEPTH
    min_leaf: int = 5
    feature_share: str = "onethird"
    bootstrap: bool = True
    seed: int = SEED
    parts: int = 1

    def __post_init__(self) -> None:
        if self.trees % self.parts:
            raise ValueError(
                f"{self.trees} trees don't divide into {self.parts} equal parts"
            )

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return self.max_depth or MAX_TREE_DEPTH

    def split(self) -> list[RandomForestLearner]:
        """Split into sub-forests whose predictions average to this forest's.

        Adding more parts of the same size leaves the earlier ones unchanged.
        """
        # MLlib adds the partition index to the seed, so sub-forest seeds must be far apart.
        seeds = (self.seed + (part << 32) for part in range(self.parts))
        return [
            replace(self, trees=self.trees // self.parts, parts=1, seed=seed)
            for seed in seeds
        ]

    def _grow(self, vectors_df: DataFrame) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.feature_share,
            bootstrap=self.bootstrap,
            seed=self.seed,
            # Cache node IDs to avoid sending all partial trees to every task at every level.
            cacheNodeIds=self.depth > 8,
            checkpointInterval=-1,
        ).fit(vectors_df)

    def __call__(self, training: TrainingSet) -> Model:
        with training.cached_vectors() as vectors_df:
            forests = map_concurrently(
                lambda learner: learner._grow(vectors_df), self.split()
            )
        return Model(
            0.0, training.features, (), forests, 1 / self.parts, settings=asdict(self)
        )


DECISION_TREE = RandomForestLearner(
    trees=1, min_leaf=1, feature_share="all", bootstrap=False
)


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient boosting with squared error loss, or log loss if ``logistic`` is set.

    The first tree gives the initial prediction. Each later tree is fitted to the residuals of the
    preceding trees and scaled by ``learning_rate``.
    """

    learning_rate: float
    logistic: bool = False
    trees: int = 200
    max_depth: int = 6
    min_leaf: int = 20
    seed: int = SEED

    def _is_certain(self, training: TrainingSet) -> bool:
        return self.logistic and training.mean in (0, 1)

    def fit_together(self, training_sets: Sequence[TrainingSet]) -> list[Model]:
        """Fit one model per training set in the same number of passes as a single fit."""
        trainable_sets = (
            training for training in training_sets if not self._is_certain(training)
        )
        point_dfs = [
            training.rows.select(
                *to_aliased_columns(
                    fit=literal(fit), point=standardised_array(training.features)
                ),
                "label",
                "weight",
            )
            for fit, training in enumerate(trainable_sets)
        ]
        params = (
            self.trees,
            self.max_depth,
            self.min_leaf,
            self.learning_rate,
            self.logistic,
        )
        boosters = iter(
            fit_boosters(union_all(point_dfs), *params) if point_dfs else ()
        )
        return [
            (
                training_mean(training)
                if self._is_certain(training)
                else Model(
                    0.0,
                    training.features,
                    (),
                    [next(boosters)],
                    1.0,
                    self.logistic,
                    asdict(self),
                )
            )
            for training in training_sets
        ]

    def __call__(self, training: TrainingSet) -> Model:
        if self._is_certain(training):
            return training_mean(training)
        # Only fractional labels need one row per class, which also doubles the minimum leaf size.
        has_fractional_labels = (
            self.logistic and not training.rows.filter("label NOT IN (0, 1)").isEmpty()
        )
        estimator = (GBTClassifier if self.logistic else GBTRegressor)(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=(
                2 * self.min_leaf if has_fractional_labels else self.min_leaf
            ),
            # MLlib fits trees to twice the residual, so halve the step to get the requested rate.
            stepSize=self.learning_rate / 2,
            seed=self.seed,
            checkpointInterval=TREES_PER_CHECKPOINT,
        )
        with training.cached_vectors() as vectors_df:
            labelled_df = (
                vectors_df.selectExpr("features", _STACK_CLASSES_SQL)
                if has_fractional_labels
                else vectors_df
            )
            model = estimator.fit(labelled_df)
        # The classifier's margin is half the log odds.
        forest_weight = 2.0 if self.logistic else 1.0
        return Model(
            0.0,
            training.features,
            (),
            [model],
            forest_weight,
            self.logistic,
            asdict(self),
        )
