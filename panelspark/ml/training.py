"""Training sets and cross-validation, with features and models fitted on training folds only."""

from __future__ import annotations

import math
import statistics
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, when

from panelspark.errors import DataQualityError
from panelspark.functions.expressions import array_of, literal, to_aliased_columns
from panelspark.ml.block_scoring import predict_in_blocks
from panelspark.ml.folds import FOLDS
from panelspark.ml.model import Model
from panelspark.ml.preparation import Feature, feature_vector, fit_features_per_fit
from panelspark.operators.reshape import union_all
from panelspark.session import checkpoint, run_concurrently, map_concurrently

# Below this size, a task spends more time shuffling tree node histograms than processing rows.
ROWS_PER_TREE_TASK = 80_000
# Folds and sub-forests are fitted concurrently, so each needs only a fraction of the cores.
MAX_CONCURRENT_FITS = 4
ROWS_WORTH_BLOCKS = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Rows with ``label`` and ``weight`` columns, and the features fitted on those rows only.

    ``weight`` is the total row weight, ``mean`` the weighted label mean and ``deviation`` the
    label's population standard deviation. For binary classification, the label is the fraction
    of the row's weight in class 1.
    """

    rows: DataFrame
    features: Sequence[Feature]
    weight: float
    mean: float
    deviation: float

    def vectors(self) -> DataFrame:
        """Return the feature vector, label and weight columns that MLlib expects."""
        return self.rows.select(feature_vector(self.features), "label", "weight")

    @contextmanager
    def cached_vectors(self) -> Iterator[DataFrame]:
        """Cache ``vectors`` for reuse by all passes and tree fits inside the ``with`` block.

        MLlib shuffles one histogram per tree node and partition regardless of partition size, so
        small partitions are coalesced to reduce that overhead.
        """
        cores_per_fit = (
            self.rows.sparkSession.sparkContext.defaultParallelism / MAX_CONCURRENT_FITS
        )
        num_partitions = math.ceil(
            max(self.rows.count() / ROWS_PER_TREE_TASK, cores_per_fit)
        )
        # Identical plans share a cache entry; a unique tag stops other fits from unpersisting it.
        tagged_df = self.vectors().withColumn("mark", lit(uuid.uuid4().hex))
        vectors_df = tagged_df.coalesce(num_partitions).persist()
        try:
            yield vectors_df
        finally:
            vectors_df.unpersist()

    def using(self, predictors: Collection[str], flags: bool = True) -> TrainingSet:
        """Return a copy restricted to the features derived from ``predictors``."""
        selected = (
            f
            for f in self.features
            if f.predictor in predictors and (flags or not f.is_flag)
        )
        return replace(self, features=list(selected))


# A learner may also expose ``fit_together``, which fits several training sets in shared passes.
Learner = Callable[[TrainingSet], Model]


def _balance_classes(training: TrainingSet) -> TrainingSet:
    if training.mean in (0, 1):
        return training
    class_fraction = when(col("label") == 1, training.mean).otherwise(1 - training.mean)
    reweighted_df = training.rows.withColumn(
        "weight", col("weight") / (2 * class_fraction)
    )
    return replace(training, rows=reweighted_df, mean=0.5)


def balanced(learner: Learner) -> Learner:
    """Wrap a learner to reweight rows labelled 0 or 1 so both classes have equal total weight."""

    def fit(training: TrainingSet) -> Model:
        return learner(_balance_classes(training))

    if hasattr(learner, "fit_together"):
        fit.fit_together = lambda sets: learner.fit_together(
            list(map(_balance_classes, sets))
        )
    return fit


@dataclass(frozen=True)
class Problem:
    """A supervised learning problem; ``label`` and ``weight`` are SQL expressions.

    Imputation medians and scaling statistics are unweighted unless ``weighted_statistics`` is
    set, in which case ``weight`` is used as a frequency weight.
    """

    label: str
    predictors: Sequence[str]
    flags: bool = True
    weight: str = "1"
    weighted_statistics: bool = False

    def training_set(self, rows: DataFrame) -> TrainingSet:
        """Build a training set from all rows of a checkpointed DataFrame."""
        return self._training_sets(rows, {0: "true"}, rows.selectExpr("*", "0 AS fit"))[
            0
        ]

    def fold_training_sets(self, rows: DataFrame) -> dict[int, TrainingSet]:
        """Build one training set per ``fold`` of checkpointed ``rows``, holding out that fold."""
        exploded_df = rows.selectExpr("*", f"explode({array_of(range(FOLDS))}) AS fit")
        train_filters = {fold: f"fold <> {fold}" for fold in range(FOLDS)}
        return self._training_sets(
            rows, train_filters, exploded_df.filter("fold <> fit")
        )

    def _training_sets(
        self, rows: DataFrame, filters: Mapping[int, str], rows_by_fit: DataFrame
    ) -> dict[int, TrainingSet]:
        label = f"double({self.label})"
        weight = f"double({self.weight})"
        label_aggs = to_aliased_columns(
            weight=f"sum({weight})",
            mean=f"sum({weight} * {label}) / sum({weight})",
            deviation=f"stddev_pop({label})",
        )
        stats_weight = self.weight if self.weighted_statistics else "1"
        features, label_stats = run_concurrently(
            lambda: fit_features_per_fit(
                rows_by_fit, self.predictors, self.flags, stats_weight
            ),
            rows_by_fit.groupBy("fit").agg(*label_aggs).collect,
        )
        if len(label_stats) < len(filters):
            raise DataQualityError(f"there are no rows to learn {self.label} from")
        columns = (*self.predictors, *to_aliased_columns(label=label, weight=weight))
        return {
            fit: TrainingSet(
                rows.filter(filters[fit]).select(*columns), features[fit], *stats
            )
            for fit, *stats in sorted(label_stats)
        }


def forecast(model: Model, rows: DataFrame) -> DataFrame:
    """Score checkpointed ``rows``, using block scoring for forests if the input is large enough."""
    use_blocks = model.forests and rows.count() >= ROWS_WORTH_BLOCKS
    return predict_in_blocks(model, rows) if use_blocks else model.predict(rows)


def _fit_and_score(
    problem: Problem,
    rows: DataFrame,
    folds: Mapping[int, TrainingSet],
    learners: Mapping[str, Learner],
    keep: Sequence[str],
    score_training_rows: bool = False,
    whole: TrainingSet | None = None,
) -> tuple[DataFrame, dict[str, Model]]:
    """Return per-fold predictions, plus models fitted on ``whole`` by ``fit_together`` learners."""
    num_scored_rows = rows.count() / (1 if score_training_rows else FOLDS)
    predictions, refitted = {}, {}

    def score_fold(name: str, fold: int, model: Model) -> None:
        holdout_filter = f"fold = {fold}"
        use_blocks = model.forests and num_scored_rows >= ROWS_WORTH_BLOCKS
        predict = predict_in_blocks if use_blocks else Model.predict
        scored_df = predict(
            model, rows if score_training_rows else rows.filter(holdout_filter)
        )
        metadata_columns = to_aliased_columns(
            model=literal(name),
            fit=literal(fold),
            held_out=holdout_filter,
            truth=problem.label,
        )
        predictions[name, fold] = checkpoint(
            scored_df.select(*keep, *metadata_columns, "predicted")
        )

    def fit_fold(name: str, fold: int) -> None:
        score_fold(name, fold, learners[name](folds[fold]))

    def fit_all_folds(name: str) -> None:
        models = learners[name].fit_together(
            [*folds.values(), *([whole] if whole else [])]
        )
        if whole:
            refitted[name] = models.pop()
        map_concurrently(
            lambda fit: score_fold(name, *fit), zip(folds, models, strict=True)
        )

    jobs = []
    for name, learner in learners.items():
        if hasattr(learner, "fit_together"):
            jobs.append(partial(fit_all_folds, name))
        else:
            jobs.extend(partial(fit_fold, name, fold) for fold in folds)
    run_concurrently(*jobs)
    return union_all([predictions[key] for key in product(learners, folds)]), refitted


def cross_validate(
    problem: Problem,
    rows: DataFrame,
    learners: Mapping[str, Learner],
    keep: Sequence[str] = (),
    score_training_rows: bool = False,
) -> DataFrame:
    """Fit each learner once per ``fold``, concurrently, and score the held-out fold.

    Returns the ``keep`` columns plus ``model``, ``fit`` (the held-out fold), ``held_out``,
    ``truth`` and ``predicted``. List slow learners first so faster ones can use idle capacity.
    """
    rows = checkpoint(rows)
    folds = problem.fold_training_sets(rows)
    return _fit_and_score(problem, rows, folds, learners, keep, score_training_rows)[0]


def mean_fold_errors(predictions: DataFrame) -> dict[str, float]:
    """Return each model's MAE averaged across folds, given the output of ``cross_validate``."""
    fold_mae_df = predictions.groupBy("model", "fit").agg(
        *to_aliased_columns(error="avg(abs(predicted - truth))")
    )
    errors = fold_mae_df.groupBy("model").agg(collect_list("error")).collect()
    # Exact summation is order-independent, so models with identical predictions tie.
    return {model: statistics.fmean(fold_errors) for model, fold_errors in errors}


class ModelSelection(NamedTuple):
    """The best learner's name, its model refitted on all rows, and the validation results."""

    winner: str
    model: Model
    errors: Mapping[str, float]
    predictions: DataFrame


def select_best_model(
    problem: Problem,
    rows: DataFrame,
    learners: Mapping[str, Learner],
    candidates: Sequence[str],
    keep: Sequence[str] = (),
    validate: Callable[..., DataFrame] | None = None,
) -> ModelSelection:
    """Select and refit the candidate with the lowest mean fold MAE; ties go to the first listed.

    Learners that are not in ``candidates`` are also validated, for comparison. If given,
    ``validate`` replaces ``cross_validate``.
    """
    if validate:
        predictions, full_set = run_concurrently(
            lambda: validate(problem, rows, learners, keep),
            lambda: problem.training_set(rows),
        )
        refitted = {}
    else:
        rows = checkpoint(rows)
        folds, full_set = run_concurrently(
            lambda: problem.fold_training_sets(rows), lambda: problem.training_set(rows)
        )
        predictions, refitted = _fit_and_score(
            problem, rows, folds, learners, keep, whole=full_set
        )
    errors = mean_fold_errors(predictions)
    best = min(candidates, key=errors.get)
    return ModelSelection(
        best, refitted.get(best) or learners[best](full_set), errors, predictions
    )
