"""Imputation and standardisation of predictors, using statistics from the training rows only.

MLlib's ``Imputer`` uses an approximate median and ``StandardScaler`` the sample standard deviation,
and each needs its own pass per fold. Here a single job computes exact statistics for all folds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from panelspark.errors import DataQualityError
from panelspark.functions.expressions import literal
from panelspark.operators.reshape import melt
from panelspark.operators.summaries import describe

MAX_CATEGORIES = 1_000


@dataclass(frozen=True)
class Feature:
    """A predictor imputed with ``fill``, or its missing-value indicator if ``fill`` is None."""

    predictor: str
    fill: float | None
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def is_flag(self) -> bool:
        """Whether this feature is a missing-value indicator."""
        return self.fill is None

    @property
    def name(self) -> str:
        """The predictor name, suffixed with '_missing' for a missing-value indicator."""
        return f"{self.predictor}_missing" if self.is_flag else self.predictor

    @property
    def filled(self) -> str:
        """SQL expression for the imputed value or indicator, which is never null."""
        if self.is_flag:
            return f"double({self.predictor} IS NULL)"
        return f"coalesce(double({self.predictor}), {literal(self.fill)})"

    @property
    def standardised(self) -> str:
        """SQL expression for the z-score, using the training mean and standard deviation."""
        return f"(({self.filled} - {literal(self.mean)}) / {literal(self.deviation or 1.0)})"


@dataclass(frozen=True)
class Categories:
    """The categories of a predictor seen in training, and the mode used to impute nulls."""

    predictor: str
    fill: int | str | None
    values: Sequence[int | str]

    @property
    def indicators(self) -> dict[str, str]:
        """SQL expressions that one-hot encode the predictor; unseen values encode as all zeros."""
        return {
            f"{self.predictor}={value}": (
                f"double(coalesce({self.predictor}, {literal(self.fill)}) = {literal(value)})"
            )
            for value in self.values
        }


def standardised_array(features: Sequence[Feature]) -> str:
    """Return a SQL expression for the array of standardised features."""
    return f"array({', '.join(feature.standardised for feature in features)})"


def feature_vector(features: Sequence[Feature]) -> Column:
    """Build the ``features`` vector column that MLlib expects."""
    return array_to_vector(expr(standardised_array(features))).alias("features")


def _build_features(predictor: str, stats: Row, flags: bool) -> Iterator[Feature]:
    """Yield features, deriving post-imputation moments from non-null stats without a second pass."""
    total = stats.n + stats.missing
    null_rate = stats.missing / total
    fill = stats.median or 0.0
    mean = stats.mean or 0.0
    variance = stats.m2 / total + (fill - mean) ** 2 * null_rate * (1 - null_rate)
    yield Feature(
        predictor, fill, mean + (fill - mean) * null_rate, math.sqrt(variance)
    )
    if flags and null_rate:
        yield Feature(
            predictor, None, null_rate, math.sqrt(null_rate * (1 - null_rate))
        )


def fit_features_per_fit(
    df: DataFrame, predictors: Sequence[str], flags: bool, weight: str = "1"
) -> dict[int, list[Feature]]:
    """Fit imputation and scaling parameters separately for each value of the ``fit`` column."""
    long_df = melt(df, predictors, keep=["fit", f"{weight} AS copies"])
    stats_rows = describe(long_df, ["fit", "feature"], "value", "copies").collect()
    features_by_fit: dict[int, list[Feature]] = {}
    for stats in sorted(stats_rows, key=lambda row: row.feature):
        features = _build_features(predictors[stats.feature], stats, flags)
        features_by_fit.setdefault(stats.fit, []).extend(features)
    return features_by_fit


def fit_features(
    df: DataFrame, predictors: Sequence[str], flags: bool, weight: str = "1"
) -> list[Feature]:
    """Compute each predictor's median, and its post-imputation mean and population stddev.

    If ``flags`` is set, predictors that contain nulls also get a missing-value indicator.
    """
    features_by_fit = fit_features_per_fit(
        df.withColumn("fit", lit(0)), predictors, flags, weight
    )
    if not features_by_fit:
        raise DataQualityError("there are no rows to learn from")
    return features_by_fit[0]


def fit_categories(
    df: DataFrame,
    predictor: str,
    weight: str = "1",
    max_categories: int = MAX_CATEGORIES,
) -> Categories:
    """Collect a predictor's sorted categories and the mode (smallest on ties) that imputes nulls.

    Each category becomes a feature, so this raises if there are more than ``max_categories``.
    """
    counts_df = (
        df.dropna(subset=predictor).groupBy(predictor).agg(expr(f"sum({weight})"))
    )
    counts = dict(counts_df.orderBy(predictor).take(max_categories + 1))
    if len(counts) > max_categories:
        raise DataQualityError(f"{predictor} has too many values to be a category")
    return Categories(
        predictor, max(counts, key=counts.get, default=None), list(counts)
    )
