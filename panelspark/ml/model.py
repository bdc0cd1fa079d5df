"""A fitted model bundled with its preprocessing, so it can score raw predictor columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, get_args

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.expressions import literal, sigmoid
from panelspark.ml.boosting import Booster
from panelspark.ml.preparation import Feature, feature_vector
from panelspark.operators.keys import require_columns
from panelspark.session import map_concurrently
from panelspark.sources.files import VersionLog

TreeEnsemble = (
    RandomForestRegressionModel | GBTRegressionModel | GBTClassificationModel | Booster
)
_TREE_CLASSES = {model_cls.__name__: model_cls for model_cls in get_args(TreeEnsemble)}


def _with_raw_prediction(
    trees: TreeEnsemble, df: DataFrame, output_col: str
) -> DataFrame:
    """Add a column with a regressor's prediction or a classifier's margin."""
    if isinstance(trees, Booster):
        return df.withColumn(output_col, trees.output(vector_to_array("features")))
    if isinstance(trees, GBTClassificationModel):
        scored_df = trees.transform(df).withColumn(
            output_col, vector_to_array("rawPrediction")[1]
        )
        return scored_df.drop("rawPrediction", "probability", "prediction")
    return trees.transform(df).withColumnRenamed(trees.getPredictionCol(), output_col)


@dataclass(frozen=True)
class Model:
    """The sum of an intercept, a linear term and ``forest_weight`` times each ensemble's output.

    For a ``logistic`` model the sum is the log odds of the prediction. A ``scale`` of 100 converts
    a probability to a percentage. ``settings`` holds training and scoring metadata.
    """

    intercept: float
    features: Sequence[Feature] = ()
    coefficients: Sequence[float] = ()
    forests: Sequence[TreeEnsemble] = ()
    forest_weight: float = 1.0
    logistic: bool = False
    settings: Mapping[str, Any] = field(default_factory=dict)
    scale: float = 1.0

    @property
    def predictors(self) -> list[str]:
        """The input columns required for scoring."""
        return list(dict.fromkeys(feature.predictor for feature in self.features))

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a non-null prediction column. Raises if a predictor column is missing."""
        require_columns(df, self.predictors, "the scoring input")
        scored_df, terms = df, [literal(self.intercept)]
        if self.coefficients:
            feature_coefs = zip(self.features, self.coefficients, strict=True)
            terms += [
                f"{literal(coef)} * {feature.standardised}"
                for feature, coef in feature_coefs
                if coef
            ]
        if self.forests:
            scored_df = df.select("*", feature_vector(self.features))
        for i, forest in enumerate(self.forests):
            scored_df = _with_raw_prediction(forest, scored_df, f"_trees_{i}")
            terms.append(f"{literal(self.forest_weight)} * _trees_{i}")
        sum_expr = " + ".join(terms)
        prediction_expr = f"{literal(self.scale)} * ({sigmoid(sum_expr) if self.logistic else sum_expr})"
        return scored_df.selectExpr(
            *(f"`{c}`" for c in df.columns), f"{prediction_expr} AS {output_col}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version to ``path``. It becomes current only once fully written."""
        version = f"forests-{uuid.uuid4().hex}"
        forests_by_dir = {
            f"{version}/{i}": forest for i, forest in enumerate(self.forests)
        }
        map_concurrently(
            lambda subdir: forests_by_dir[subdir].save(f"{path}/{subdir}"),
            forests_by_dir,
        )
        features = [asdict(feature) for feature in self.features]
        class_names = {
            subdir: type(forest).__name__ for subdir, forest in forests_by_dir.items()
        }
        VersionLog(spark, path).add(
            {**vars(self), "features": features, "forests": class_names}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load the latest model version from ``path``."""
        saved = VersionLog(spark, path).latest()
        if saved is None:
            raise FileNotFoundError(f"no model is saved at {path}")
        features = [Feature(**feature) for feature in saved["features"]]
        classes = {
            subdir: _TREE_CLASSES[name] for subdir, name in saved["forests"].items()
        }
        forests = map_concurrently(
            lambda subdir: classes[subdir].load(f"{path}/{subdir}"), classes
        )
        return cls(**{**saved, "features": features, "forests": forests})
