"""Test that tree training parallelism depends on row count rather than input partitioning."""

import pytest
from pyspark.ml.classification import GBTClassifier

from panelspark.ml.learners import GradientBoostingLearner
from panelspark.ml.preparation import Feature
from panelspark.ml.training import TrainingSet


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def scattered(spark, cores):
    df = spark.range(100 * cores, numPartitions=4 * cores)
    labelled_df = df.selectExpr("id", "1D AS label", "1D AS weight")
    return TrainingSet(labelled_df, [Feature("id", 0.0)], 100.0 * cores, 1.0, 0.0)


def test_coalesces_small_partitions_without_losing_rows(scattered, cores):
    with scattered.cached_vectors() as vectors_df:
        assert vectors_df.rdd.getNumPartitions() <= cores
        assert vectors_df.count() == 100 * cores


def test_partition_count_scales_with_row_count(scattered, cores, monkeypatch):
    monkeypatch.setattr("panelspark.ml.training.ROWS_PER_TREE_TASK", 50)
    with scattered.cached_vectors() as vectors_df:
        assert vectors_df.rdd.getNumPartitions() == 2 * cores


@pytest.mark.parametrize(("label", "copies"), [("id % 2", 1), ("id % 3 / 2", 2)])
def test_boosting_duplicates_rows_only_for_fractional_labels(
    spark, monkeypatch, label, copies
):
    train_df = spark.range(60).selectExpr(
        "id", f"double({label}) AS label", "1D AS weight"
    )
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: (df.count(), self.getMinInstancesPerNode()),
    )
    model = GradientBoostingLearner(0.1, logistic=True)(
        TrainingSet(train_df, [Feature("id", 0.0)], 60.0, 0.5, 0.5)
    )
    assert model.forests == [(60 * copies, 20 * copies)]
