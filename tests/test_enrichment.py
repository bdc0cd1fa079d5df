"""Tests for the analytic base table's joins, using synthetic values traceable to their source."""

import shutil

import pytest
from panelspark.errors import SchemaError
from panelspark.operators.joins import Lookup, enrich, skew_aware_join, lagged_lookup
from panelspark.plans.goals import MUNICIPAL_GOALS, STATE_GOALS
from panelspark.plans.panel import load_matrix
from panelspark.session import checkpoint, literal_frame
from tests.deliveries import write_raw_table

KNOWN, ORPHAN = "3100001", "9900009"


def test_lagged_lookup_does_not_forward_fill_missing_years(spark):
    df = literal_frame(
        spark, [(2021, "a", 1), (2023, "a", 3)], "ano int, place string, x int"
    )
    lookup = lagged_lookup(df, "ano", "place", lagged={"before": "x"}, current={})
    assert dict(lookup.rows.dropna().select("ano", "before").collect()) == {
        2022: 1,
        2024: 3,
    }


def test_enrich_raises_on_column_name_collision(spark):
    df = spark.range(1).selectExpr("id", "1 AS x")
    with pytest.raises(SchemaError, match="x"):
        enrich(df, [Lookup(df, ("id",))])


def test_skew_aware_join_distributes_hot_key_above_broadcast_limit(
    spark, many_partitions
):
    facts = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 3) AS place"
    )
    groups = checkpoint(
        facts.groupBy("place").count().selectExpr("*", "2 * place AS doubled")
    )
    joined = skew_aware_join(
        facts, Lookup(groups, ("place",)), size="count", spread_by="id", limit=0
    )
    result = joined.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(result.id) == list(range(30_000))
    assert (result.doubled == 2 * result.place).all()
    assert result[result.place == -1].task.value_counts().max() < 10_000 / 4
