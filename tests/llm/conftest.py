"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that small tables are joined like large ones."""
    monkeypatch.setattr("panelspark.llm.corpus.BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
