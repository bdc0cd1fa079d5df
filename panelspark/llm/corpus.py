"""Shared helpers for corpus operators: word splitting, scratch tables and skew-aware joins."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from panelspark.operators.joins import Lookup, broadcast_if_small, skew_aware_join
from panelspark.sources.files import scratch_folder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tables up to this measured size are broadcast rather than shuffled.
BROADCAST_BYTES = 16 << 20
# Each Python worker retains several times its largest text batch in memory, even when idle.
BATCH_BYTES = 8 << 20
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

Materializer = Callable[[DataFrame], DataFrame]


def split_words(text: str) -> str:
    """Return SQL that splits text into words on ASCII whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nest_row(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    extra_cols = (
        (expr(c) if isinstance(c, str) else c).alias(name)
        for name, c in columns.items()
    )
    return rows.select(
        struct(*map(_quote_identifier, rows.columns)).alias("row"), *extra_cols
    )


def unnest_row(rows: DataFrame, **results: str) -> DataFrame:
    """Flatten the ``nest_row`` struct and add ``results``, replacing columns of the same name."""
    columns = {
        name: f"row.{_quote_identifier(name)}"
        for name in rows.schema["row"].dataType.names
    }
    columns = {
        n.lower() if n.lower() in results else n: sql for n, sql in columns.items()
    }
    return rows.selectExpr(
        *(f"{sql} AS {_quote_identifier(n)}" for n, sql in (columns | results).items())
    )


def with_struct_fields(rows: DataFrame, struct_col: str | Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns of the same name."""
    rows = nest_row(rows, result=struct_col)
    return unnest_row(
        rows, **{n: f"result.{n}" for n in rows.schema["result"].dataType.names}
    )


def lookup(rows: DataFrame) -> DataFrame:
    """Broadcast a materialised DataFrame if its measured size is within ``BROADCAST_BYTES``."""
    return broadcast_if_small(rows, BROADCAST_BYTES)


def salted_left_join(
    rows: DataFrame, groups: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join materialised ``groups``, salting hot keys based on their ``members`` row count."""
    return skew_aware_join(
        rows, Lookup(groups, tuple(join_keys)), "members", spread_by, BROADCAST_BYTES
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materialises a DataFrame as Parquet in the shared scratch folder.

    Materialised tables survive executor loss, so their shuffle files are cleaned up immediately.
    The tables are deleted on exit, so anything needed afterwards must be checkpointed.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    table_ids = itertools.count()
    with scratch_folder(spark) as folder, session_settings(
        spark, shuffle_cleanup_conf | ARROW_BATCH_CONF
    ):

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize
