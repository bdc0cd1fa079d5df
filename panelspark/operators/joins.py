"""Many-to-one joins that preserve all fact rows, regardless of table size or key skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr
from pyspark.sql.types import ArrayType, StringType

from panelspark.errors import SchemaError
from panelspark.functions.expressions import to_aliased_columns

BROADCAST_BYTES = 64 << 20
# With N buckets, a key is hot if it has over 1/N of the fact rows, so fewer than N keys are hot.
HOT_KEY_SALT_BUCKETS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, used to enrich a fact table."""

    rows: DataFrame
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The non-key columns that the join adds to the fact table."""
        return [name for name in self.rows.columns if name not in self.key]


def enrich(fact_df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left-join each lookup in order, raising ``SchemaError`` on duplicate column names."""
    columns = fact_df.columns
    for lookup in lookups:
        duplicates = sorted(set(columns) & set(lookup.columns))
        if duplicates:
            raise SchemaError(
                f"joining would repeat the columns {', '.join(duplicates)}"
            )
        columns = [*columns, *lookup.columns]
        fact_df = fact_df.join(lookup.rows, list(lookup.key), "left")
    return fact_df.select(*columns)


def lagged_lookup(
    df: DataFrame,
    period: str,
    entity: str,
    lagged: Mapping[str, str],
    current: Mapping[str, str],
) -> Lookup:
    """Build a lookup of previous-period and current-period values, keyed by period and entity.

    ``lagged`` and ``current`` map output names to columns of ``df``, which must be unique per
    period and entity. Missing periods yield nulls and are never forward-filled.
    """
    exploded_df = df.selectExpr("*", "explode(array(0, 1)) AS _lag")
    agg_exprs = {
        **{
            name: f"max(IF(_lag = 1, {column}, NULL))"
            for name, column in lagged.items()
        },
        **{
            name: f"max(IF(_lag = 0, {column}, NULL))"
            for name, column in current.items()
        },
    }
    aligned_df = exploded_df.groupBy(expr(f"{period} + _lag AS {period}"), entity).agg(
        *to_aliased_columns(**agg_exprs)
    )
    return Lookup(aligned_df, (period, entity))


def _measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory bytes of a DataFrame of numeric, string and numeric array columns."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8 * coalesce(array_size({field.name}), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def is_broadcastable(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether a checkpointed DataFrame's measured size is within the broadcast limit."""
    return _measure_size_bytes(df) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its measured size is within ``limit``."""
    return broadcast(df) if is_broadcastable(df, limit) else df


def skew_aware_join(
    fact_df: DataFrame,
    lookup: Lookup,
    size: str,
    spread_by: str,
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup to a fact table, using a broadcast or key salting to mitigate skew.

    ``lookup`` must be checkpointed, with each key's fact row count in the ``size`` column. It is
    broadcast if its measured size is within ``limit``. Otherwise, hot-key lookup rows are
    replicated in proportion to that count, and fact rows are salted by hashing ``spread_by``.
    """
    join_keys = list(lookup.key)
    if is_broadcastable(lookup.rows, limit):
        return enrich(fact_df, [Lookup(broadcast(lookup.rows.drop(size)), lookup.key)])

    rows_per_bucket = math.ceil(
        lookup.rows.agg(F.sum(size)).first()[0] / HOT_KEY_SALT_BUCKETS
    )
    lookup_df = lookup.rows.withColumn(
        "_copies", ceil(col(size) / rows_per_bucket)
    ).drop(size)
    hot_keys_df = broadcast(
        lookup_df.filter("_copies > 1").select(*join_keys, "_copies")
    )
    salted_df = enrich(fact_df, [Lookup(hot_keys_df, lookup.key)]).selectExpr(
        *fact_df.columns, f"pmod(xxhash64({spread_by}), coalesce(_copies, 1)) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", "explode(sequence(0, _copies - 1)) AS _salt"
    ).drop("_copies")
    return enrich(
        salted_df, [Lookup(replicated_df.hint("merge"), (*join_keys, "_salt"))]
    ).drop("_salt")
