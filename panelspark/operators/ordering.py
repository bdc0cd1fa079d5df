"""Running totals and row numbers over groups of any size.

Spark processes each window partition in a single task. To avoid that bottleneck, rows are
range-partitioned by sort order, windows run within each partition, and the results are offset by
the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, spark_partition_id

from panelspark.functions.expressions import array_of
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.session import checkpoint

PARTITION_ID = "_slice"


def range_partition(
    df: DataFrame, *order_by: Column | str, slices: int | None = None
) -> DataFrame:
    """Range-partition the rows, into ``slices`` partitions if given, and add a partition ID.

    Spark picks range boundaries by sampling, so a checkpoint keeps them stable for all consumers.
    """
    partition_args = () if slices is None else (slices,)
    partitioned_df = df.repartitionByRange(*partition_args, *order_by)
    return checkpoint(partitioned_df.withColumn(PARTITION_ID, spark_partition_id()))


def range_partition_sorted(df: DataFrame, *order_by: str, size: int) -> DataFrame:
    """Like ``range_partition``, but sorted within partitions, with at most ``size`` rows per ID."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*", f"monotonically_increasing_id() DIV {size} {PARTITION_ID}"
        )
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before`` (sum of preceding rows) and ``<col>_total`` within each group.

    Rows are summed in ascending order of ``order_col``, which must be unique within a group.
    ``group_cols`` and ``sum_cols`` must not contain nulls.
    """
    df = range_partition(df, *group_cols, order_col)
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        df.groupBy(*group_cols, PARTITION_ID)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .selectExpr(
            *group_cols,
            PARTITION_ID,
            *(
                f"sum({c}) OVER ({partition_by} ORDER BY {PARTITION_ID} {preceding_frame}) AS {c}_before"
                for c in sum_cols
            ),
            *(f"sum({c}) OVER ({partition_by}) AS {c}_total" for c in sum_cols),
        )
    )
    local_window = (
        f"OVER ({partition_by}, {PARTITION_ID} ORDER BY {order_col} {preceding_frame})"
    )
    prefix_sums = {
        f"{c}_before": expr(
            f"coalesce({c}_before, 0) + coalesce(sum({c}) {local_window}, 0)"
        )
        for c in sum_cols
    }
    return (
        df.join(offsets_df, [*group_cols, PARTITION_ID])
        .withColumns(prefix_sums)
        .drop(PARTITION_ID)
    )


def with_row_number(
    df: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. The ordering must have no ties."""
    df = range_partition(df, *order_by)
    partition_sizes = dict(df.groupBy(PARTITION_ID).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"bigint({array_of(offsets)}[{PARTITION_ID}])")
    local_row_number = row_number().over(
        Window.partitionBy(PARTITION_ID).orderBy(*order_by)
    )
    return df.withColumn(name, offset + local_row_number).drop(PARTITION_ID)


def centred_rank(count_col: str) -> str:
    """Build a SQL expression for a value's mean rank minus the mean rank of its group.

    Requires the ``running_totals`` of ``count_col``, the number of rows tied at each value.
    """
    return f"({count_col}_before + ({count_col} - {count_col}_total) / 2)"


def with_mean_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the 1-based ascending rank of ``value_col`` and the ranked row count, ``<name>_of``.

    Ties share their mean rank. Both columns are null for null values. Skewed values are spread
    across tasks using the other columns, so those columns should distinguish the rows.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    value_counts_df = (
        non_null_df.groupBy(*group_cols, value_col).count().withColumn("_all", lit(0))
    )
    ranks_df = running_totals(
        value_counts_df, [*group_cols, "_all"], value_col, ["count"]
    ).selectExpr(
        *group_cols,
        value_col,
        "count AS _tied",
        f"count_before + (count + 1) / 2 AS {name}",
        f"count_total AS {name}_of",
    )
    rank_lookup = Lookup(checkpoint(ranks_df), (*group_cols, value_col))
    ranked_df = skew_aware_join(
        non_null_df, rank_lookup, size="_tied", spread_by=", ".join(df.columns)
    )
    return ranked_df.unionByName(
        df.filter(col(value_col).isNull()), allowMissingColumns=True
    )
