"""Exact quantiles and moments of weighted values, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelspark.functions.expressions import any_of, literal, to_aliased_columns, ratio
from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.ordering import running_totals
from panelspark.session import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, **MEDIAN, "p75": 0.75}
# Prevents floating-point error from moving a value exactly on a bin edge into the bin below.
EDGE_TOLERANCE = 1e-11
BUCKETS_PER_LOG = 1_000
SAMPLE_STD = f"sqrt({ratio('m2', 'n - 1')})"
SAMPLE_SKEWNESS = (
    "CASE WHEN n > 2 AND m2 > 0"
    " THEN (m3 / n) / pow(m2 / n, 1.5) * sqrt(double(n) * (n - 1)) / (n - 2) END"
)


def _quantile(probability: float) -> str:
    """Build a SQL aggregate that linearly interpolates the value at 0-based rank p * (n - 1)."""
    rank = f"({literal(probability)} * (weight_total - 1))"
    lower = f"max(IF(weight_before <= floor({rank}), value, NULL))"
    upper = f"max(IF(weight_before <= ceil({rank}), value, NULL))"
    return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str = "1",
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute n, missing, mean, minimum, maximum, the named quantiles, m2 and m3 per group.

    m2 and m3 are the sums of squared and cubed deviations from the mean. ``weight`` is a frequency
    weight. Unlike Spark's ``percentile``, this doesn't hold a group's values in one task's memory.
    """
    value_counts_df = (
        df.groupBy(*group_cols, expr(f"double({value}) AS value"))
        .agg(expr(f"sum(bigint({weight})) AS tied"))
        .selectExpr(
            "*",
            "IF(value IS NULL, 0, tied) AS weight",
            "coalesce(value * tied, 0) AS mass",
        )
    )
    deviation = f"(value - {ratio('mass_total', 'weight_total')})"
    has_variance = "min(value) < max(value)"
    return (
        running_totals(value_counts_df, group_cols, "value", ["weight", "mass"])
        .groupBy(*group_cols)
        .agg(
            *to_aliased_columns(
                n="sum(weight)",
                missing="sum(tied - weight)",
                mean=f"IF({has_variance}, sum(mass) / sum(weight), min(value))",
                m2=f"IF({has_variance}, sum(weight * pow({deviation}, 2)), 0D)",
                m3=f"IF({has_variance}, sum(weight * pow({deviation}, 3)), 0D)",
                minimum="min(value)",
                maximum="max(value)",
                **{
                    name: _quantile(probability)
                    for name, probability in quantiles.items()
                },
            )
        )
    )


def _contains_quantile(probabilities: Iterable[float]) -> str:
    """Build a SQL predicate for buckets that contain a value needed to interpolate a quantile.

    A bucket covers the 0-based ranks in ``[before, before + size)``.
    """
    ranks = (f"{literal(probability)} * (total - 1)" for probability in probabilities)
    return any_of(
        f"before <= ceil({rank}) AND floor({rank}) < before + size" for rank in ranks
    )


def describe_continuous(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Like ``describe`` without m3 or missing; much cheaper for a few high-cardinality groups.

    ``df`` is read twice and must have no nulls. The first pass counts values in narrow buckets. The
    second sorts only values in buckets containing a quantile; other buckets become one row each.
    """
    # Buckets have equal width on a log scale, so every double is within a million buckets of 0.
    bucket_cols = to_aliased_columns(
        bucket=f"floor(sign({value}) * log1p(abs({value})) * {BUCKETS_PER_LOG})"
    )
    bucket_key = [*group_cols, "bucket"]
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    values_df = df.select(*group_cols, *bucket_cols, col(value).alias("value"))
    moments = to_aliased_columns(
        size="count(*)", mean="avg(value)", squares="var_pop(value) * count(*)"
    )
    buckets_df = checkpoint(
        values_df.groupBy(*bucket_key)
        .agg(*moments, *to_aliased_columns(low="min(value)", high="max(value)"))
        .select(
            "*",
            *to_aliased_columns(
                before=f"sum(size) OVER ({partition_by} ORDER BY bucket) - size",
                total=f"sum(size) OVER ({partition_by})",
                group_mean=f"sum(size * mean) OVER ({partition_by}) / sum(size) OVER ({partition_by})",
            ),
        )
        .selectExpr(
            "*", f"low < high AND {_contains_quantile(quantiles.values())} AS unsettled"
        )
    )
    quantile_buckets_df = broadcast_if_small(
        buckets_df.filter("unsettled").select(*bucket_key)
    )
    candidates_df = values_df.join(quantile_buckets_df, bucket_key, "left_semi")
    collapsed_buckets_df = buckets_df.filter("NOT unsettled").select(
        *group_cols, "low", "size"
    )
    weighted_df = candidates_df.selectExpr(*group_cols, "value", "1L AS size").union(
        collapsed_buckets_df
    )
    summary_df = buckets_df.groupBy(*group_cols).agg(
        *to_aliased_columns(
            n="sum(size)",
            mean="max(group_mean)",
            m2="IF(min(low) < max(high), sum(squares + size * pow(mean - group_mean, 2)), 0D)",
            minimum="min(low)",
            maximum="max(high)",
        )
    )
    quantiles_df = describe(weighted_df, group_cols, "value", "size", quantiles).select(
        *group_cols, *quantiles
    )
    return summary_df.join(quantiles_df, list(group_cols))


def with_median(
    summary_df: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Join the exact per-group median of ``value`` in ``df`` to ``summary_df`` as ``name``."""
    medians_df = describe(df, group_cols, value, quantiles={name: 0.5}).select(
        *group_cols, name
    )
    return summary_df.join(medians_df, list(group_cols))


def histogram(
    df: DataFrame, group_col: str, value: str, bins: int, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``count_exprs`` over equal-width bins of each group's range, including empty bins.

    Bins include their lower edge. The last bin also includes the maximum, and holds every value
    if the group is constant.
    """
    df = checkpoint(df)
    ranges_df = checkpoint(
        df.groupBy(group_col).agg(
            *to_aliased_columns(low=f"min({value})", high=f"max({value})")
        )
    )
    bin_position = ratio(f"{bins} * ({value} - low)", "high - low")
    bin_counts_df = (
        df.join(broadcast_if_small(ranges_df), group_col)
        .groupBy(
            group_col,
            *to_aliased_columns(
                bin=f"int(least(floor({bin_position} + {EDGE_TOLERANCE}) + 1, {bins}))"
            ),
        )
        .agg(*to_aliased_columns(**count_exprs))
    )
    edges_df = ranges_df.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin"
    ).selectExpr(
        group_col,
        "bin",
        f"low + (high - low) * (bin - 1) / {bins} AS lower_edge",
        f"IF(bin = {bins}, high, low + (high - low) * bin / {bins}) AS upper_edge",
    )
    return edges_df.join(bin_counts_df, [group_col, "bin"], "left").fillna(
        0, list(count_exprs)
    )
