"""Deterministic cross-validation folds based on the seed and row keys, independent of row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from panelspark.functions.expressions import seeded_hash
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.operators.ordering import with_row_number
from panelspark.session import checkpoint

FOLDS = 5


def with_random_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    strata: Sequence[str] = (),
    name: str = "fold",
) -> DataFrame:
    """Assign folds round-robin in seeded hash order, so sizes differ by at most 1 per stratum."""
    numbered_df = with_row_number(
        df, *strata, expr(seeded_hash(seed, *key_cols)), *key_cols, name=name
    )
    return numbered_df.withColumn(name, expr(f"int(({name} - 1) % {FOLDS})"))


def with_grouped_folds(
    df: DataFrame, group_col: str, member_col: str, name: str = "fold"
) -> DataFrame:
    """Assign all rows of a group to the same fold.

    Groups are assigned largest first, in snake order across the folds. Fold sizes differ by at most
    the size of the largest group.
    """
    group_sizes_df = df.groupBy(group_col).agg(count("*").alias("_size"))
    cycle_position = f"(position - 1) % {2 * FOLDS}"
    group_folds_df = with_row_number(
        group_sizes_df, desc("_size"), group_col
    ).selectExpr(
        group_col,
        "_size",
        f"int(least({cycle_position}, {2 * FOLDS - 1} - {cycle_position})) AS {name}",
    )
    return skew_aware_join(
        df,
        Lookup(checkpoint(group_folds_df), (group_col,)),
        size="_size",
        spread_by=member_col,
    )
