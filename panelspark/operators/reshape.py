"""Wide-to-long reshaping, so that one aggregation can cover many columns or groupings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.functions.expressions import array_of, literal


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value``, preserving nulls.

    ``feature`` is the column's index in ``columns``, which shuffles and sorts far faster than its
    name. Use ``name_features`` to restore the names once the data is small.
    """
    values = ", ".join(f"double({column})" for column in columns)
    return df.selectExpr(*keep, f"posexplode(array({values})) AS (feature, value)")


def name_features(df: DataFrame, names: Sequence[str], *columns: str) -> DataFrame:
    """Replace feature indices with names in the given columns (``feature`` by default)."""
    lookup = array_of(names)
    return df.withColumns({c: expr(f"{lookup}[{c}]") for c in columns or ("feature",)})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_dimensions(df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per ``dimension``, with its value as ``group_name``.

    Pre-aggregate to the finest grain wherever the measures allow it.
    """
    structs = ", ".join(
        f"named_struct('dimension', {literal(name)}, 'group_name', string({group_expr}))"
        for name, group_expr in dimensions.items()
    )
    return df.selectExpr("*", f"inline(array({structs}))")
