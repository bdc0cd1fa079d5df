"""Deduplication by key and row validation, with tracking of rejected and duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.errors import DataQualityError, SchemaError
from panelspark.functions.expressions import literal, to_aliased_columns
from panelspark.operators.joins import Lookup, skew_aware_join

# Maps each rejection reason to the SQL condition that a valid row must satisfy.
Rules = Mapping[str, str]


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``DataQualityError`` with examples if there are duplicate keys."""
    duplicate_keys = df.groupBy(*key).count().filter("count > 1").select(*key).take(3)
    if duplicate_keys:
        examples = [tuple(row) for row in duplicate_keys]
        raise DataQualityError(
            f"{table} repeats its key ({', '.join(key)}), as in {examples}"
        )


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order.

    Spark also applies the one-row limit on the map side, so each task shuffles at most one row
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _combine_rules(rules: Rules) -> str:
    return " AND ".join(f"({condition})" for condition in rules.values()) or "true"


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule.

    Rules reference parsed columns. Predicate pushdown would repeat the parsing for every column
    reference in a filter; a generator drops the same rows and parses each value only once.
    """
    if not rules:
        return df
    filter_expr = f"explode(IF({_combine_rules(rules)}, array(true), NULL)) AS _fit"
    return df.selectExpr("*", filter_expr).drop("_fit")


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with the first failed rule as ``reason``."""
    branches = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN array({literal(reason)})"
        for reason, condition in rules.items()
    )
    return df.selectExpr("*", f"explode(CASE {branches} END) AS reason")


def summarise_keys(
    df: DataFrame, key: Sequence[str], sequence_col: str, rules: Rules
) -> DataFrame:
    """Return the valid row count (``fit``) and first valid row (``first``) for each key."""
    non_key_cols = ", ".join(name for name in df.columns if name not in key)
    first_valid = f"min_by(struct({non_key_cols}), IF({_combine_rules(rules)}, {sequence_col}, NULL))"
    return df.groupBy(*key).agg(
        *to_aliased_columns(fit=f"count_if({_combine_rules(rules)})", first=first_valid)
    )


def find_duplicates(df: DataFrame, summary: Lookup, sequence_col: str) -> DataFrame:
    """Return the valid rows dropped by deduplication, with the number dropped as ``copies``.

    ``summary`` is the checkpointed output of ``summarise_keys``; only its duplicate keys are
    joined. Rows with the same ``sequence_col`` value must be identical.
    """
    first_sequence = f"first.{sequence_col} AS _won"
    duplicate_keys_df = summary.rows.filter("fit > 1").selectExpr(
        *summary.key, "fit", first_sequence
    )
    return (
        skew_aware_join(
            df,
            Lookup(duplicate_keys_df, summary.key),
            size="fit",
            spread_by=sequence_col,
        )
        .filter("_won IS NOT NULL")
        .groupBy(*df.columns)
        .agg(*to_aliased_columns(copies=f"count(*) - int({sequence_col} = max(_won))"))
        .filter("copies > 0")
    )
