"""Upserts that keep the row with the lowest sequence number per key, regardless of arrival order.

Seen keys are tracked only in the target table: each micro-batch is joined to it, so executors hold
no state between batches. Only files containing a row superseded by late data are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.keys import first_per_key
from panelspark.operators.reshape import union_all
from panelspark.session import checkpoint
from panelspark.sources.raw import SEQUENCE
from panelspark.sources.warehouse import FILE_COLUMN, Table

_INCOMING = "_arriving"


class UpsertChanges(NamedTuple):
    """The rows a micro-batch adds, and the existing rows (with file paths) that they replace."""

    added: DataFrame
    replaced: DataFrame


def compute_upsert_changes(
    table: Table, batch_df: DataFrame, key: Sequence[str]
) -> UpsertChanges:
    """Compute the rows to add and replace. ``key`` must include the year and be non-null.

    Matches are looked up per year partition, within the batch's min/max key range. New years
    therefore skip the join, and a few late rows don't shuffle an entire existing partition.
    """
    deduplicated = checkpoint(first_per_key(batch_df, key, SEQUENCE))
    insert_only = UpsertChanges(
        deduplicated, deduplicated.limit(0).withColumn(FILE_COLUMN, lit(""))
    )
    if not (existing_years := table.years()):
        return insert_only
    range_exprs = (array(F.min(name), F.max(name)) for name in key)
    candidates = deduplicated.filter(col(table.year).isin(existing_years))
    if not (
        ranges_by_year := candidates.groupBy(table.year).agg(*range_exprs).collect()
    ):
        return insert_only

    def find_matches(year: int, *key_ranges: Sequence) -> DataFrame:
        in_year = col(table.year) == year
        existing = table.read(located=True).filter(in_year)
        for name, (lower, upper) in zip(key, key_ranges, strict=True):
            existing = existing.filter(col(name).between(lower, upper))
        incoming = deduplicated.filter(in_year).select(
            *key, col(SEQUENCE).alias(_INCOMING)
        )
        return existing.join(broadcast_if_small(incoming), list(key))

    matches = checkpoint(union_all([find_matches(*row) for row in ranges_by_year]))
    is_superseded = col(_INCOMING) < col(SEQUENCE)
    added = deduplicated.join(
        broadcast_if_small(matches.filter(~is_superseded).select(*key)),
        list(key),
        "anti",
    )
    return UpsertChanges(
        added.select(*deduplicated.columns),
        matches.filter(is_superseded).drop(_INCOMING),
    )


def apply_upsert_changes(
    table: Table, changes: UpsertChanges, key: Sequence[str], batch: int
) -> None:
    """Commit the changes atomically, rewriting only the files that contain replaced rows."""
    rows = changes.added
    stale_files = tuple(
        file for (file,) in changes.replaced.select(FILE_COLUMN).distinct().collect()
    )
    if stale_files:
        existing = table.read(replace(table.snapshot(), folders=stale_files))
        replaced_keys = broadcast_if_small(changes.replaced.select(*key))
        rows = rows.unionByName(existing.join(replaced_keys, list(key), "left_anti"))
    table.append(rows, batch, instead_of=stale_files)
