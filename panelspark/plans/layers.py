"""Medallion layers for every source: bronze (typed), silver (conformed), gold (deduplicated)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import YEARS
from panelspark.functions.cells import MUNICIPALITY_CODE_PATTERN, matches
from panelspark.functions.expressions import to_aliased_columns, is_in
from panelspark.operators.joins import Lookup
from panelspark.operators.keys import (
    Rules,
    filter_invalid_rows,
    first_per_key,
    filter_valid_rows,
    summarise_keys,
    find_duplicates,
)
from panelspark.operators.quality import (
    Check,
    QualityReport,
    has_format,
    with_known_key_count,
    report_frame,
    run_checks,
)
from panelspark.session import checkpoint, run_concurrently
from panelspark.sources.raw import SEQUENCE, RawTable
from panelspark.sources.warehouse import PROCESSED_AT_COLUMN, Warehouse

log = logging.getLogger(__name__)

VALID_YEAR_RULE = {"year_out_of_range": is_in("ano", YEARS)}
VALID_CODE_RULE = {"invalid_code": matches("id_municipio", MUNICIPALITY_CODE_PATTERN)}
CODE_CHECK = has_format("id_municipio", MUNICIPALITY_CODE_PATTERN, guards_key=True)


def _drop_sequence(winners: DataFrame) -> DataFrame:
    return winners.drop(SEQUENCE)


@dataclass(frozen=True)
class TablePipeline:
    """Transformations and checks that turn a raw table into a gold table.

    ``columns`` maps silver columns to SQL expressions over bronze. Rows not matching ``selection``
    are filtered out; rule violations and duplicates are quarantined. ``finish`` transforms the
    deduplicated rows, plus any auxiliary tables, into one gold row per key. ``silver_only`` lists
    columns unused by ``finish`` and the gold rules, which are dropped before the deduplication shuffle.
    """

    name: str
    raw: RawTable
    columns: Mapping[str, str]
    silver_rules: Rules
    selection: str = "true"
    gold_rules: Rules = field(default_factory=dict)
    key: tuple[str, ...] = ()
    finish: Callable[..., DataFrame] = _drop_sequence
    silver_checks: Sequence[Check] = ()
    gold_checks: Sequence[Check] = ()
    silver_only: tuple[str, ...] = ()

    def conform(self, bronze_df: DataFrame) -> DataFrame:
        """Project to the silver schema and filter by ``selection``, without applying any rules."""
        year = f"try_cast({self.raw.year} AS INT)"
        return bronze_df.select(
            SEQUENCE, *to_aliased_columns(ano=year, **self.columns)
        ).filter(self.selection)

    def silver(self, bronze_df: DataFrame) -> DataFrame:
        """Return the conformed rows that pass the silver rules, including duplicates."""
        return filter_valid_rows(self.conform(bronze_df), self.silver_rules)

    def candidates(self, silver_df: DataFrame) -> DataFrame:
        """Return the silver rows that pass the gold rules, including duplicates."""
        return filter_valid_rows(silver_df, self.gold_rules)

    def gold(self, silver_df: DataFrame, *others: DataFrame) -> DataFrame:
        """Deduplicate to the first valid row per key and apply ``finish``."""
        return self.finish(
            first_per_key(self.candidates(silver_df), self.key, SEQUENCE), *others
        )

    def unfit(self, bronze_df: DataFrame) -> DataFrame:
        """Return the conformed rows that violate a silver or gold rule, with a ``reason`` column."""
        return filter_invalid_rows(
            self.conform(bronze_df), {**self.silver_rules, **self.gold_rules}
        )

    def load_silver(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the published silver table, or derive it from raw data without writing."""
        stored_df = read_if_published(spark, data_dir, "silver", self.name)
        return (
            self.silver(self.raw.bronze(spark, data_dir))
            if stored_df is None
            else stored_df
        )

    def load(
        self, spark: SparkSession, data_dir: str, *others: TablePipeline
    ) -> DataFrame:
        """Read the published gold table, or derive it from silver without writing."""
        stored_df = read_if_published(spark, data_dir, "gold", self.name)
        if stored_df is not None:
            return stored_df
        return self.gold(
            *(source.load_silver(spark, data_dir) for source in (self, *others))
        )


def read_if_published(
    spark: SparkSession, folder: str, layer: str, name: str
) -> DataFrame | None:
    """Read a table from the warehouse at ``folder``, or return None if it is not published."""
    table = Warehouse(spark, folder).table(layer, name)
    snapshot = table.snapshot()
    return None if snapshot is None else table.read(snapshot).drop(PROCESSED_AT_COLUMN)


class Run:
    """Writes the layers of one or more sources to a warehouse with a shared processing timestamp.

    With ``reuse_landed``, existing bronze tables are read instead of the raw data.
    ``blocks`` is a predicate that decides whether a failed check prevents publishing a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        reuse_landed: bool = False,
        blocks: Callable[[Check], bool] = lambda check: check.critical,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, output_dir)
        self.blocked: list[str] = []
        self._reuse_landed = reuse_landed
        self._blocks = blocks

    def write(
        self, layer: str, name: str, rows: DataFrame, year: str | None = "ano"
    ) -> DataFrame:
        """Overwrite a table with timestamped rows and read them back."""
        table = self.warehouse.table(layer, name, year)
        return table.replace(self.warehouse.stamp(rows)).drop(PROCESSED_AT_COLUMN)

    def land(
        self, name: str, year: str, read_source: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a bronze table, writing it from ``read_source()`` unless it can be reused."""
        if self._reuse_landed:
            existing_df = read_if_published(
                self.spark, self.warehouse.root, "bronze", name
            )
            if existing_df is not None:
                return existing_df
        return self.write("bronze", name, read_source(), year)

    def bronze(self, raw_table: RawTable) -> DataFrame:
        """Ingest a raw table into the bronze layer and return its rows."""
        read_source = partial(
            raw_table.bronze, self.spark, self.data_dir, every_cell=True
        )
        return self.land(raw_table.name, raw_table.year, read_source)

    def check(
        self, layer: str, name: str, rows: DataFrame, checks: Sequence[Check]
    ) -> QualityReport:
        """Run data quality checks, log failures and store all results."""
        report = run_checks(rows, checks, name)
        for result in report.failures:
            log.warning(
                "%s %s/%s: %s has %d violations",
                *(result.status, layer, name, result.check.name, result.violations),
            )
        self.write(
            "quality", f"{layer}_{name}", report_frame(self.spark, report), year=None
        )
        return report

    def silver(self, name: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
        """Write and check a silver table. Checks never block, as silver retains dirty data by design."""
        stored_df = self.write("silver", name, rows)
        self.check("silver", name, stored_df, checks)
        return stored_df

    def publish_checked(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        checks: Sequence[Check],
        year: str | None = "ano",
    ) -> DataFrame:
        """Stage and validate rows, then publish unless a blocking check fails (write-audit-publish).

        The staged rows are returned either way; a blocked table keeps its previous snapshot.
        """
        table = self.warehouse.table(layer, name, year)
        staged_snapshot = table.stage(self.warehouse.stamp(rows))
        staged_df = table.read(staged_snapshot).drop(PROCESSED_AT_COLUMN)
        failed_checks = [
            result.check
            for result in self.check(layer, name, staged_df, checks).failures
        ]
        if any(map(self._blocks, failed_checks)):
            log.error("%s/%s fails its checks and is not published", layer, name)
            self.blocked.append(name)
        else:
            table.publish(staged_snapshot)
        return staged_df

    def refine(
        self, source: TablePipeline, *others: Callable[[Run], DataFrame]
    ) -> DataFrame:
        """Run a source from bronze to gold. ``others`` write the auxiliary tables for ``finish``.

        The gold rows, the silver and gold key checks and the quarantine share one shuffle by key.
        """
        bronze_df, *auxiliary_dfs = run_concurrently(
            lambda: self.bronze(source.raw),
            *(lambda write=write: write(self) for write in others),
        )
        name, key_cols = source.name, source.key
        silver_df = self.write("silver", name, source.silver(bronze_df))
        pruned_df = silver_df.drop(*source.silver_only)
        key_summary_df = checkpoint(
            summarise_keys(pruned_df, key_cols, SEQUENCE, source.gold_rules)
        )
        silver_key_count, gold_key_count = key_summary_df.selectExpr(
            "count(*)", "count(first)"
        ).first()

        def publish_gold() -> DataFrame:
            columns = (
                column if column in key_cols else f"first.{column}"
                for column in pruned_df.columns
            )
            gold_df = source.finish(
                key_summary_df.filter("fit > 0").select(*columns), *auxiliary_dfs
            )
            checks = with_known_key_count(source.gold_checks, key_cols, gold_key_count)
            return self.publish_checked("gold", name, gold_df, checks)

        def quarantine_rejected_rows() -> None:
            invalid_df = source.unfit(bronze_df).selectExpr("*", "1L AS copies")
            duplicates_df = find_duplicates(
                source.candidates(silver_df), Lookup(key_summary_df, key_cols), SEQUENCE
            )
            duplicates_df = duplicates_df.selectExpr("*", "'repeated_key' AS reason")
            self.warehouse.quarantine(name, invalid_df.unionByName(duplicates_df))

        checks = with_known_key_count(source.silver_checks, key_cols, silver_key_count)
        check_silver = partial(self.check, "silver", name, silver_df, checks)
        return run_concurrently(publish_gold, quarantine_rejected_rows, check_silver)[0]
