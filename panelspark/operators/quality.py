"""Declarative data quality checks, run as one aggregation per suite plus one per unique key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from panelspark.errors import DataQualityError, SchemaError
from panelspark.functions.cells import matches
from panelspark.functions.expressions import any_of, literal, is_in, any_out_of_range
from panelspark.operators.keys import require_columns
from panelspark.session import literal_frame

YEAR = "ano"


@dataclass(frozen=True)
class Check:
    """A data quality check on a table. The meaning of ``value`` depends on ``kind``:

    - ``min_count``: the minimum row count.
    - ``years``: the years that must be present.
    - ``not_null``: unused.
    - ``unique``: the number of distinct keys, if known, which saves a shuffle. Nulls in a key
      compare as equal.
    - ``regex``: a pattern that the whole value must match.
    - ``range``: the inclusive lower and upper bounds. An all-null column also fails.
    - ``rule``: a SQL condition that is true for invalid rows.
    - ``share``: such a condition, and the maximum fraction of rows allowed to match it.
    - ``yearly``: a SQL aggregate that counts the violations within one year.
    - ``found``: a violation count computed before the table was built.

    ``guards_key`` marks the checks that must pass for the table to be joined safely.
    """

    name: str
    kind: str
    columns: Sequence[str] = ()
    value: Any = None
    critical: bool = True
    guards_key: bool = False


@dataclass(frozen=True)
class CheckResult:
    """The result of a single check."""

    check: Check
    violations: int
    passed: bool

    @property
    def status(self) -> str:
        """PASS on success, FAIL for a critical failure, or WARN for a non-critical failure."""
        if self.passed:
            return "PASS"
        return "FAIL" if self.check.critical else "WARN"


@dataclass(frozen=True)
class QualityReport:
    """The results of a check suite on one table."""

    table: str
    results: Sequence[CheckResult]

    @property
    def score(self) -> float:
        """The percentage of checks that passed, rounded to one decimal place."""
        return round(
            100 * sum(result.passed for result in self.results) / len(self.results), 1
        )

    @property
    def failures(self) -> list[CheckResult]:
        """The results of all failed checks, critical or not."""
        return [result for result in self.results if not result.passed]

    def gate(self) -> None:
        """Raise a single ``DataQualityError`` listing the critical failures, if there are any."""
        failed_names = [
            result.check.name for result in self.failures if result.check.critical
        ]
        if failed_names:
            raise DataQualityError(
                f"{self.table} fails {len(failed_names)} critical checks: {', '.join(failed_names)}"
            )


def not_null(column: str, **options: bool) -> Check:
    """Build a check that the column contains no nulls."""
    return Check(f"not_null_{column}", "not_null", (column,), **options)


def in_range(column: str, low: float, high: float, critical: bool = False) -> Check:
    """Build a check that the column is not all null and its values are within the bounds."""
    return Check(f"range_{column}", "range", (column,), (low, high), critical)


def has_format(column: str, pattern: str, **options: bool) -> Check:
    """Build a check that every non-null value in the column matches the pattern."""
    return Check(f"regex_{column}", "regex", (column,), pattern, **options)


def rule(name: str, violation_condition: str, **options: bool) -> Check:
    """Build a check that no row matches the SQL predicate ``violation_condition``."""
    return Check(name, "rule", value=violation_condition, **options)


def covers_years(years: Iterable[int], column: str = YEAR) -> tuple[Check, ...]:
    """Build checks that the table is non-empty and has rows for each year."""
    years_check = Check("years", "years", (column,), tuple(years))
    return Check("min_count", "min_count", value=1), years_check


def primary_key(*key: str) -> tuple[Check, ...]:
    """Build checks that the key is non-null and unique."""
    not_null_checks = (not_null(column, guards_key=True) for column in key)
    return *not_null_checks, Check("unique", "unique", key, guards_key=True)


def with_known_key_count(
    checks: Sequence[Check], key: Sequence[str], distinct_count: int
) -> list[Check]:
    """Return the checks with a precomputed distinct count set on uniqueness checks for ``key``."""
    key_matches = (c.kind == "unique" and set(c.columns) == set(key) for c in checks)
    return [
        replace(c, value=distinct_count) if is_match else c
        for c, is_match in zip(checks, key_matches)
    ]


# Maps each check kind to a builder for its per-year SQL aggregate.
_PER_YEAR_AGGREGATES: dict[str, Callable[[Check], str]] = {
    "min_count": lambda check: "count(*)",
    "unique": lambda check: "count(*)",
    "years": lambda check: f"int(count_if({is_in(check.columns[0], check.value)}) > 0)",
    "not_null": lambda check: f"count_if({any_of(f'{c} IS NULL' for c in check.columns)})",
    "regex": lambda check: f"count_if(NOT {matches(check.columns[0], check.value)})",
    "range": lambda check: f"count_if({any_out_of_range(check.columns, *check.value)})",
    "rule": lambda check: f"count_if({check.value})",
    "share": lambda check: f"count_if({check.value[0]})",
    "yearly": lambda check: check.value,
    "found": lambda check: "0",
}


def _compute_check_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute the metrics needed to evaluate the checks, one row per metric."""
    metric_exprs = {"rows": "count(*)"}
    duplicate_count_dfs = []
    for index, check in enumerate(checks):
        if check.kind == "unique" and check.value is None:
            key_counts_df = df.groupBy(*check.columns).agg(F.count("*").alias("_size"))
            duplicate_count_dfs.append(
                key_counts_df.selectExpr(f"'found_{index}'", "sum(_size - 1)")
            )
            continue
        metric_exprs[f"found_{index}"] = _PER_YEAR_AGGREGATES[check.kind](check)
        if check.kind == "range":
            metric_exprs[f"filled_{index}"] = (
                f"count(coalesce({', '.join(check.columns)}))"
            )

    year_col = next(
        (check.columns[0] for check in checks if check.kind == "years"), YEAR
    )
    grouped_by_year = df.groupBy(*({year_col} & set(df.columns)))
    map_entries = ", ".join(
        f"{literal(name)}, bigint({expr})" for name, expr in metric_exprs.items()
    )
    yearly_metrics_df = grouped_by_year.agg(
        F.expr(f"map({map_entries}) AS counts")
    ).select(explode("counts"))
    return reduce(
        DataFrame.union,
        duplicate_count_dfs,
        yearly_metrics_df.groupBy("key").sum("value"),
    )


def _evaluate_check(
    check: Check, metric: int, row_count: int, non_null_count: int
) -> CheckResult:
    if check.kind == "min_count":
        metric = int(row_count < check.value)
    elif check.kind == "found":
        metric = check.value
    elif check.kind == "unique":
        metric -= check.value or 0
    elif check.kind == "years":
        metric = len(check.value) - metric
    elif check.kind == "share" and metric / max(row_count, 1) <= check.value[1]:
        metric = 0
    all_null = check.kind == "range" and row_count > 0 and non_null_count == 0
    return CheckResult(check, metric, passed=metric == 0 and not all_null)


def run_checks(df: DataFrame, checks: Sequence[Check], table: str) -> QualityReport:
    """Run every check, even if some fail. Unknown check kinds or columns raise up front."""
    unknown_kinds = {check.kind for check in checks} - set(_PER_YEAR_AGGREGATES)
    if unknown_kinds:
        raise ValueError(f"unknown kinds of check: {', '.join(sorted(unknown_kinds))}")
    require_columns(
        df, sorted({name for check in checks for name in check.columns}), table
    )
    try:
        metrics_df = _compute_check_metrics(df, checks)
    except AnalysisException as error:
        raise SchemaError(f"a rule doesn't fit the columns of {table}") from error

    counts = {name: count for name, count in metrics_df.collect() if count}
    row_count = counts.get("rows", 0)
    results = [
        _evaluate_check(
            check,
            counts.get(f"found_{index}", 0),
            row_count,
            counts.get(f"filled_{index}", 0),
        )
        for index, check in enumerate(checks)
    ]
    return QualityReport(table, results)


def report_frame(spark: SparkSession, *reports: QualityReport) -> DataFrame:
    """Convert quality reports to a DataFrame with one row per table and check."""
    return literal_frame(
        spark,
        (
            (
                report.table,
                r.check.name,
                r.check.critical,
                r.violations,
                r.status,
                report.score,
            )
            for report in reports
            for r in report.results
        ),
        "table_name string, check_name string, critical boolean, violations bigint,"
        " status string, score double",
    )
