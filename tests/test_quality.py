"""Tests for each data quality check type and the quality gate."""

import pytest

from panelspark.errors import DataQualityError, SchemaError
from panelspark.operators.quality import (
    Check,
    covers_years,
    has_format,
    in_range,
    not_null,
    rule,
    run_checks,
)
from panelspark.session import literal_frame


@pytest.fixture
def rows(spark):
    return literal_frame(
        spark,
        [
            (2023, "12", 0.0, None),
            (2023, None, 100.0, None),
            (2023, None, 100.5, None),
            (2024, "12\n", None, None),
        ],
        "ano int, code string, rate double, blank double",
    )


def test_each_check_type_counts_violations(rows):
    expected = [
        (Check("enough", "min_count", value=4), 0, "PASS"),
        (Check("too_few", "min_count", value=5), 1, "FAIL"),
        (Check("years", "years", ("ano",), (2023, 2025, 2026)), 2, "FAIL"),
        (not_null("code", critical=False), 2, "WARN"),
        (Check("nulls_are_equal", "unique", ("ano", "code")), 1, "FAIL"),
        (has_format("code", r"\d{2}"), 1, "FAIL"),
        (in_range("rate", 0, 100), 1, "WARN"),
        (in_range("blank", 0, 100), 0, "WARN"),
        (rule("null_never_offends", "rate < 0"), 0, "PASS"),
        (Check("tolerated", "share", value=("rate IS NULL", 0.25)), 0, "PASS"),
        (Check("too_many", "share", value=("code IS NULL", 0.25)), 2, "FAIL"),
        (
            Check("thin_year", "yearly", value="IF(count(*) < 2, count(*), 0)"),
            1,
            "FAIL",
        ),
    ]
    report = run_checks(rows, [check for check, _, _ in expected], "sample")
    assert [(r.check, r.violations, r.status) for r in report.results] == expected
    assert report.score == 25.0
    with pytest.raises(DataQualityError, match="sample fails 6 critical checks"):
        report.gate()


def test_empty_table_fails_only_row_count_and_year_coverage_checks(rows):
    checks = (
        *covers_years([2023]),
        in_range("rate", 0, 1),
        Check("unique", "unique", ("code",)),
    )
    report = run_checks(rows.limit(0), checks, "empty")
    assert [result.check.name for result in report.failures] == ["min_count", "years"]


def test_warnings_pass_quality_gate(rows):
    run_checks(rows, [in_range("rate", 0, 1)], "sample").gate()


@pytest.mark.parametrize(
    ("check", "error"),
    [
        (Check("odd", "telepathy"), ValueError),
        (not_null("absent"), SchemaError),
        (rule("typo", "absent > 0"), SchemaError),
    ],
)
def test_invalid_check_definition_raises(rows, check, error):
    with pytest.raises(error):
        run_checks(rows, [check], "sample")
