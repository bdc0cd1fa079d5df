"""Tests for cell parsers, compared against pure-Python reference implementations."""

import math
import re
import unicodedata

from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelspark.functions import cells
from panelspark.functions.expressions import literacy_level, region, rounded_difference
from panelspark.session import literal_frame

# Synthetic edge cases, including deliberately malformed values.
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        "-",
        "- ",
        "--",
        "...",
        "X",
        "NaN",
        "Infinity",
        "12d",
        "0x1F",
        "1_0",
        "١٢",
        "1 2",
    ),
    *(
        " 12 ",
        "\t7\r\n",
        "\xa05\xa0",
        "5\xa05",
        "\x0b5",
        "2.0",
        "1.5",
        "5.",
        ".5",
        ".",
        "+3",
        "-0",
    ),
    *("1e3", "1E-2", "1e", "1e999", "007", "999999999999999", "1000000000000000"),
    *("61,5", "1.234,5", ">80", "> 80", "64%", "310001", "31000012", "é", "-é", "é-"),
]


def text(cell):
    value = (cell or "").strip(" \t\r\n\xa0")
    return None if value in ("", "-") else value


def number(cell):
    if not re.fullmatch(
        r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text(cell) or ""
    ):
        return None
    return float(text(cell)) if math.isfinite(float(text(cell))) else None


def comma_number(cell):
    return None if "." in (cell or ".") else number(cell.replace(",", "."))


def integer(cell):
    value = number(cell)
    return (
        int(value)
        if value is not None and value % 1 == 0 and abs(value) < 1e15
        else None
    )


def evaluate(spark, expression, values, kind="string"):
    df = literal_frame(spark, zip(values), f"x {kind}").selectExpr(expression)
    return [value for (value,) in df.collect()]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789012 \t\xa0.,+-eEd", max_size=7), min_size=40, max_size=80
    )
)
@example(EDGE_CASE_CELLS)
def test_parsers_match_reference_implementations(spark, raw):
    for ref_fn in (text, number, comma_number, integer):
        parser = getattr(cells, ref_fn.__name__)
        assert evaluate(spark, parser("x"), raw) == [
            ref_fn(cell) for cell in raw
        ], ref_fn.__name__


def test_goals_with_greater_than_prefix_parse_as_80(spark):
    raw = [">80", " > 75", "61.5", "61", "61,5", "64%", "-3", "1e1", "5.", None]
    assert evaluate(spark, cells.goal_percent("x"), raw) == [
        80,
        80,
        61.5,
        61,
        *[None] * 6,
    ]


def test_municipality_codes_are_zero_padded_but_not_truncated(spark):
    actual = evaluate(
        spark, cells.municipality_code("x"), ["310001", "3100001", "31000012", None]
    )
    assert actual == ["0310001", "3100001", "31000012", None]


def test_title_case_matches_python_str_title(spark):
    names = [
        "OLHO D'ÁGUA",
        "josé-mirim",
        "SÃO  JOÃO (2a)",
        "PÚBLICA",
        "a - b",
        "1º DE MAIO",
    ]
    assert evaluate(spark, cells.title_case("x"), names) == [
        name.title() for name in names
    ]


def test_text_normalization_ignores_case_accents_and_whitespace(spark):
    name = " Fossa  SÉPTICA\xa0ligada à rede "
    spellings = [
        name,
        unicodedata.normalize("NFD", name),
        "fossa septica ligada a rede",
    ]
    assert set(evaluate(spark, cells.folded("x"), spellings)) == {spellings[-1]}


def test_differences_use_decimal_half_even_rounding(spark):
    actual = evaluate(
        spark, rounded_difference("x", "60D", 2), [60.125, 60.135, 59.995], "double"
    )
    assert actual == [0.12, 0.14, 0]


def test_literacy_level_upper_bounds_are_inclusive(spark):
    rates = [0.0, 40.0, 40.01, 60.0, 80.0, 80.5, None]
    assert evaluate(spark, literacy_level("x"), rates, "double") == [
        0,
        0,
        1,
        2,
        4,
        5,
        None,
    ]


def test_region_is_null_for_out_of_range_state_codes(spark):
    actual = evaluate(spark, region("x"), [9, 10, 59, 60, -15, 110, None], "long")
    assert actual == [None, "Norte", "Centro-Oeste", None, None, None, None]
