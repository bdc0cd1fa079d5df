"""Parsers that convert raw string cells to typed values. Unparseable cells become null.

Each takes and returns a SQL expression. Sources have up to forty columns, and one SQL string per
column reaches the JVM several times faster than a tree of ``Column`` calls.
"""

from __future__ import annotations

import unicodedata

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WHITESPACE_CHARS = f" \t\r\n{NO_BREAK_SPACE}"

MUNICIPALITY_CODE_PATTERN = "[0-9]{7}"
STATE_ABBREVIATION_PATTERN = "[A-Z]{2}"

_LATIN_LETTERS = (
    chr(code_point) for code_point in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))
)
_ACCENT_TO_ASCII = {
    letter: base
    for letter in _LATIN_LETTERS
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and letter.islower()
}


def matches(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regular expression."""
    escaped = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return rf"({value} RLIKE '^(?:{escaped})\\z')"


def trim_whitespace(cell: str) -> str:
    """Trim leading and trailing spaces, tabs, line breaks and no-break spaces."""
    return f"btrim({cell}, '{WHITESPACE_CHARS}')"


def text(cell: str) -> str:
    """Trim the cell, returning null for an empty string or a single dash."""
    return f"nullif(nullif({trim_whitespace(cell)}, ''), '-')"


def _is_numeric(cell: str, decimal_sep: str) -> str:
    digits = f"(?:[0-9]++(?:[{decimal_sep}][0-9]*+)?|[{decimal_sep}][0-9]++)"
    return matches(
        cell,
        f"[{WHITESPACE_CHARS}]*+[+-]?{digits}(?:[eE][+-]?[0-9]++)?[{WHITESPACE_CHARS}]*+",
    )


def _as_double(cell: str) -> str:
    return f"try_cast(replace({cell}, '{NO_BREAK_SPACE}') AS DOUBLE)"


def _infinity_to_nan(value: str) -> str:
    """Null out non-finite values. Modulo infinity keeps finite values and maps overflow to NaN."""
    return f"nanvl({value} % double('inf'), NULL)"


def number(cell: str) -> str:
    """Parse a finite decimal number. Stricter than a cast, which accepts 'NaN' and '12d'."""
    return f"IF({_is_numeric(cell, '.')}, {_infinity_to_nan(_as_double(cell))}, NULL)"


def comma_number(cell: str) -> str:
    """Parse a finite number with a decimal comma. Cells containing a period become null."""
    normalised = f"replace({cell}, ',', '.')"
    return f"IF({_is_numeric(cell, ',')}, {_infinity_to_nan(_as_double(normalised))}, NULL)"


def integer(cell: str) -> str:
    """Parse an integer with magnitude below 10^15: '2.0' becomes 2 and '1.5' becomes null."""
    value = _as_double(cell)
    as_bigint = f"IF(abs({value}) < 1e15 AND {value} % 1 = 0, bigint({value}), NULL)"
    # Fast path: nearly all cells are plain digits and skip the double cast. Single-digit flags
    # also skip the regex.
    is_single_digit = f"octet_length({cell}) = 1 AND {cell} >= '0' AND {cell} <= '9'"
    return (
        f"CASE WHEN {is_single_digit} OR {matches(cell, '[0-9]{1,15}+')} THEN bigint({cell})"
        f" WHEN {_is_numeric(cell, '.')} THEN {as_bigint} END"
    )


def goal_percent(cell: str) -> str:
    """Parse a state's goal percentage. Any value starting with '>', such as '>80', becomes 80."""
    value = trim_whitespace(cell)
    return (
        f"CASE WHEN startswith({value}, '>') THEN 80D"
        f" WHEN {matches(value, '[0-9]+(?:[.][0-9]+)?')} THEN {number(value)} END"
    )


def municipality_code(value: str) -> str:
    """Left-pad with zeros to seven characters. A plain ``lpad`` would truncate longer codes."""
    return f"lpad({value}, greatest(length({value}), 7), '0')"


def title_case(value: str) -> str:
    """Title-case text, capitalising after every non-letter, as in "D'Oeste" and "José-Mirim"."""
    # initcap only splits words on spaces, so insert one after each non-letter and then remove it.
    spaced = rf"regexp_replace({value}, r'(\P{{L}})', '$1 ')"
    return rf"regexp_replace(initcap({spaced}), r'(\P{{L}}) ', '$1')"


def folded(value: str) -> str:
    """Normalise a name for comparison: lowercase, strip accents, collapse and trim whitespace."""
    accented = "".join(_ACCENT_TO_ASCII)
    unaccented = "".join(_ACCENT_TO_ASCII.values())
    normalised = f"translate(lower({value}), '{accented}', '{unaccented}')"
    return rf"trim(regexp_replace(regexp_replace({normalised}, r'\p{{M}}', ''), r'(?U)\s+', ' '))"
