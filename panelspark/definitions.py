"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries live in the ``sql`` directories next to the jobs and share no code with them, so tests
can compare the two. A query can select from another by its file name and can invoke the macros
below as ``@name(argument)``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_MACRO_PATTERN = re.compile(r"@(\w+)\(((?:[^()@]|\((?:[^()]|\([^()]*\))*\))*)\)")
_NUMBER_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL_CAST = "CAST(CAST(# AS VARCHAR) AS DECIMAL(38, 20))"

# In each macro, # is the placeholder for the argument.
SQL_MACROS = {
    "trim": "trim(#, concat(' ', chr(9), chr(10), chr(13), chr(160)))",
    "text": "nullif(nullif(@trim(#), ''), '-')",
    "number": (
        f"CASE WHEN regexp_full_match(@trim(#), '{_NUMBER_PATTERN}')"
        " AND isfinite(TRY_CAST(@trim(#) AS DOUBLE)) THEN TRY_CAST(@trim(#) AS DOUBLE) END"
    ),
    "comma_number": "@number(translate(#, ',.', '.,'))",
    "integer": "IF(@number(#) % 1 = 0 AND abs(@number(#)) < 1e15, @number(#)::BIGINT, NULL)",
    "code": "CASE WHEN length(@text(#)) < 7 THEN lpad(@text(#), 7, '0') ELSE @text(#) END",
    "valid": "regexp_full_match(#, '[0-9]{7}')",
    "title": (
        r"array_to_string(list_transform(regexp_extract_all(@text(#), '\pL+|\PL+'),"
        " lambda word: upper(word[1]) || lower(word[2:])), '')"
    ),
    "folded": r"trim(regexp_replace(lower(strip_accents(#)), '[\s\pZ]+', ' ', 'g'))",
    "region": (
        "CASE (#) // 10 WHEN 1 THEN 'Norte' WHEN 2 THEN 'Nordeste' WHEN 3 THEN 'Sudeste'"
        " WHEN 4 THEN 'Sul' WHEN 5 THEN 'Centro-Oeste' END"
    ),
    "network": "CASE # WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' END",
    "count": "count(*) FILTER (WHERE #)",
    "mean_rank": "(rank() OVER (#) + count(*) OVER (#)) / 2",
    "decimal": _DECIMAL_CAST,
    **{
        f"round{scale}": (
            f"(CASE WHEN abs({_DECIMAL_CAST}) % {2 / 10**scale:.7f} = {0.5 / 10**scale:.7f}"
            f" THEN trunc({_DECIMAL_CAST}, {scale}) ELSE round({_DECIMAL_CAST}, {scale}) END)"
            "::VARCHAR::DOUBLE"
        )
        for scale in (0, 1, 2, 3, 6)
    },
}


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        return f"({_expand_macros(SQL_MACROS[match[1]]).replace('#', match[2])})"

    return _MACRO_PATTERN.sub(expand_match, sql)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the expanded SQL for a query and its dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    queries = {}
    for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if source in _SQL_FILES:
            queries |= _resolve_dependencies(source)
    return queries | {name: _expand_macros(sql)}


def build_job_sql(name: str) -> str:
    """Build a self-contained reference query for the named job, with dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_job_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Model-fitting and approximate jobs have none."""
    return name in _SQL_FILES
