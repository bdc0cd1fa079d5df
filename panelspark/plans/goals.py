"""Yearly municipal and state goal publications, and the table of current goals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from panelspark.domain import YEARS
from panelspark.functions.cells import (
    goal_percent,
    integer,
    municipality_code,
    number,
    text,
    title_case,
)
from panelspark.operators.keys import first_per_key, filter_valid_rows
from panelspark.operators.quality import covers_years, in_range, primary_key
from panelspark.plans.layers import (
    CODE_CHECK,
    VALID_YEAR_RULE,
    VALID_CODE_RULE,
    Run,
    TablePipeline,
)
from panelspark.session import checkpoint, run_concurrently
from panelspark.sources.raw import SEQUENCE, RawTable
from panelspark.sources.warehouse import Table, Warehouse

GOAL_YEARS = range(2024, 2031)
GOAL_KEY = ("abrangencia", "ente", "ano")

# Maps each publication year to the source column holding that year's literacy rate.
RATE_COLUMN_BY_YEAR = {
    2023: "pc_aluno_alfabetizado",
    2024: "pc_aluno_alfabetizado_2024",
    2025: "pc_aluno_alfabetizado_2025",
}
_RATES = (*RATE_COLUMN_BY_YEAR.values(), "pc_aluno_alfabetizado_2023")
_LEVELS = ("niveis_alfabetizacao_2023", "co_nivel_alfabetizacao")
_OLDER_RATES = ("saeb_2019", "saeb_2021")
_GOALS = {f"meta_alfabetizacao_{year}": f"meta_final_{year}" for year in GOAL_YEARS}

_CURRENT_YEAR_RATE = (
    "CASE ano "
    + " ".join(f"WHEN {y} THEN {c}" for y, c in RATE_COLUMN_BY_YEAR.items())
    + " END"
)
_SHEET_CHECKS = (*covers_years(YEARS), in_range("taxa_alfabetizacao", 0, 100))

MUNICIPAL_GOALS = TablePipeline(
    "meta_alfabetizacao_municipio",
    RawTable(
        "metas_municipios",
        year="ano",
        cells={
            **dict.fromkeys(("ano", "co_uf", *_LEVELS), integer),
            **dict.fromkeys(
                ("sg_uf", "co_municipio", "no_municipio", "no_tp_rede"), text
            ),
            **dict.fromkeys((*_RATES, *_GOALS.values(), "pc_avaliados_lp"), number),
        },
        optional=(*_RATES, *_LEVELS),
    ),
    columns={
        "id_municipio": municipality_code("co_municipio"),
        "rede": title_case("no_tp_rede"),
        "taxa_alfabetizacao": _CURRENT_YEAR_RATE,
        "nivel_alfabetizacao": f"coalesce({', '.join(_LEVELS)})",
        "percentual_participacao": "pc_avaliados_lp",
        **_GOALS,
    },
    silver_rules={**VALID_YEAR_RULE, "missing_code": "id_municipio IS NOT NULL"},
    silver_checks=(
        *_SHEET_CHECKS,
        *primary_key("ano", "id_municipio", "rede"),
        CODE_CHECK,
    ),
)

STATE_GOALS = TablePipeline(
    "meta_alfabetizacao_uf",
    RawTable(
        "metas_ufs",
        year="ano",
        cells={
            **dict.fromkeys(("ano", "cd_uf"), integer),
            **dict.fromkeys(("sigla_uf", "nome_uf", "rede"), text),
            **dict.fromkeys((*_OLDER_RATES, *_RATES, "pc_avaliados_lp"), number),
            **dict.fromkeys(_GOALS.values(), goal_percent),
        },
        optional=(*_OLDER_RATES, *_RATES),
    ),
    columns={
        "abrangencia": "IF(nome_uf = 'Brasil', 'brasil', IF(nome_uf IS NULL, NULL, 'uf'))",
        "sigla_uf": "IF(nome_uf = 'Brasil', NULL, sigla_uf)",
        "rede": title_case("rede"),
        "taxa_alfabetizacao": _CURRENT_YEAR_RATE,
        "percentual_participacao": "pc_avaliados_lp",
        **_GOALS,
    },
    silver_rules={**VALID_YEAR_RULE, "missing_name": "abrangencia IS NOT NULL"},
    silver_checks=(*_SHEET_CHECKS, *primary_key("ano", "sigla_uf", "rede")),
)
NATIONAL_GOALS = "meta_alfabetizacao_brasil"


def municipal_sheets(silver_df: DataFrame) -> DataFrame:
    """Return valid municipal-network rows, with the municipality code as ``ente``."""
    municipal_df = filter_valid_rows(
        silver_df, {**VALID_CODE_RULE, "other_network": "rede = 'Municipal'"}
    )
    return municipal_df.selectExpr(
        "*", "'municipio' AS abrangencia", "id_municipio AS ente"
    )


def state_sheets(silver_df: DataFrame) -> DataFrame:
    """Return state rows covering all public schools, with the state abbreviation as ``ente``."""
    state_df = silver_df.filter(
        "abrangencia = 'uf' AND rede = 'Pública' AND sigla_uf IS NOT NULL"
    )
    return state_df.selectExpr("*", "sigla_uf AS ente")


def unpivot_goal_years(sheets_df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Unpivot each input row into one row per year (``ano``) with its goal (``meta``) or null."""
    goal_col_by_year = dict(zip(GOAL_YEARS, _GOALS, strict=True))
    map_entries = ", ".join(
        f"{year}, {goal_col_by_year.get(year, 'NULL')}" for year in years
    )
    renamed_df = sheets_df.withColumnRenamed("ano", "ano_publicacao")
    return renamed_df.selectExpr("*", f"explode(map({map_entries})) AS (ano, meta)")


def extract_goal_candidates(sheets_df: DataFrame) -> DataFrame:
    """Return one row per input row and year with a non-null goal."""
    candidates_df = unpivot_goal_years(sheets_df, GOAL_YEARS).filter("meta IS NOT NULL")
    return candidates_df.select(*GOAL_KEY, "meta", "ano_publicacao", SEQUENCE)


def get_latest_goals(candidates_df: DataFrame) -> DataFrame:
    """Return the latest published goal per entity and year, breaking ties by source order."""
    return first_per_key(candidates_df, GOAL_KEY, desc("ano_publicacao"), SEQUENCE)


def upsert_publication(table: Table, candidates_df: DataFrame) -> None:
    """Upsert candidate goals. Replayed or older publications never overwrite a newer goal."""
    table.replace(
        get_latest_goals(
            table.read().unionByName(candidates_df) if table.exists() else candidates_df
        )
    )


def write_municipal_goals(run: Run) -> DataFrame:
    """Write the bronze and silver municipal goal tables and return the silver rows."""
    pipeline = MUNICIPAL_GOALS
    return run.silver(
        pipeline.name, pipeline.silver(run.bronze(pipeline.raw)), pipeline.silver_checks
    )


def write_state_goals(run: Run) -> DataFrame:
    """Write the bronze state goal table and separate national and state silver tables."""
    silver_df = STATE_GOALS.silver(run.bronze(STATE_GOALS.raw))
    is_national = col("abrangencia") == "brasil"
    national_checks = (*_SHEET_CHECKS, *primary_key("ano", "rede"))
    national_df, state_df = run_concurrently(
        lambda: run.silver(
            NATIONAL_GOALS, silver_df.filter(is_national), national_checks
        ),
        lambda: run.silver(
            STATE_GOALS.name, silver_df.filter(~is_national), STATE_GOALS.silver_checks
        ),
    )
    return national_df.unionByName(state_df)


def municipal_goals_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the municipal goal publications, whose schemas differ by year, into one table."""
    return write_municipal_goals(Run(spark, data_dir, output_dir))


def state_goals_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the state and national goal publications, parsing goals such as '>80'."""
    return write_state_goals(Run(spark, data_dir, output_dir))


def goal_publications_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the publications, one at a time, into the current goals table.

    A newer goal replaces an older one, but a null never does. The upsert is idempotent and
    order-independent, so an interrupted job can be completed by rerunning it.
    """
    municipal_df = municipal_sheets(MUNICIPAL_GOALS.load_silver(spark, data_dir))
    state_df = state_sheets(STATE_GOALS.load_silver(spark, data_dir))
    candidates_df = checkpoint(
        extract_goal_candidates(municipal_df).unionByName(
            extract_goal_candidates(state_df)
        )
    )
    table = Warehouse(spark, output_dir).table("gold", "metas_vigentes")
    for year in YEARS:
        upsert_publication(table, candidates_df.filter(f"ano_publicacao = {year}"))
    return table.read().drop(SEQUENCE)
