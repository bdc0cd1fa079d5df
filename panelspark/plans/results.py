"""Published results of municipalities and states, joined with their goals and participation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import MUNICIPAL_NETWORK, PUBLIC_NETWORK, YEARS
from panelspark.functions.cells import integer, municipality_code, number, text
from panelspark.functions.expressions import to_aliased_columns
from panelspark.operators.joins import Lookup, enrich
from panelspark.operators.quality import (
    covers_years,
    in_range,
    primary_key,
    not_null,
    rule,
)
from panelspark.plans import goals
from panelspark.plans.layers import (
    CODE_CHECK,
    VALID_YEAR_RULE,
    VALID_CODE_RULE,
    Run,
    TablePipeline,
)
from panelspark.sources.raw import SEQUENCE, RawTable

_CELLS = {
    **dict.fromkeys(("nu_ano_avaliacao", "co_uf", "tp_serie", "id_tipo_rede"), integer),
    "sg_uf": text,
    "pc_aluno_alfabetizado": number,
    "vl_media_lp": number,
}
_STATE = {"id_uf": "co_uf", "sigla_uf": "sg_uf"}
_RESULTS = {
    "rede": "id_tipo_rede",
    "taxa_alfabetizacao": "pc_aluno_alfabetizado",
    "media_portugues": "vl_media_lp",
}
_SILVER_CHECKS = (
    *covers_years(YEARS),
    in_range("taxa_alfabetizacao", 0, 100),
    in_range("media_portugues", 0, 1000),
)
RESULT_CHECKS = (
    *covers_years(YEARS),
    rule(
        "goal_missing", f"meta IS NULL AND ano >= {goals.GOAL_YEARS[0]}", critical=False
    ),
    *(
        in_range(name, 0, 100)
        for name in ("taxa_alfabetizacao", "meta", "percentual_participacao")
    ),
)


def _with_goals(
    results: DataFrame, sheets_df: DataFrame, location_key: str, *extra_columns: str
) -> DataFrame:
    """Join the latest non-null goal, plus columns from the sheet published in the result's year.

    Those columns come from the first row with non-null participation, or else the first row.
    """
    sheet_columns = ", ".join(("percentual_participacao", *extra_columns))
    latest_goal_order = f"IF(meta IS NULL, NULL, struct(-ano_publicacao, {SEQUENCE}))"
    nulls_last_order = f"struct(isnull(percentual_participacao), {SEQUENCE})"
    same_year_order = f"IF(ano = ano_publicacao, {nulls_last_order}, NULL)"
    lookup_df = (
        goals.unpivot_goal_years(sheets_df, YEARS)
        .groupBy(location_key, "ano")
        .agg(
            *to_aliased_columns(
                meta=f"min_by(meta, {latest_goal_order})",
                own=f"min_by(struct({sheet_columns}), {same_year_order})",
            )
        )
        .select("ano", location_key, "meta", "own.*")
    )
    return enrich(
        results.drop(SEQUENCE, "rede"), [Lookup(lookup_df, ("ano", location_key))]
    )


def _finalise_municipal_results(
    results: DataFrame, goal_silver: DataFrame
) -> DataFrame:
    sheets_df = goals.municipal_sheets(goal_silver)
    return _with_goals(results, sheets_df, "id_municipio", "nivel_alfabetizacao")


def _finalise_state_results(results: DataFrame, goal_silver: DataFrame) -> DataFrame:
    return _with_goals(results, goals.state_sheets(goal_silver), "sigla_uf")


MUNICIPAL_RESULTS = TablePipeline(
    "municipio",
    RawTable(
        "ts_municipio",
        year="nu_ano_avaliacao",
        cells={**_CELLS, "co_municipio": text, "no_municipio": text},
    ),
    columns={
        **_STATE,
        "id_municipio": municipality_code("co_municipio"),
        "nome_municipio": "no_municipio",
        **_RESULTS,
    },
    selection=f"rede = {MUNICIPAL_NETWORK}",
    silver_rules=VALID_YEAR_RULE,
    gold_rules=VALID_CODE_RULE,
    key=("ano", "id_municipio"),
    finish=_finalise_municipal_results,
    silver_checks=(*_SILVER_CHECKS, *primary_key("ano", "id_municipio"), CODE_CHECK),
    gold_checks=(
        *RESULT_CHECKS,
        *primary_key("ano", "id_municipio"),
        CODE_CHECK,
        not_null("id_uf", critical=False),
    ),
)

STATE_RESULTS = TablePipeline(
    "ufs",
    RawTable("ts_estado", year="nu_ano_avaliacao", cells=_CELLS),
    columns={**_STATE, **_RESULTS},
    selection=f"rede = {PUBLIC_NETWORK}",
    silver_rules=VALID_YEAR_RULE,
    gold_rules={"null_key": "id_uf IS NOT NULL AND sigla_uf IS NOT NULL"},
    key=("ano", "id_uf"),
    finish=_finalise_state_results,
    silver_checks=(*_SILVER_CHECKS, *primary_key("ano", "id_uf")),
    gold_checks=(*RESULT_CHECKS, *primary_key("ano", "id_uf"), not_null("sigla_uf")),
)


def load_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold municipal results without writing anything."""
    return MUNICIPAL_RESULTS.load(spark, data_dir, goals.MUNICIPAL_GOALS)


def load_state_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold state results without writing anything."""
    return STATE_RESULTS.load(spark, data_dir, goals.STATE_GOALS)


def municipality_results_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each municipal network's yearly results with its goal, participation and level."""
    return Run(spark, data_dir, output_dir).refine(
        MUNICIPAL_RESULTS, goals.write_municipal_goals
    )


def state_results_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each state's yearly public-school results with its goal and participation."""
    return Run(spark, data_dir, output_dir).refine(
        STATE_RESULTS, goals.write_state_goals
    )
