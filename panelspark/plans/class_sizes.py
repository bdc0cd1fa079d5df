"""Mean class sizes from the school census, by geography, location and school network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import REGIONS, YEARS
from panelspark.functions.cells import (
    STATE_ABBREVIATION_PATTERN,
    integer,
    matches,
    municipality_code,
    number,
    text,
    title_case,
)
from panelspark.functions.expressions import is_in
from panelspark.operators.quality import (
    Check,
    covers_years,
    has_format,
    in_range,
    primary_key,
    rule,
)
from panelspark.plans.layers import (
    CODE_CHECK,
    VALID_YEAR_RULE,
    VALID_CODE_RULE,
    Run,
    TablePipeline,
)
from panelspark.sources.raw import SEQUENCE, RawTable

# Maps each source census column to its education stage.
STAGES = {
    "ed_inf_cat_0": "educacao_infantil",
    "cre_cat_0": "creche",
    "pre_cat_0": "pre_escola",
    "fun_cat_0": "fundamental",
    "fun_ai_cat_0": "fundamental_anos_iniciais",
    "fun_af_cat_0": "fundamental_anos_finais",
    **{f"fun_0{grade}_cat_0": f"fundamental_{grade}_ano" for grade in range(1, 10)},
    "mult_eta_cat_0": "multietapa",
    "med_cat_0": "medio",
    **{f"med_0{grade}_cat_0": f"medio_{grade}_serie" for grade in range(1, 5)},
    "med_ns_cat_0": "medio_nao_seriado",
}
METRICS = {f"media_{stage}": column for column, stage in STAGES.items()}

_GROUP = {
    "localizacao": title_case("no_categoria"),
    "dependencia_administrativa": title_case("no_dependencia"),
}
_HAS_NEGATIVE_METRIC = f"least({', '.join(METRICS)}) < 0"
_NON_NEGATIVE_RULE = {"negative_metric": f"({_HAS_NEGATIVE_METRIC}) IS NOT TRUE"}
_GROUP_NOT_NULL_RULE = {
    "missing_group": " AND ".join(f"{name} IS NOT NULL" for name in _GROUP)
}
_MUNICIPAL_KEY = ("id_municipio", "ano", *_GROUP)
_REGIONAL_KEY = ("unidade_geografica", "ano", *_GROUP)


def _build_raw_table(name: str, *geography_cols: str) -> RawTable:
    text_parsers = dict.fromkeys(
        (*geography_cols, "no_categoria", "no_dependencia"), text
    )
    parsers = {"nu_ano_censo": integer, **text_parsers, **dict.fromkeys(STAGES, number)}
    return RawTable(name, "nu_ano_censo", parsers)


def _round_metrics(winners: DataFrame) -> DataFrame:
    columns = (name for name in winners.columns if name != SEQUENCE)
    return winners.selectExpr(
        *(f"bround({c}, 1) AS {c}" if c in METRICS else c for c in columns)
    )


MUNICIPAL_CLASS_SIZES = TablePipeline(
    "atu_municipios",
    _build_raw_table(
        "atu_municipios", "no_regiao", "sg_uf", "co_municipio", "no_municipio"
    ),
    columns={
        "regiao": "no_regiao",
        "sigla_uf": "upper(sg_uf)",
        "id_municipio": municipality_code("co_municipio"),
        "nome_municipio": "no_municipio",
        **_GROUP,
        **METRICS,
    },
    silver_rules=VALID_YEAR_RULE,
    gold_rules={
        **VALID_CODE_RULE,
        **_GROUP_NOT_NULL_RULE,
        "invalid_state": f"{matches('sigla_uf', STATE_ABBREVIATION_PATTERN)} IS NOT FALSE",
        **_NON_NEGATIVE_RULE,
    },
    key=_MUNICIPAL_KEY,
    finish=_round_metrics,
    silver_checks=(
        Check("null_key", "not_null", _MUNICIPAL_KEY),
        Check("unique", "unique", _MUNICIPAL_KEY),
        Check("code", "regex", CODE_CHECK.columns, CODE_CHECK.value),
        rule("negative", _HAS_NEGATIVE_METRIC),
    ),
    gold_checks=(
        *covers_years(YEARS),
        Check("usual_count", "min_count", value=5_000, critical=False),
        *primary_key(*_MUNICIPAL_KEY),
        CODE_CHECK,
        has_format("sigla_uf", STATE_ABBREVIATION_PATTERN),
        rule("negative", _HAS_NEGATIVE_METRIC),
    ),
)

_REGIONAL_CHECKS = (
    *covers_years(YEARS),
    *primary_key(*_REGIONAL_KEY),
    has_format("tipo_geografia", "brasil|regiao|uf"),
    rule("negative", _HAS_NEGATIVE_METRIC),
    in_range("media_fundamental", 0, 80),
)

REGIONAL_CLASS_SIZES = TablePipeline(
    "atu_brasil_regioes_ufs",
    _build_raw_table("atu_ufs", "unidgeo"),
    columns={
        "tipo_geografia": (
            "CASE WHEN lower(unidgeo) = 'brasil' THEN 'brasil'"
            f" WHEN {is_in('unidgeo', (*REGIONS.values(), 'Centro Oeste'))} THEN 'regiao'"
            " ELSE 'uf' END"
        ),
        "unidade_geografica": "unidgeo",
        **_GROUP,
        **METRICS,
    },
    silver_rules=VALID_YEAR_RULE,
    gold_rules={
        "missing_place": "unidade_geografica IS NOT NULL",
        **_GROUP_NOT_NULL_RULE,
        **_NON_NEGATIVE_RULE,
    },
    key=_REGIONAL_KEY,
    finish=_round_metrics,
    silver_checks=_REGIONAL_CHECKS,
    gold_checks=_REGIONAL_CHECKS,
)


def class_size_municipal_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean class sizes per year, municipality, location and school network."""
    return Run(spark, data_dir, output_dir).refine(MUNICIPAL_CLASS_SIZES)


def class_size_regional_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish national, regional and state mean class sizes, tagged by geographic level."""
    return Run(spark, data_dir, output_dir).refine(REGIONAL_CLASS_SIZES)
