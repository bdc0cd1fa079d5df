"""Socio-economic index used to weight school funding, per state and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from panelspark.functions.cells import (
    STATE_ABBREVIATION_PATTERN,
    integer,
    matches,
    number,
    text,
)
from panelspark.functions.expressions import bin_by_lower_bound, is_in, any_out_of_range
from panelspark.operators.quality import (
    Check,
    covers_years,
    has_format,
    in_range,
    primary_key,
    rule,
)
from panelspark.plans.layers import Run, TablePipeline
from panelspark.sources.raw import SEQUENCE, RawTable

EDITIONS = (2024, 2025)
WEIGHT_RANGE = (0.95, 1.05)
# Lower bound of the code range for each entity type.
ENTITY_KINDS = {"uf": float("-inf"), "outro": 100, "municipio": 1_000_000}

_KEY = ("ano", "codigo_ente")
_MEASURES = ("valor_nse", "ponderador_nse")
_WEIGHT_OUT_OF_RANGE = any_out_of_range(["ponderador_nse"], *WEIGHT_RANGE)
_CODE_CHECK = rule("code", "tipo_ente = 'outro'", guards_key=True)


def _round_measures(winners: DataFrame) -> DataFrame:
    return winners.drop(SEQUENCE).withColumns(
        {name: bround(name, 6) for name in _MEASURES}
    )


SOCIOECONOMIC_INDEX = TablePipeline(
    "nse_entes_federados",
    RawTable(
        "nse_entes",
        year="ano",
        cells={
            **dict.fromkeys(_KEY, integer),
            "nome_ente": text,
            "sigla_uf": text,
            **dict.fromkeys(_MEASURES, number),
        },
    ),
    columns={
        "codigo_ente": "codigo_ente",
        "tipo_ente": bin_by_lower_bound("codigo_ente", ENTITY_KINDS),
        "nome_ente": "nome_ente",
        "sigla_uf": "upper(sigla_uf)",
        "valor_nse": "valor_nse",
        "ponderador_nse": "ponderador_nse",
    },
    silver_rules={"year_out_of_range": is_in("ano", EDITIONS)},
    gold_rules={
        "missing_code": "codigo_ente IS NOT NULL",
        "outro": "tipo_ente <> 'outro'",
        "invalid_state": matches("sigla_uf", STATE_ABBREVIATION_PATTERN),
        "weight_out_of_range": f"{_WEIGHT_OUT_OF_RANGE} IS NOT TRUE",
    },
    key=_KEY,
    finish=_round_measures,
    silver_checks=(
        Check("null_key", "not_null", _KEY),
        Check("unique", "unique", _KEY),
        _CODE_CHECK,
        rule("weight_range", _WEIGHT_OUT_OF_RANGE),
        rule("value_range", any_out_of_range(["valor_nse"], 0, 100), critical=False),
    ),
    gold_checks=(
        *covers_years(EDITIONS),
        *primary_key(*_KEY),
        _CODE_CHECK,
        has_format("sigla_uf", STATE_ABBREVIATION_PATTERN),
        in_range("ponderador_nse", *WEIGHT_RANGE, critical=True),
        in_range("valor_nse", 0, 100),
    ),
)


def socioeconomic_index_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the index and its weight per edition. Years without an edition have no rows."""
    return Run(spark, data_dir, output_dir).refine(SOCIOECONOMIC_INDEX)
