"""Municipal human development indicators from the latest census that provides them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import (
    comma_number,
    integer,
    municipality_code,
    text,
    title_case,
)
from panelspark.functions.expressions import any_out_of_range
from panelspark.operators.quality import (
    Check,
    covers_years,
    primary_key,
    not_null,
    rule,
)
from panelspark.plans.layers import CODE_CHECK, VALID_CODE_RULE, Run, TablePipeline
from panelspark.sources.raw import RawTable

CENSUS_YEAR = 2010

# Maps each indicator's source column to its published column name.
INDICATORS = {
    "idhm": "idhm",
    "idhm_e": "idhm_educacao",
    "idhm_r": "idhm_renda",
    "idhm_l": "idhm_longevidade",
    "t_analf11a14": "taxa_analfabetismo_11a14",
    "t_analf15a17": "taxa_analfabetismo_15a17",
    "t_analf15m": "taxa_analfabetismo_15mais",
    "t_freq6a14": "taxa_frequencia_6a14",
    "t_freq4a5": "taxa_frequencia_4a5",
    "t_freq0a3": "taxa_frequencia_0a3",
    "e_anosestudo": "expectativa_anos_estudo",
    "t_fundin_todos": "taxa_fundamental_incompleto",
    "rdpc": "renda_per_capita",
    "gini": "indice_gini",
    "theil": "indice_theil",
    "r1040": "razao_10_ricos_40_pobres",
    "pmpob": "percentual_pobres",
    "pind": "percentual_extremamente_pobres",
    "ppob": "percentual_vulneraveis_pobreza",
    "pmpobcri": "percentual_pobres_criancas",
    "pindcri": "percentual_extremamente_pobres_criancas",
    "ppobcri": "percentual_vulneraveis_pobreza_criancas",
    "mort1": "mortalidade_ate_1_ano",
    "mort5": "mortalidade_ate_5_anos",
    "t_ativ1014": "taxa_trabalho_infantil_10a14",
    "t_m10a14cf": "taxa_maes_10a14",
    "t_mulchefefif014": "taxa_maes_chefes_familia",
    "t_fora4a5": "taxa_fora_escola_4a5",
    "t_fora6a14": "taxa_fora_escola_6a14",
    "t_flfund": "taxa_frequencia_liquida_fundamental",
    "t_fundin_todos_mmeio": "taxa_domicilios_vulneraveis_sem_fundamental",
    "t_crifundin_todos": "taxa_criancas_em_domicilios_sem_fundamental",
    "t_agua": "percentual_domicilios_agua",
    "t_luz": "percentual_domicilios_energia",
    "t_dens": "taxa_densidade_domiciliar",
}

_BOUNDED = [
    n for n in INDICATORS.values() if n.startswith(("idhm", "taxa_", "percentual_"))
]
_RANGE_CHECK = rule("value_range", any_out_of_range(_BOUNDED, 0, 100), critical=False)

DEVELOPMENT_INDICATORS = TablePipeline(
    "atlas_desenvolvimento_humano",
    RawTable(
        "atlas_municipios",
        year="ano",
        cells={
            "ano": integer,
            "codmun7": text,
            "municipio": text,
            **dict.fromkeys(INDICATORS, comma_number),
        },
        required=False,
    ),
    columns={
        "id_municipio": municipality_code("codmun7"),
        "nome_municipio": title_case("municipio"),
        **{name: column for column, name in INDICATORS.items()},
    },
    selection=f"ano = {CENSUS_YEAR}",
    silver_rules={},
    gold_rules=VALID_CODE_RULE,
    key=("id_municipio",),
    silver_checks=(
        Check("null_key", "not_null", ("id_municipio",)),
        Check("unique", "unique", ("id_municipio",)),
        Check("code", "regex", CODE_CHECK.columns, CODE_CHECK.value),
        _RANGE_CHECK,
    ),
    gold_checks=(
        *covers_years([CENSUS_YEAR]),
        *primary_key("id_municipio"),
        CODE_CHECK,
        not_null("nome_municipio", critical=False),
        _RANGE_CHECK,
    ),
)


def development_indicators_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish 35 indicators per municipality for 2010, with no fallback to older censuses."""
    return Run(spark, data_dir, output_dir).refine(DEVELOPMENT_INDICATORS)
