"""Transform saved statistics service responses into one wide row per municipality."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from panelspark.functions.cells import (
    STATE_ABBREVIATION_PATTERN,
    folded,
    matches,
    municipality_code,
    trim_whitespace,
)
from panelspark.functions.expressions import (
    literal,
    to_aliased_columns,
    is_in,
    ratio,
    state_of,
)
from panelspark.operators.keys import filter_valid_rows
from panelspark.operators.quality import Check, covers_years, primary_key
from panelspark.plans.layers import VALID_CODE_RULE, Run
from panelspark.session import checkpoint, run_concurrently, map_concurrently
from panelspark.sources import series as responses
from panelspark.sources.raw import SEQUENCE
from panelspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CENSUS_YEAR = 2022
ESTIMATE_YEARS = (2024, 2025)
ESTIMATES = "populacao"

# Census series with one value per municipality, mapped to their output columns.
SINGLE_VALUE_SERIES = {
    "area": "area_km2",
    "renda_mediana": "renda_domiciliar_per_capita_mediana",
    "renda_media": "renda_domiciliar_per_capita_media",
}
# Census series of population and household counts, with the output column for each category.
CATEGORIES = {
    "situacao": {
        "Total": "pop_total_censo",
        "Urbana": "pop_urbana_censo",
        "Rural": "pop_rural_censo",
    },
    "esgoto": {
        "Total": "dom_total_censo",
        "Rede geral, rede pluvial ou fossa ligada à rede": "dom_esgoto_adequado_censo",
        "Rede geral ou pluvial": "dom_rede_geral_censo",
        "Fossa séptica ou fossa filtro ligada à rede": "dom_fossa_ligada_censo",
        "Não tinham banheiro nem sanitário": "dom_sem_banheiro_censo",
    },
}
SERIES_YEARS = {
    ESTIMATES: ESTIMATE_YEARS,
    **dict.fromkeys((*SINGLE_VALUE_SERIES, *CATEGORIES), (CENSUS_YEAR,)),
}
COUNT_COLUMNS = [
    column for categories in CATEGORIES.values() for column in categories.values()
]
INCOME_COLUMNS = [
    SINGLE_VALUE_SERIES["renda_mediana"],
    SINGLE_VALUE_SERIES["renda_media"],
]
SHARES = {
    "pct_populacao_rural": ratio(
        "pop_rural_censo", "pop_urbana_censo + pop_rural_censo"
    ),
    "pct_esgoto_adequado": ratio(
        "dom_esgoto_adequado_censo", "dom_total_censo - dom_sem_banheiro_censo"
    ),
}
# Income is right-skewed, so a mean below the median in more than this percentage of
# municipalities suggests that the two columns are swapped.
MAX_SWAPPED_INCOME_PCT = 10


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten all valid responses without writing any output."""
    return responses.flatten_responses(responses.read_responses(spark, data_dir))


def _target_column() -> str:
    """Build a SQL expression mapping series, year and normalised category to a pivot column."""
    branches = [
        f"WHEN entidade = '{ESTIMATES}' AND {is_in('ano', ESTIMATE_YEARS)}"
        f" THEN concat('{ESTIMATES}_', ano)",
        f"WHEN ano <> {CENSUS_YEAR} THEN NULL",
        *(
            f"WHEN entidade = '{name}' THEN '{column}'"
            for name, column in SINGLE_VALUE_SERIES.items()
        ),
        *(
            f"WHEN entidade = '{name}' AND category = {folded(literal(category))} THEN '{column}'"
            for name, categories in CATEGORIES.items()
            for category, column in categories.items()
        ),
    ]
    return f"CASE {' '.join(branches)} END"


def first_municipal_values(series_df: DataFrame) -> DataFrame:
    """Deduplicate observations by municipality and target column.

    ``first`` holds the first observation, even if its value is null, and ``figures`` holds the
    observation count.
    """
    mapped_df = series_df.select(
        "*",
        *to_aliased_columns(
            id_municipio=municipality_code("co_localidade"), target=_target_column()
        ),
    )
    rules = {
        "other_level": "co_nivel = 'N6'",
        "undeclared": "target IS NOT NULL",
        **VALID_CODE_RULE,
    }
    observation = "named_struct('value', vl_medida, 'place', no_localidade)"
    return (
        filter_valid_rows(mapped_df, rules)
        .groupBy("id_municipio", "entidade", "target")
        .agg(
            *to_aliased_columns(
                first=f"min_by({observation}, struct({SEQUENCE}, posicao))",
                figures="count(*)",
            )
        )
    )


def pivot_municipal_values(values_df: DataFrame) -> DataFrame:
    """Pivot to one row per municipality with its census values and shares.

    ``census`` and ``populacao_<year>`` hold the municipality's observation from the census area
    series and from that year's estimate, or null if it is absent from that source.
    """
    presence_cols = {"census": SINGLE_VALUE_SERIES["area"]} | {
        f"{ESTIMATES}_{year}": f"{ESTIMATES}_{year}" for year in ESTIMATE_YEARS
    }
    value_cols = (*SINGLE_VALUE_SERIES.values(), *COUNT_COLUMNS)
    wide_df = values_df.groupBy("id_municipio").agg(
        *to_aliased_columns(
            **{
                name: f"max(IF(target = '{c}', first, NULL))"
                for name, c in presence_cols.items()
            }
        ),
        *to_aliased_columns(
            **{
                name: f"max(IF(target = '{name}', first.value, NULL))"
                for name in value_cols
            }
        ),
    )
    return wide_df.select(
        "*",
        *to_aliased_columns(
            **{name: f"bround({expr}, 6)" for name, expr in SHARES.items()}
        ),
    )


def parse_place_name(place_col: str) -> dict[str, str]:
    """Build SQL expressions that parse 'Name - XX' into municipality name and state.

    Names without a state suffix are left unchanged.
    """
    suffix = f"substring_index({place_col}, ' - ', -1)"
    state = f"upper({trim_whitespace(suffix)})"
    has_state_suffix = (
        f"contains({place_col}, ' - ') AND {matches(state, STATE_ABBREVIATION_PATTERN)}"
    )
    municipality_name = trim_whitespace(
        f"left({place_col}, length({place_col}) - length({suffix}) - 3)"
    )
    return {
        "nome_municipio": f"IF({has_state_suffix}, {municipality_name}, {place_col})",
        "id_uf": state_of(),
        "sigla_uf": f"IF({has_state_suffix}, {state}, NULL)",
    }


def census_structure(wide_df: DataFrame) -> DataFrame:
    """Select the census columns for municipalities present in the census."""
    place_cols = to_aliased_columns(**parse_place_name("census.place"))
    return wide_df.filter("census IS NOT NULL").select(
        "id_municipio",
        *place_cols,
        "area_km2",
        *COUNT_COLUMNS,
        *SHARES,
        *INCOME_COLUMNS,
    )


def check_identities(structure_df: DataFrame) -> DataFrame:
    """Run cross-column consistency checks and return ``violations`` and ``status`` for each."""
    median_income, mean_income = INCOME_COLUMNS
    violation_conditions = {
        "situation": ("pop_urbana_censo + pop_rural_censo", "<>", "pop_total_censo"),
        "sewage": (
            "dom_rede_geral_censo + dom_fossa_ligada_censo",
            "<>",
            "dom_esgoto_adequado_censo",
        ),
        "income": (mean_income, "<", median_income),
    }
    summary_structs = ", ".join(
        f"struct('{name}' AS check_name, count({left} - {right}) AS comparable,"
        f" count(*) - count({left} - {right}) AS not_comparable,"
        f" count_if({left} {operator} {right}) AS violations,"
        f" max(IF({left} {operator} {right}, abs({left} - {right}), NULL)) AS largest_gap)"
        for name, (left, operator, right) in violation_conditions.items()
    )
    status = f"""CASE
        WHEN comparable = 0 THEN 'WARN'
        WHEN check_name <> 'income' THEN IF(violations > 0, 'WARN', 'OK')
        ELSE IF(100 * violations > {MAX_SWAPPED_INCOME_PCT} * comparable, 'ERROR', 'OK')
    END"""
    results_df = structure_df.agg(
        *to_aliased_columns(checks=f"array({summary_structs})")
    ).selectExpr("inline(checks)")
    return results_df.select("*", *to_aliased_columns(status=status))


def report_received_categories(warehouse: Warehouse, series_df: DataFrame) -> None:
    """Report the category names received, to help identify categories renamed upstream."""
    grouped_by_category = series_df.filter(is_in("entidade", CATEGORIES)).groupBy(
        "entidade", "no_categoria"
    )
    warehouse.report("census_categories_received", grouped_by_category.count())


def write_census_structure(
    run: Run, series_df: DataFrame, values_df: DataFrame
) -> DataFrame:
    """Publish the census structure, unless an expected category is missing from all responses."""
    duplicate_counts = (
        values_df.groupBy("entidade", "target").agg(F.sum(col("figures") - 1)).collect()
    )
    for name in SERIES_YEARS:
        if num_duplicates := sum(
            count for entity, _, count in duplicate_counts if entity == name
        ):
            log.warning(
                "the series %s repeats %d cells; the first of each counts",
                name,
                num_duplicates,
            )

    structure_df = census_structure(pivot_municipal_values(values_df))
    if missing_cols := sorted(
        set(COUNT_COLUMNS) - {target for _, target, _ in duplicate_counts}
    ):
        report_received_categories(run.warehouse, series_df)
        log.error(
            "no category fills %s; see the report census_categories_received",
            missing_cols,
        )
        run.blocked.append("estrutura_censo")
        return structure_df
    checks = (Check("min_count", "min_count", value=1), *primary_key("id_municipio"))
    return run.publish_checked(
        "silver", "estrutura_censo", structure_df, checks, year=None
    )


def series_responses_to_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the service's responses into one long table, distinguishing zero from missing.

    Each series gets its own bronze table, published only if all its expected years are present.
    """
    run = Run(spark, data_dir, output_dir)
    responses_df = responses.read_responses(spark, data_dir)
    series_df, _ = run_concurrently(
        lambda: checkpoint(responses.flatten_responses(responses_df)),
        lambda: run.warehouse.quarantine(
            "series", responses.rejected_responses(responses_df)
        ),
    )
    special_value_groups = series_df.filter("special_value IS NOT NULL").groupBy(
        "entidade", "ano", "special_value"
    )
    run.warehouse.report("series_special_values", special_value_groups.count())

    bronze_df = series_df.drop("category", "special_value")

    def publish_series(name: str) -> None:
        df = bronze_df.filter(col("entidade") == name)
        run.publish_checked(
            "bronze", f"serie_{name}", df, covers_years(SERIES_YEARS[name])
        )

    map_concurrently(publish_series, SERIES_YEARS)
    return bronze_df


def census_structure_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish area, census counts, rural and sewage shares and incomes per municipality."""
    series_df = load_series(spark, data_dir)
    run = Run(spark, data_dir, output_dir)
    return write_census_structure(
        run, series_df, checkpoint(first_municipal_values(series_df))
    )


def category_name_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each expected census category to its published ID in every response.

    A prefix match may refer to a narrower category, so it is marked 'prefix' and logged as a
    warning. Candidates are reported for unmatched categories.
    """
    warehouse = Warehouse(spark, output_dir)
    candidates_df = checkpoint(
        load_series(spark, data_dir)
        .filter(is_in("entidade", CATEGORIES))
        .groupBy(SEQUENCE, "entidade", "co_categoria", "no_categoria")
        .agg(F.min("posicao").alias("posicao"))
    )
    expected_categories = reduce(
        coalesce,
        (when(col("entidade") == name, lit(list(c))) for name, c in CATEGORIES.items()),
    )
    best_match = (
        "min(IF(startswith(found, wanted),"
        " struct(found <> wanted AS partial, posicao, co_categoria, no_categoria), NULL))"
    )
    matches_df = (
        candidates_df.select("*", *to_aliased_columns(found=folded("no_categoria")))
        .withColumn("declared", explode(expected_categories))
        .select("*", *to_aliased_columns(wanted=folded("declared")))
        .groupBy(SEQUENCE, "entidade", "declared")
        .agg(*to_aliased_columns(best=best_match))
        .selectExpr(
            SEQUENCE,
            "entidade",
            "declared",
            "CASE best.partial WHEN false THEN 'exact' WHEN true THEN 'prefix' ELSE 'none' END"
            " AS match_type",
            "best.co_categoria",
            "best.no_categoria",
        )
    )
    resolved_df = warehouse.report("category_names", matches_df)

    if prefix_match_count := resolved_df.filter("match_type = 'prefix'").count():
        log.warning(
            "%d categories match by prefix only; check that they mean the same",
            prefix_match_count,
        )
    unmatched_df = resolved_df.filter("match_type = 'none'").select(
        SEQUENCE, "declared"
    )
    warehouse.report("category_candidates", unmatched_df.join(candidates_df, SEQUENCE))
    return resolved_df
