"""Flatten saved JSON responses from the IBGE statistics API to one row per observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.cells import folded, number, text, trim_whitespace
from panelspark.functions.expressions import let, to_aliased_columns, is_in
from panelspark.operators.keys import require_columns
from panelspark.sources.raw import SEQUENCE, table_path

RESPONSES_TABLE = "ibge_respostas"
REQUEST_COLUMNS = (SEQUENCE, "entidade", "ano")

# The API returns a dash for a measured zero and one of the null markers for an unavailable value.
ZERO_MARKER = "-"
NULL_MARKERS = ("...", "..", "X", "")

RESPONSE_SCHEMA = """array<struct<
    id: string, variavel: string, unidade: string,
    resultados: array<struct<
        classificacoes: array<struct<id: string, nome: string, categoria: map<string, string>>>,
        series: array<struct<
            localidade: struct<id: string, nivel: struct<id: string>, nome: string>,
            serie: map<string, string>>>>>>>"""

# from_json accepts a single object as an array and ignores trailing text. Wrapping the body in an
# envelope object turns both cases into parse errors.
_PARSED = f"""from_json(
    concat('{{"body":', corpo, ',"complete":true}}'),
    'body {RESPONSE_SCHEMA}, complete boolean, corrupt string',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'corrupt'))"""

_REJECTION_REASON = """CASE
    WHEN parsed.corrupt IS NOT NULL OR parsed.complete IS NOT TRUE OR parsed.body IS NULL
        THEN 'malformed'
    WHEN size(parsed.body) = 0 THEN 'empty'
    WHEN exists(parsed.body, v -> v.id IS NULL OR v.variavel IS NULL OR v.resultados IS NULL
        OR exists(v.resultados, r -> r.series IS NULL
            OR exists(r.series, s -> s.localidade IS NULL OR s.serie IS NULL)))
        THEN 'missing_keys'
    WHEN exists(parsed.body, v -> exists(v.resultados, r -> exists(r.classificacoes,
        c -> c.categoria IS NULL OR size(c.categoria) <> 1)))
        THEN 'ambiguous_category'
END"""

# One block per variable and combination of categories, with the series of all its localities.
_BLOCKS = """flatten(transform(parsed.body, v -> transform(v.resultados, r -> named_struct(
    'id', v.id, 'variavel', v.variavel, 'unidade', v.unidade,
    'classificacoes', r.classificacoes, 'series', r.series))))"""
_HAS_YEAR = "map_contains_key(s.serie, string(ano))"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved responses, each with its requested series and year."""
    responses = spark.read.parquet(table_path(data_dir, RESPONSES_TABLE))
    require_columns(responses, (*REQUEST_COLUMNS, "corpo"), RESPONSES_TABLE)
    return responses


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that produce no rows, with the rejection ``reason``."""
    has_year = f"exists({_BLOCKS}, b -> exists(b.series, s -> {_HAS_YEAR}))"
    reason = let(
        f"coalesce({_REJECTION_REASON}, IF({has_year}, NULL, 'year_absent'))",
        parsed=_PARSED,
    )
    return responses.selectExpr(
        *REQUEST_COLUMNS, f"explode(array_compact(array({reason}))) AS reason"
    )


def _concat_classifications(field_expr: str) -> str:
    return f"nullif(array_join(transform(block.classificacoes, c -> {text(field_expr)}), ' | '), '')"


def _labelled_blocks(responses: DataFrame) -> DataFrame:
    """Explode valid responses into blocks, with each block's series offset in ``before``."""
    valid_blocks = let(
        f"IF({_REJECTION_REASON} IS NULL, {_BLOCKS}, NULL)", parsed=_PARSED
    )
    offset = "aggregate(slice(blocks, 1, i), 0, (n, b) -> n + size(b.series))"
    with_offsets = let(
        f"transform(blocks, (own, i) -> struct(own, {offset}))", blocks=valid_blocks
    )
    return responses.selectExpr(
        *REQUEST_COLUMNS, f"inline({with_offsets}) AS (block, before)"
    ).select(
        *REQUEST_COLUMNS,
        "before",
        "block.series",
        *to_aliased_columns(
            co_variavel=text("block.id"),
            no_variavel=text("block.variavel"),
            no_unidade=text("block.unidade"),
            co_classificacao=_concat_classifications("c.id"),
            no_classificacao=_concat_classifications("c.nome"),
            co_categoria=_concat_classifications("map_keys(c.categoria)[0]"),
            no_categoria=_concat_classifications("map_values(c.categoria)[0]"),
        ),
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten valid responses to one row per locality and category that has the requested year.

    ``category`` is the category name, case-folded and stripped of accents. ``special_value``
    preserves any marker that the API returned instead of a number.
    """
    blocks = _labelled_blocks(responses)
    label_columns = [name for name in blocks.columns if name.startswith(("co_", "no_"))]
    observations = (
        blocks.select("*", *to_aliased_columns(category=folded("no_categoria")))
        .selectExpr("*", "posexplode_outer(series) AS (place, s)")
        .filter(_HAS_YEAR)
        .select(
            "*",
            *to_aliased_columns(
                value=trim_whitespace("try_element_at(s.serie, string(ano))")
            ),
        )
    )
    return observations.select(
        SEQUENCE,
        *to_aliased_columns(
            posicao="before + place + 1",
            entidade="entidade",
            ano="ano",
            co_localidade=text("s.localidade.id"),
            no_localidade=text("s.localidade.nome"),
            co_nivel=text("s.localidade.nivel.id"),
        ),
        *label_columns,
        *to_aliased_columns(
            vl_medida=f"IF(value = '{ZERO_MARKER}', 0D, {number('value')})",
            category="category",
            special_value=f"IF({is_in('value', (ZERO_MARKER, *NULL_MARKERS))}, value, NULL)",
        ),
    )
