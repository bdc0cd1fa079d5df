"""Reader for semicolon-delimited files whose columns and column order vary between files.

Spark's CSV reader applies one schema to all files. This reader resolves the positions of declared
columns from each file's header. LF or CRLF always ends a line, and a double-quoted field may
contain semicolons and escaped (doubled) quotes.

Files are split into line-aligned chunks, with the columns ``source_file``, ``is_head`` and
``content``, so that large files can be parsed in parallel. The header must be in the first chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelspark.functions.cells import trim_whitespace
from panelspark.functions.expressions import array_of, let, to_aliased_columns
from panelspark.operators.joins import broadcast_if_small
from panelspark.operators.keys import require_columns
from panelspark.session import checkpoint, register_pickle_by_value
from panelspark.sources.raw import SEQUENCE, CellParser, table_path

register_pickle_by_value(__name__)

LANDED_TABLE = "arquivos_brutos"
LINES_PER_CHUNK = 2_000
BYTES_PER_CHUNK = 256 << 10

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class FileFormat:
    """Format of one kind of landed file. Headers default to the upper-cased column names."""

    kind: str
    year: str
    cells: Mapping[str, CellParser]
    encoding: str = "UTF-8"
    header_line: int = 1
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def header_names(self) -> list[str]:
        """The expected header names of the declared columns."""
        return [self.headers.get(name, name.upper()) for name in self.cells]


def read_chunks_from_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read landed files of the given kind as chunks, keeping only each file's first delivery."""
    landed_df = spark.read.parquet(table_path(data_dir, LANDED_TABLE))
    require_columns(landed_df, (SEQUENCE, "fonte", "arquivo", "conteudo"), LANDED_TABLE)
    files_df = landed_df.filter(col("fonte") == kind)
    first_sequence_df = (
        files_df.groupBy("arquivo")
        .agg(F.min(SEQUENCE).alias(SEQUENCE))
        .select(SEQUENCE)
    )
    deduplicated_df = files_df.join(
        broadcast_if_small(checkpoint(first_sequence_df)), SEQUENCE, "left_semi"
    )
    return split_into_chunks(
        deduplicated_df.selectExpr("arquivo AS source_file", "conteudo AS content")
    )


def split_into_chunks(files_df: DataFrame, size: int = BYTES_PER_CHUNK) -> DataFrame:
    """Split binary ``content`` after the first line feed following each ``size``-byte boundary."""
    newline_offset = (
        rf"instr(decode(substr(bytes, at + 1, {size}), 'ISO-8859-1'), '\n')"
    )
    chunks_expr = let(
        "transform(ends, (end, i) -> substr(bytes, starts[i] + 1, end - starts[i]))",
        bytes="coalesce(content, X'')",
        ranges=f"sequence({size}, greatest(length(bytes), {size}), {size})",
        gaps=f"transform(ranges, at -> {newline_offset})",
        cuts=f"filter(transform(gaps, (gap, i) -> {size} * (i + 1) + gap), (_, i) -> gaps[i] > 0)",
        starts="array(0) || cuts",
        ends="cuts || array(length(bytes))",
    )
    return (
        files_df.selectExpr(
            "source_file", f"posexplode({chunks_expr}) AS (place, content)"
        )
        .selectExpr("source_file", "place = 0 AS is_head", "content")
        .hint("rebalance")
    )


def _lines_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the consecutive lines of each file split into chunks."""
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False) for c in batch.columns))
    )
    for (file_path, is_first_split), split_rows in groupby(rows, itemgetter(0, 1)):
        for chunk_index, lines in enumerate(
            batched(map(itemgetter(2), split_rows), LINES_PER_CHUNK)
        ):
            chunk = (
                [file_path],
                [bool(is_first_split) and chunk_index == 0],
                [b"\n".join([*lines, b""])],
            )
            yield pa.record_batch(list(chunk), ["source_file", "is_head", "content"])


def read_chunks_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's files as chunks. Handles any file size without a shuffle."""
    lines_df = spark.read.text(
        str(folder), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS starts_file",
        "binary(value) AS line",
    )
    return lines_df.mapInArrow(
        _lines_to_chunks, "source_file string, is_head boolean, content binary"
    )


def _split_fields(line: str) -> str:
    raw_fields = f"regexp_extract_all(concat({line}, ';'), '({_QUOTED_FIELD_PATTERN}|[^;]*);', 1)"
    unquoted = """replace(substr(f, 2, length(f) - 2), '""', '"')"""
    return (
        f"""IF(contains({line}, '"'),"""
        rf" transform({raw_fields}, f -> IF(f RLIKE r'^{_QUOTED_FIELD_PATTERN}\z', {unquoted}, f)),"
        f" split({line}, ';'))"
    )


def _split_lines(file_format: FileFormat, limit: int = -1) -> str:
    if file_format.encoding == "UTF-8":
        decoded = "make_valid_utf8(string(content))"
    else:
        decoded = f"decode(content, '{file_format.encoding}')"
    return rf"split({decoded}, r'\r?\n', {limit})"


def _header_lines(chunks_df: DataFrame, file_format: FileFormat) -> DataFrame:
    line = f"coalesce(get({_split_lines(file_format, file_format.header_line + 1)}, {file_format.header_line - 1}), '')"
    return chunks_df.filter("is_head").selectExpr(
        "source_file", f"{line} AS header_line"
    )


def _with_header(df: DataFrame, file_format: FileFormat) -> DataFrame:
    header_expr = (
        f"transform({_split_fields('header_line')}, h -> {trim_whitespace('h')})"
    )
    return df.selectExpr("*", f"explode(array({header_expr})) AS header").selectExpr(
        "*",
        f"array_except({array_of(file_format.header_names)}, header) AS missing_columns",
    )


def rejected_files(chunks_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the files rejected by header validation, with their missing columns."""
    headers_df = _with_header(_header_lines(chunks_df, file_format), file_format)
    return headers_df.filter("size(missing_columns) > 0").select(
        "source_file", "missing_columns"
    )


def read_rows(chunks_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse data lines into typed rows, dropping those with a null year.

    Undeclared columns are collected in the ``other_columns`` map.
    """
    declared_headers = array_of(file_format.header_names)
    headers_df = broadcast_if_small(checkpoint(_header_lines(chunks_df, file_format)))
    data_lines = f"filter({_split_lines(file_format)}, (_, i) -> NOT is_head OR i >= {file_format.header_line})"
    fields_df = (
        _with_header(chunks_df.join(headers_df, "source_file"), file_format)
        .filter("size(missing_columns) = 0")
        .select(
            "*",
            *to_aliased_columns(
                places=f"transform({declared_headers}, name -> int(array_position(header, name)) - 1)",
                others=f"array_except(header, {declared_headers})",
            ),
        )
        .selectExpr(
            "*",
            f"explode(transform({data_lines}, line -> {_split_fields('line')})) AS fields",
        )
    )
    typed_exprs = (
        f"{parser(f'get(fields, places[{index}])')} AS {name}"
        for index, (name, parser) in enumerate(file_format.cells.items())
    )
    undeclared_values = (
        "transform(others, name -> get(fields, int(array_position(header, name)) - 1))"
    )
    typed_df = fields_df.selectExpr(
        "source_file",
        *typed_exprs,
        f"map_from_arrays(others, {undeclared_values}) AS other_columns",
    )
    return typed_df.filter(f"{file_format.year} IS NOT NULL")
