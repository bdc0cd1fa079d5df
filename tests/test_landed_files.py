"""Tests for ingesting delimited files and JSON responses. The malformed files are synthetic."""

import csv
import json
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from panelspark.functions import cells
from panelspark.plans import landed_files
from panelspark.plans.landed_files import STUDENT_FILES
from panelspark.session import literal_frame
from panelspark.sources import delimited, series
from panelspark.sources.warehouse import Warehouse
from tests import test_cells

FILES_SCHEMA = "source_file string, content binary"
LAYOUT = delimited.FileFormat("any", "ano", {"ano": cells.integer, "nome": cells.text})


def parse_expected_rows(path, content, layout):
    lines = re.split("\r?\n", content.decode(layout.encoding, "replace"))[
        layout.header_line - 1 :
    ]
    header, *rows = [next(csv.reader([line], delimiter=";"), []) for line in lines] or [
        []
    ]
    header = [test_cells.text(name) for name in header]
    if set(layout.header_names) <= set(header):
        parsers = [
            getattr(test_cells, parser.__name__) for parser in layout.cells.values()
        ]
        for row in rows:
            fields = [
                (row + [None] * len(header))[header.index(n)]
                for n in layout.header_names
            ]
            parsed = [
                parse(field) for parse, field in zip(parsers, fields, strict=True)
            ]
            if parsed[0] is not None:
                yield path, *parsed


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (landed_files.student_files_to_bronze, STUDENT_FILES),
        (landed_files.indicator_files_to_bronze, landed_files.INDICATOR_FILES),
        (landed_files.class_size_sheets_to_bronze, landed_files.CLASS_SIZE_SHEETS),
    ],
)
def test_ingested_rows_match_reference_parser(spark, delivery, job, layout):
    landed = pq.read_table(f"{delivery}/arquivos_brutos.parquet").sort_by(
        [("linha", "descending")]
    )
    files = {
        f["arquivo"]: f["conteudo"]
        for f in landed.to_pylist()
        if f["fonte"] == layout.kind
    }
    expected = Counter(
        row for file in files.items() for row in parse_expected_rows(*file, layout)
    )
    assert expected
    assert Counter(map(tuple, job(spark, delivery).collect())) == expected


def test_each_file_is_parsed_with_its_own_header(spark):
    contents = {
        "swapped": ' NOME ;"ANO";NOME;EXTRA\r\n"a;""b""";2024;x;y;surplus\r\n\r\nnote\r\n',
        "short": "ANO;NOME\n2025",
        "commas": "ANO,NOME\n2024,c\n",
        "lower": "ano;NOME\n2024;d\n",
        "empty": "",
    }
    encoded = ((name, content.encode()) for name, content in contents.items())
    chunks = delimited.split_into_chunks(literal_frame(spark, encoded, FILES_SCHEMA))
    assert sorted(map(tuple, delimited.read_rows(chunks, LAYOUT).collect())) == [
        ("short", 2025, None, {}),
        ("swapped", 2024, 'a;"b"', {"EXTRA": "y"}),
    ]
    assert dict(delimited.rejected_files(chunks, LAYOUT).collect()) == {
        "commas": ["ANO", "NOME"],
        "lower": ["ANO"],
        "empty": ["ANO", "NOME"],
    }


LAYOUT_WITH_TITLE = replace(LAYOUT, encoding="ISO-8859-1", header_line=2)
MANY_ROWS = [(line, "São" * (1_000 if line == 77 else 1)) for line in range(20_000)]
# The title line is identical to the first data row, and one line exceeds the chunk size.
MANY_LINES = "\r\n".join(
    ["São;0", "NOME;ANO", *(f"{name};{n}" for n, name in MANY_ROWS)]
)


def test_chunking_preserves_every_row(spark):
    files = literal_frame(spark, [("long", MANY_LINES.encode("latin-1"))], FILES_SCHEMA)
    chunks = delimited.split_into_chunks(files, size=1_000)
    assert chunks.count() > 100
    assert (
        sorted(
            delimited.read_rows(chunks, LAYOUT_WITH_TITLE)
            .select("ano", "nome")
            .collect()
        )
        == MANY_ROWS
    )


def test_single_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_bytes(MANY_LINES.encode("latin-1"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    df = delimited.read_rows(
        delimited.read_chunks_from_folder(session, tmp_path), LAYOUT_WITH_TITLE
    )
    actual = df.selectExpr("ano", "nome", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in actual) == MANY_ROWS
    assert len({row.task for row in actual}) > 3


def test_folder_with_missing_year_is_read_but_not_published(spark, tmp_path, caplog):
    line = "2024;31;MG;1;2;9;3;3100001;São João;0;1;4;1.0;750.5;1"
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "good.csv").write_text(
        f"{';'.join(STUDENT_FILES.header_names)}\n{line}", "latin-1"
    )
    (folder / "bad.csv").write_text("ID_ALUNO\n1")
    bronze_df = landed_files.student_files_to_bronze(
        spark, "", tmp_path / "out", folder
    )

    assert [
        (row.no_municipio, row.vl_proficiencia_lp) for row in bronze_df.collect()
    ] == [("São João", 750.5)]
    warehouse = Warehouse(spark, tmp_path / "out")
    assert not warehouse.table("bronze", "arquivos_aluno").exists()
    (rejected,) = warehouse.table("quarantine", "arquivos_aluno").read().collect()
    assert (
        rejected.source_file.endswith("bad.csv") and len(rejected.missing_columns) == 14
    )
    assert "absent_with_score has 1 violations" in caplog.text


def make_response(values, categories=({"1": "Total"},)):
    location = {"id": "3100001", "nivel": {"id": "N6"}, "nome": "Vila - MG"}
    result = {
        "classificacoes": [
            {"id": "7", "nome": "Kind", "categoria": c} for c in categories
        ],
        "series": [{"localidade": location, "serie": value} for value in values],
    }
    return json.dumps([{"id": "93", "variavel": "People", "resultados": [result]}])


def make_responses_df(spark, bodies):
    rows = ((line, "situacao", 2022, body) for line, body in enumerate(bodies))
    return literal_frame(
        spark, rows, "linha long, entidade string, ano int, corpo string"
    )


def test_dash_parses_as_zero_and_other_placeholders_as_null(spark):
    values = [
        {"2022": " - "},
        {"2010": "4"},
        {"2022": "..."},
        {"2022": "X"},
        {"2022": "1.5"},
    ]
    body = make_response(values, [{"1": "Total"}, {"2": "Rural"}])
    rows = series.flatten_responses(make_responses_df(spark, [body])).collect()
    assert {row.posicao: row.vl_medida for row in rows} == {
        1: 0,
        3: None,
        4: None,
        5: 1.5,
    }
    assert {(row.co_categoria, row.no_categoria) for row in rows} == {
        ("1 | 2", "Total | Rural")
    }


def test_invalid_response_is_rejected_entirely(spark):
    valid_body = make_response([{"2022": "1"}])
    reason_by_body = {
        valid_body[:-9]: "malformed",
        valid_body + "]": "malformed",
        valid_body[1:-1]: "malformed",
        '{"erro": "busy"}': "malformed",
        "[]": "empty",
        make_response([{"2022": "1"}, None]): "missing_keys",
        make_response(
            [{"2022": "1"}], [{"1": "Total", "2": "Rural"}]
        ): "ambiguous_category",
        make_response([{"2010": "1"}]): "year_absent",
    }
    responses_df = make_responses_df(spark, reason_by_body)
    assert series.flatten_responses(responses_df).isEmpty()
    rejected = sorted(series.rejected_responses(responses_df).collect())
    assert [row.reason for row in rejected] == list(reason_by_body.values())
