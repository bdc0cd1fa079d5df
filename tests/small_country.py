"""Synthetic raw data for four municipalities, small enough to verify every result by hand.

Values sit on the rule boundaries. Literate students score 800 and the others 700.
"""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.plans.census import CATEGORIES
from panelspark.plans.class_sizes import MUNICIPAL_CLASS_SIZES, REGIONAL_CLASS_SIZES
from panelspark.plans.development import DEVELOPMENT_INDICATORS
from panelspark.plans.goals import MUNICIPAL_GOALS, STATE_GOALS
from panelspark.plans.results import MUNICIPAL_RESULTS, STATE_RESULTS
from panelspark.plans.socioeconomic import SOCIOECONOMIC_INDEX
from tests.deliveries import make_student_record, write_students, write_raw_table

A = "3100001"
B = "3100002"
C = "2900001"
D = "2900002"

# (literate, total) student counts. IDs are sequential per state and year, with each
# municipality's literate students first.
STUDENT_COUNTS = {
    2023: {A: (1, 2)},
    2024: {A: (10, 20), B: (3, 5), C: (2, 5)},
    2025: {A: (4, 5), B: (2, 5), D: (9, 10)},
}
INVALID_RECORDS = [
    make_student_record(
        "31-0", score=700, vl_proficiencia_lp=" 700 ", arquivo="2025/late.csv"
    ),
    make_student_record(
        "31-x", in_presenca_lp=0, vl_proficiencia_lp=" - ", in_alfabetizado=0
    ),
    make_student_record("31-y", score=743, in_presenca_lp=0, in_alfabetizado=0),
    make_student_record("31-z", tp_dependencia=4),
    make_student_record("31-w", "20x4", arquivo="2025/late.csv"),
]

_GOAL_COLUMNS = "meta_final_2024 meta_final_2025 pc_avaliados_lp"
TABLES = [
    (
        MUNICIPAL_RESULTS,
        "nu_ano_avaliacao co_uf co_municipio id_tipo_rede pc_aluno_alfabetizado",
        [
            (2023, 31, A, 3, 40),
            (2023, 31, B, 3, 60),
            (2023, 29, C, 3, 30),
            (2024, 31, A, 5, 1),
            (2024, 31, A, 3, 55),
            (2024, 31, A, 3, 99),
            (2024, 31, B, 3, 60),
            (2024, 29, C, 3, 40),
            (2025, 31, A, 3, 75.49),
            (2025, 31, B, 3, 4.985),
        ],
    ),
    (
        MUNICIPAL_GOALS,
        f"ano co_municipio no_tp_rede {_GOAL_COLUMNS} niveis_alfabetizacao_2023 co_nivel_alfabetizacao",
        [
            (2024, A, "MUNICIPAL", 50, "", None, None, 5),
            (2024, A, "municipal", 51, "-", 95, None, 2),
            (2024, B, "MUNICIPAL", None, 0, 80),
            (2024, C, "MUNICIPAL", None, None, 79.9),
            (2024, C, "ESTADUAL", 1, 1, 1),
            (2023, A, "MUNICIPAL", 49, 80.5, 94.9, 0, 4),
            (2023, B, "MUNICIPAL", 60, 65, 80, 3),
            (2023, C, "MUNICIPAL", 45, None, 70, 0),
            ("A footnote",),
        ],
    ),
    (
        STATE_RESULTS,
        "nu_ano_avaliacao co_uf sg_uf id_tipo_rede pc_aluno_alfabetizado",
        [
            (2023, 31, "MG", 5, 45),
            (2024, 31, "MG", 3, 1),
            (2024, 31, "MG", 5, 55),
            (2024, 29, "BA", 5, 35),
            (2025, 31, "MG", 5, 100),
        ],
    ),
    (
        STATE_GOALS,
        f"ano nome_uf sigla_uf rede {_GOAL_COLUMNS}",
        [
            (2023, "Minas", "MG", "PÚBLICA", ">80", "61,5", 90),
            (2023, "Bahia", "ba", "pública", "40.5", "-3"),
            (2023, "Brasil", "BR", "PÚBLICA", 60, "64%"),
        ],
    ),
    (
        MUNICIPAL_CLASS_SIZES,
        "nu_ano_censo co_municipio no_categoria no_dependencia fun_cat_0",
        [
            (2023, A, "Rural", "Municipal", 0),
            (2024, A, "Total", "Municipal", 22.25),
            (2024, B, "Total", "Municipal", -1),
            (2024, B, "TOTAL", "municipal", 22.35),
            (2024, C, "Total", "Estadual", 20),
            (2024, C, "Total", "Estadual", 30),
            (2025, A, "Total", "Privada", "--"),
        ],
    ),
    (
        REGIONAL_CLASS_SIZES,
        "nu_ano_censo unidgeo no_categoria no_dependencia",
        [
            (2024, name, "Total", "Total")
            for name in ("BRASIL", "Centro Oeste", "norte")
        ],
    ),
    (
        SOCIOECONOMIC_INDEX,
        "ano codigo_ente sigla_uf valor_nse ponderador_nse",
        [
            (2023, 31, "MG", 50, 1),
            (2024, 31, "mg", 50.0000005, 0.95),
            (2024, f"{A}.0", "MG", 100, 1.05),
            (2024, B, "MG", 50, 1.051),
            (2024, 100, "MG", 50, 1),
            (2025, 99, "ZZ", 0, None),
        ],
    ),
    (
        DEVELOPMENT_INDICATORS,
        "ano codmun7 idhm gini municipio",
        [
            (2010, A, "0,7", "0,5", "SÃO JOSÉ-D'OESTE"),
            (2010, B, "0,8", "0,4"),
            (2010, C, "0,6", "0.6"),
            (2000, D, "0,5", "0,5"),
        ],
    ),
]

# One (series, year, values by category) tuple per response. The last response is truncated JSON.
SERIES = [
    ("populacao", 2024, {"": {A: "5000", B: "1000", C: "4999.4", D: "1000"}}),
    ("populacao", 2025, {"": {A: "6500", B: "1301", C: "...", D: "699"}}),
    ("area", 2022, {"": {A: "10.0005", B: "2", C: "1"}}),
    ("renda_mediana", 2022, {"": {A: "1000", B: "900"}}),
    ("renda_media", 2022, {"": {A: "1000", B: "800"}}),
    (
        "esgoto",
        2022,
        {c: {A: n} for c, n in zip(CATEGORIES["esgoto"], "50 20 15 5 10".split())},
    ),
    (
        "situacao",
        2022,
        {
            "Total": {A: "100", B: "10"},
            "Urbana isolada": {A: "1"},
            "URBANA": {A: "75", B: "9"},
            "Rural": {A: "25", B: "-"},
        },
    ),
    ("situacao", 2022, {"Rural remota": {C: "3"}}),
    ("populacao", 2025, None),
]


def _make_student_records() -> list[dict]:
    records, next_ids = [], Counter()
    for year, municipalities in STUDENT_COUNTS.items():
        for code, (literate, total) in municipalities.items():
            state = code[:2]
            fields = {
                "co_uf": state,
                "co_municipio": code,
                "tp_dependencia": 2 if code == C else 3,
            }
            for i in range(total):
                student_id = f"{state}-{next_ids[year, state]}"
                score = 700 + 100 * (i < literate)
                records.append(make_student_record(student_id, year, score, **fields))
                next_ids[year, state] += 1
    return [
        row | {"id_escola": row["co_municipio"]} for row in records + INVALID_RECORDS
    ]


def _make_response(year: int, categories: dict | None) -> str:
    def make_series_entry(code: str, value: str) -> dict:
        location = {"id": code, "nivel": {"id": "N6"}, "nome": f"Vila - {code} - mg"}
        return {"localidade": location, "serie": {year: value}}

    if categories is None:
        return '[{"id": "1", "vari'
    results = [
        {
            "classificacoes": (
                [{"id": "1", "nome": "Kind", "categoria": {i: name}}] if name else []
            ),
            "series": [make_series_entry(*item) for item in values.items()],
        }
        for i, (name, values) in enumerate(categories.items())
    ]
    return json.dumps([{"id": "1", "variavel": "Figure", "resultados": results}])


def write_series(folder: Path, series: list[tuple]) -> str:
    """Write only the IBGE responses table and return the folder path."""
    rows = [
        {
            "linha": line,
            "entidade": name,
            "ano": year,
            "corpo": _make_response(year, categories),
        }
        for line, (name, year, categories) in enumerate(series, start=1)
    ]
    types = {
        "linha": pa.int64(),
        "entidade": pa.string(),
        "ano": pa.int32(),
        "corpo": pa.string(),
    }
    folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(types)), folder / "ibge_respostas.parquet"
    )
    return str(folder)


def write_country(folder: Path) -> str:
    """Write all raw tables and return the folder path."""
    write_students(folder, _make_student_records())
    for source, columns, rows in TABLES:
        write_raw_table(
            folder, source.raw, [dict(zip(columns.split(), row)) for row in rows]
        )
    return write_series(folder, SERIES)
