"""Raw table builders for tests. All rows and injected errors are synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.plans.students import RECORDS
from panelspark.sources.raw import RawTable

STRING_CELL_TABLES = (
    "ts_aluno",
    "ts_municipio",
    "ts_estado",
    "metas_municipios",
    "metas_ufs",
    "atu_municipios",
    "atu_ufs",
    "nse_entes",
    "atlas_municipios",
)
DIRTY_VALUES = (
    None,
    "",
    " - ",
    "NaN",
    "12d",
    "61,5",
    "--",
    "1e999",
    "-3",
    "0",
    "2.0",
    ">80",
    "1.5",
    "99",
)


def _corrupt_row(row: dict, rng: random.Random) -> None:
    for name, value in row.items():
        if isinstance(value, str) and name != "arquivo" and rng.random() < 0.01:
            row[name] = rng.choice(
                (
                    *DIRTY_VALUES,
                    f"\t{value}\N{NO-BREAK SPACE}",
                    f"{value}\n",
                    value.lower(),
                )
            )


def write_corrupted_copy(source: Path, target: Path) -> None:
    """Write a shuffled copy of a dataset with dirty values, duplicate keys and municipality skew."""
    rng = random.Random(7)
    for name in (*STRING_CELL_TABLES, "ibge_respostas", "arquivos_brutos"):
        table = pq.read_table(source / f"{name}.parquet")
        rows = list({row["linha"]: row for row in table.to_pylist()}.values())
        duplicates = rng.sample(rows, len(rows) // 25)
        rows += [
            {**row, "linha": -row_number}
            for row_number, row in enumerate(duplicates, start=1)
        ]
        if name == "ts_aluno":
            hot_key = {column: rows[0][column] for column in ("co_uf", "co_municipio")}
            for row in rng.sample(rows, len(rows) // 3):
                row.update(hot_key)
        if name in STRING_CELL_TABLES:
            for row in rows:
                _corrupt_row(row, rng)
        if name == "ts_aluno":
            rows += rng.sample(rows, 500) + [rows[1]] * 2_000
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_raw_file(path: Path, raw_table: RawTable, rows: Sequence[Mapping]) -> None:
    """Write one file of a raw table. Omitted columns are null, and rows are numbered in order."""
    types = {"linha": pa.int64(), "enviado_em": pa.timestamp("us", "UTC")}
    schema = pa.schema(
        (name, types.get(name, pa.string()))
        for name in (*raw_table.lineage, *raw_table.cells)
    )
    records = [
        {"linha": row_number}
        | {c: v if c in types or v is None else str(v) for c, v in row.items()}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_raw_table(folder: Path, raw_table: RawTable, rows: Sequence[Mapping]) -> str:
    """Write a whole raw table and return the folder."""
    write_raw_file(folder / f"{raw_table.name}.parquet", raw_table, rows)
    return str(folder)


def make_student_record(
    student_id: str, year: int = 2024, score: float = 800, **cells
) -> dict:
    """Build a student record that is valid for gold by default. ``cells`` overrides its fields."""
    return {
        "nu_ano_avaliacao": year,
        "co_uf": 31,
        "id_aluno": student_id,
        "id_escola": "1",
        "tp_dependencia": 3,
        "co_municipio": "3100001",
        "in_presenca_lp": 1,
        "vl_proficiencia_lp": score,
        "in_alfabetizado": int(score >= 743),
        "arquivo": f"{year}/students.csv",
        **cells,
    }


def write_students(folder: Path, records: Sequence[Mapping]) -> str:
    return write_raw_table(folder, RECORDS, records)
