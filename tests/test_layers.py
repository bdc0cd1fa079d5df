"""Tests for publishing, quarantine and validation in the source jobs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelspark.audits.source_quality import student_quality_report
from panelspark.domain import YEARS
from panelspark.errors import DataQualityError, SchemaError
from panelspark.operators.quality import rule
from panelspark.plans.goals import MUNICIPAL_GOALS, upsert_publication
from panelspark.plans.layers import Run
from panelspark.plans.reload import apply_delivery, year_partition_reload
from panelspark.plans.students import RECORDS, students_gold
from panelspark.session import literal_frame
from panelspark.sources.warehouse import PROCESSED_AT_COLUMN, Table, Warehouse
from tests.deliveries import make_student_record, write_raw_file, write_students

ALL_YEAR_RECORDS = [make_student_record("1", year) for year in YEARS]


def test_all_records_go_to_gold_or_quarantine_and_invalid_rerun_is_not_published(
    spark, tmp_path
):
    records = [
        *ALL_YEAR_RECORDS,
        make_student_record("1", 2023, linha=1),
        make_student_record(" 1 ", 2024, score=600),
        make_student_record("2", 2019),
        make_student_record(None),
        make_student_record("3", tp_dependencia=4),
        make_student_record("4", co_municipio="31000012"),
        make_student_record("5", vl_proficiencia_lp="NaN"),
        make_student_record("6", score=742.9, in_alfabetizado=1),
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    students_gold(spark, write_students(tmp_path / "first", records), warehouse.root)

    gold = warehouse.table("gold", "aluno").read().collect()
    assert sorted((row.ano, row.label_proficiencia) for row in gold) == [
        (y, 800) for y in YEARS
    ]
    reason_counts = Counter()
    for row in warehouse.table("quarantine", "aluno").read().collect():
        reason_counts[row.reason] += row.copies
    assert reason_counts == {
        "repeated_key": 2,
        "year_out_of_range": 1,
        "missing_id": 1,
        "other_network": 1,
        "invalid_code": 1,
        "missing_score": 1,
        "label_contradicts_score": 1,
    }
    bronze = warehouse.table("bronze", "ts_aluno").read().collect()
    assert len(bronze) == len(records)
    assert len({row[PROCESSED_AT_COLUMN] for row in bronze + gold}) == 1

    one_year_dir = write_students(tmp_path / "second", [make_student_record("9")])
    assert [
        row.id_aluno
        for row in students_gold(spark, one_year_dir, warehouse.root).collect()
    ] == ["9"]
    assert sorted(warehouse.table("gold", "aluno").read().collect()) == sorted(gold)


def test_landed_input_can_be_reused_without_its_source(spark, tmp_path):
    Run(
        spark, write_students(tmp_path / "raw", ALL_YEAR_RECORDS), tmp_path / "out"
    ).bronze(RECORDS)
    resumed_run = Run(
        spark, str(tmp_path / "gone"), tmp_path / "out", reuse_landed=True
    )
    assert resumed_run.bronze(RECORDS).count() == len(ALL_YEAR_RECORDS)


def test_schema_error_lists_missing_columns(spark, tmp_path):
    path = f"{write_students(tmp_path, ALL_YEAR_RECORDS)}/ts_aluno.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["co_uf", "id_escola"]), path)
    with pytest.raises(SchemaError, match="co_uf, id_escola"):
        students_gold(spark, str(tmp_path))


def test_quality_gate_raises_after_writing_report(spark, tmp_path):
    raw_dir = write_students(
        tmp_path / "raw", [*ALL_YEAR_RECORDS, make_student_record("1")]
    )
    custom_rule = rule("too_good", "proficiencia > 790")
    with pytest.raises(DataQualityError, match="2 critical checks: unique, too_good"):
        student_quality_report(
            spark, raw_dir, tmp_path / "out", extra_checks=(custom_rule,), gate=True
        )
    assert (
        Warehouse(spark, tmp_path / "out")
        .table("reports", "student_quality")
        .read()
        .count()
        == 13
    )


def test_late_arriving_row_rebuilds_only_its_year_partition(spark, tmp_path):
    records = [
        *ALL_YEAR_RECORDS,
        make_student_record("2", 2024, arquivo="2025/late.csv"),
        make_student_record("3", "x"),
    ]
    raw_dir = write_students(tmp_path / "raw", records)
    reload_summary = year_partition_reload(spark, raw_dir, tmp_path / "out").collect()
    assert sorted(map(tuple, reload_summary)) == [
        (2023, 1, 1, False),
        (2024, 1, 2, True),
        (2025, 0, 1, True),
    ]

    table = Warehouse(spark, tmp_path / "out").table("gold", "aluno", "ano")
    locations_before = table.locations()
    records_df = RECORDS.read(spark, raw_dir)
    assert apply_delivery(table, records_df, records_df.limit(0)) == []
    assert table.locations() == locations_before


def test_publications_with_different_schemas_are_merged_on_read(spark, tmp_path):
    folder = tmp_path / "metas_municipios.parquet"
    raw = MUNICIPAL_GOALS.raw
    rate_column_by_year = {
        2023: "pc_aluno_alfabetizado",
        2025: "pc_aluno_alfabetizado_2025",
    }
    for year, column in rate_column_by_year.items():
        path = folder / f"{year}.parquet"
        write_raw_file(
            path,
            raw,
            [{"linha": year, "ano": year, "co_municipio": "1", column: year % 100}],
        )
        pq.write_table(
            pq.read_table(path).drop_columns(list(set(raw.optional) - {column})), path
        )
    silver = MUNICIPAL_GOALS.load_silver(spark, str(tmp_path))
    assert dict(silver.select("ano", "taxa_alfabetizacao").collect()) == {
        2023: 23,
        2025: 25,
    }


def test_upserting_older_or_replayed_publication_preserves_newer_goals(spark, tmp_path):
    schema = "abrangencia string, ente string, ano int, meta double, ano_publicacao int, linha long"
    older = [("uf", "MG", 2025, 60.0, 2023, 1), ("uf", "MG", 2026, 65.0, 2023, 1)]
    newer = [("uf", "MG", 2025, 0.0, 2024, 2), ("uf", "MG", 2025, 99.0, 2024, 3)]
    table = Table(spark, str(tmp_path))
    for batch in (newer, older, newer, older):
        upsert_publication(table, literal_frame(spark, batch, schema))
    assert dict(table.read().select("ano", "meta").collect()) == {2025: 0, 2026: 65}
