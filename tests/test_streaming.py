"""Test streaming jobs with restarts and out-of-order records."""

from datetime import UTC, datetime

import pytest

from panelspark.plans.students import RECORDS
from panelspark.sources.warehouse import Warehouse
from panelspark.streaming.deliveries import count_daily_errors, stream_delivery_quality
from tests.deliveries import make_student_record, write_students

FIRST_BATCH = [
    make_student_record("moved", score=600, linha=10, co_municipio="3100002"),
    make_student_record("resent", linha=11),
    make_student_record("earlier", 2023, linha=12),
    make_student_record("private", linha=13, tp_dependencia=4),
]
SECOND_BATCH = [
    make_student_record("moved", linha=5),
    make_student_record("resent", score=600, linha=20),
    FIRST_BATCH[1],
]


def test_ingests_only_new_rows_when_single_source_file_grows(spark, tmp_path):
    initial = [make_student_record(str(n), linha=n) for n in range(2)]
    extended = [
        *initial,
        initial[0],
        make_student_record("2", linha=2),
        make_student_record("3", linha=3),
    ]
    for records in (initial, extended, extended):
        raw_dir = write_students(tmp_path / "raw", records)
        daily_df = stream_delivery_quality(
            spark, raw_dir, tmp_path / "out", bytes_per_batch=1
        )
        assert daily_df.first().row_count == len(records)
    report = Warehouse(spark, tmp_path / "out").table("reports", "delivery_quality")
    assert report.snapshot().batch + 1 >= len(extended)


def test_daily_counts_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    raw_dir = write_students(
        tmp_path,
        [make_student_record("1", enviado_em=datetime(2024, 11, 2, 1, tzinfo=UTC))],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert (
        count_daily_errors(RECORDS.read(session, raw_dir)).first().sent_day
        == "2024-11-02"
    )
