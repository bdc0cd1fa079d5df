"""Test that partition sizes stay bounded as raw tables grow, even in user-provided sessions."""

import pytest

from panelspark.plans.students import RECORDS
from tests.deliveries import make_student_record, write_students

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    session.conf.unset(MAX_PARTITION_BYTES_KEY)
    session.conf.unset(ADVISORY_PARTITION_SIZE_KEY)
    return session


def test_read_applies_partition_size_defaults_only_when_unset(plain, tmp_path):
    plain.conf.set(ADVISORY_PARTITION_SIZE_KEY, "100m")
    RECORDS.read(plain, write_students(tmp_path, [make_student_record("1")]))
    assert (
        plain.conf.get(MAX_PARTITION_BYTES_KEY),
        plain.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("16m", "100m")


def test_shuffle_partition_count_scales_with_input_size(plain, tmp_path, monkeypatch):
    monkeypatch.setattr("panelspark.session.INPUT_BYTES_PER_SHUFFLE_TASK", 100)
    plain.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    plain.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1")
    raw_dir = write_students(
        tmp_path, [make_student_record(str(n), linha=n) for n in range(50)]
    )
    counts_df = RECORDS.read(plain, raw_dir).groupBy("id_aluno").count()
    assert counts_df.rdd.getNumPartitions() > int(
        plain.conf.get("spark.sql.shuffle.partitions")
    )
