"""Tests that student deduplication shuffles only the columns the gold table needs."""

from panelspark.plans import layers
from panelspark.plans.students import students_gold
from panelspark.session import checkpoint
from panelspark.sources.warehouse import Warehouse
from tests.deliveries import make_student_record, write_students


def test_weight_column_is_pruned_from_shuffle_but_kept_in_quarantine(
    spark, tmp_path, monkeypatch
):
    captured = []
    monkeypatch.setattr(
        layers, "checkpoint", lambda df: captured.append(df) or checkpoint(df)
    )
    records = [make_student_record("1", linha=n, vl_peso_aluno_lp=n) for n in (1, 2)]
    assert (
        students_gold(
            spark, write_students(tmp_path, records), tmp_path / "out"
        ).count()
        == 1
    )
    (deduplicated_df,) = captured
    assert "peso_aluno" not in deduplicated_df.select("first.*").columns
    rejected = (
        Warehouse(spark, tmp_path / "out").table("quarantine", "aluno").read().collect()
    )
    assert [(row.peso_aluno, row.reason) for row in rejected] == [(2.0, "repeated_key")]
