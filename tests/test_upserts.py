"""Test the upsert changes computed for a synthetic batch against an existing table."""

from panelspark.sources.warehouse import Table
from panelspark.streaming import upserts


def test_upsert_looks_up_late_keys_separately_and_skips_lookup_for_new_years(
    spark, tmp_path, monkeypatch
):
    def make_df(year, start, end, line_offset):
        return spark.range(start, end, 1, 1).selectExpr(
            "id", f"{year} ano", f"{line_offset} + id linha"
        )

    table = Table(spark, str(tmp_path), "ano")
    join_row_counts = []
    table.replace(make_df(2023, 0, 20, 100).union(make_df(2024, 0, 20, 200)))
    batch_df = (
        make_df(2023, 5, 6, 0)
        .union(make_df(2024, 18, 48, 300))
        .union(make_df(2025, 0, 60, 400))
    )
    monkeypatch.setattr(
        upserts,
        "broadcast_if_small",
        lambda df: join_row_counts.append(df.count()) or df,
    )
    changes = upserts.compute_upsert_changes(table, batch_df, ["id", "ano"])
    assert sorted(join_row_counts) == [1, 2, 30]
    assert dict(changes.added.groupBy("ano").count().collect()) == {
        2023: 1,
        2024: 28,
        2025: 60,
    }
    assert [(row.id, row.ano, row.linha) for row in changes.replaced.collect()] == [
        (5, 2023, 105)
    ]
