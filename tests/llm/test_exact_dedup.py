"""Test streaming deduplication against reference SQL, across restarts and with hash collisions."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.llm.exact_dedup import IncrementalDeduplicator, find_exact_duplicates
from panelspark.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    generate_text,
    collect_records,
    sample,
)


def verdicts(df):
    return sorted((tuple(row[:4]) for row in df.collect()), key=str)


def test_exact_duplicates_match_reference_sql(spark, tmp_path):
    long_text = generate_text(0, 200_000)
    edge_cases = [None, "", " ", "\t\n", "a b", "a \x0b\r b", "a b ", "A b", "a\xa0b"]
    edge_cases += [long_text, long_text, long_text + "."]
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    table = make_documents_table(
        [*rows, *enumerate(edge_cases, -20), *((i, "hot") for i in range(5_000, 5_500))]
    )
    for name in ("digest", "file", "_metadata"):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    expected = (
        duckdb.from_arrow(table)
        .query("documents", EXACT_DUPLICATES_SQL)
        .to_arrow_table()
    )
    actual = exact_duplicates(spark, data_dir(tmp_path, documents=table))
    assert_same_rows(actual.toArrow(), expected)


def test_restart_ingests_new_files_and_resolves_hash_collisions(
    spark, tmp_path, no_broadcasts
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    weak_digest = "length(text)"
    input_dir.mkdir()
    pq.write_table(
        make_documents_table([(5, "aa"), (6, "bb")]), input_dir / "1.parquet"
    )
    pq.write_table(
        make_documents_table([(7, "bb"), (8, "c"), (8, "c")]), input_dir / "2.parquet"
    )
    IncrementalDeduplicator(spark, str(input_dir), state_dir, weak_digest).catch_up(
        bytes_per_batch=1
    )
    pq.write_table(
        make_documents_table([(None, "aa"), (1, "aa")]), input_dir / "3.parquet"
    )

    assert verdicts(
        find_exact_duplicates(spark, str(input_dir), state_dir, weak_digest)
    ) == [
        (1, 1, 3, True),
        (5, 1, 3, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 2, False),
        (8, 8, 2, True),
        (None, 1, 3, False),
    ]
    assert len(list((tmp_path / "state/intake/commits").glob("[0-9]"))) == 3
    state_row = (
        IncrementalDeduplicator(spark, str(input_dir), state_dir, weak_digest)
        .state()
        .filter("digest = '2'")
        .first()
    )
    assert state_row.keep_file.endswith("3.parquet")
    assert (state_row.keep_id, state_row.keep_position, state_row.members) == (1, 1, 5)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_records(
            exact_duplicates(
                spark, data_dir(tmp_path, documents=make_documents_table([]))
            )
        )
        == []
    )
