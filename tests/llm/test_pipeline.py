"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from panelspark.sources.warehouse import Warehouse
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    generate_text,
    collect_records,
    words,
)


def rewrap_text(text, words_per_line):
    tokens = words(text)
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, len(tokens), words_per_line)
    )


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path):
    footer = generate_text("footer", 12)
    get_source = lambda i: "big" if i < 24 else None
    rows = [(i, f"{generate_text(i, 100)}\n{footer}", get_source(i)) for i in range(30)]
    rows += [
        rows[3],
        (None, generate_text("nameless"), "big"),
        (39, generate_text("long", 30_000), "big"),
    ]
    rows += [(40, None), (41, ""), (42, "buy now " * 50), (43, rows[1][1])]
    rows += [(44, rewrap_text(generate_text(2, 100), 25), "big")]
    table = make_documents_table(rows)
    for name in ("kept", "row", "size", "class_id", "removed_lines", "copies"):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    input_dir = data_dir(tmp_path, documents=table)
    output_dir = str(tmp_path / "out")

    packed = collect_records(corpus_pipeline.run(spark, input_dir, output_dir))
    tables = (
        Warehouse(spark, output_dir).table("corpus", name)
        for name, _ in corpus_pipeline.STAGES
    )
    cleaned, line_deduped, near_deduped, mixed, _ = (
        collect_records(stage.read()) for stage in tables
    )

    def count_doc_ids(records):
        return Counter(row["doc_id"] for row in records)

    assert count_doc_ids(near_deduped) == Counter([*range(30), None, 39])
    assert count_doc_ids(line_deduped) == count_doc_ids(near_deduped) + Counter([3, 44])
    assert count_doc_ids(cleaned) == count_doc_ids(line_deduped) + Counter([43])
    assert [row["doc_id"] for row in line_deduped if footer in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert [count_doc_ids(mixed)[i] for i in range(24, 30)] == [3] * 6
    assert count_doc_ids(row for row in packed if row["piece"] == 0) == count_doc_ids(
        mixed
    )
    for stage in (cleaned, line_deduped, near_deduped, mixed):
        assert list(stage[0]) == table.column_names
        assert {value for row in stage for value in list(row.values())[5:]} == {"extra"}

    data_dir(tmp_path, documents=make_documents_table([]))
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(packed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_records(
            corpus_pipeline.run(
                spark, data_dir(tmp_path, documents=make_documents_table([]))
            )
        )
        == []
    )
