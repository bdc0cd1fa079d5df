"""Tests for line deduplication against a brute-force comparison with every earlier line."""

import random
from fractions import Fraction

import pytest

from panelspark.llm.line_dedup import LineDedupConfig, dedup_lines
from panelspark.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    to_partitioned_df,
    generate_words,
    collect_records,
    sample,
    words,
)


def removed_by_brute_force(texts, threshold=Fraction(4, 5)):
    seen, removed = set(), {}
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id in sorted(texts):
        removed[doc_id] = []
        for line_number, line in enumerate((texts[doc_id] or "").split("\n")):
            if tokens := frozenset(words(line)):
                comparisons = (
                    (len(tokens & other), numerator * (len(tokens) + len(other)))
                    for other in seen
                )
                if any(
                    overlap * (numerator + denominator) >= bound
                    for overlap, bound in comparisons
                ):
                    removed[doc_id].append(line_number)
                seen.add(tokens)
    return removed


def remove_lines(text, line_numbers):
    return text and "\n".join(
        line for i, line in enumerate(text.split("\n")) if i not in line_numbers
    )


def generate_similar_lines():
    """Generate texts with near-threshold lines of varying length, some from a tiny vocabulary."""
    rng, lines = random.Random(0), []
    for size, n_variants in {
        5: 60,
        12: 400,
        40: 60,
        72: 60,
        190: 30,
        950: 12,
        12_000: 6,
    }.items():
        base = [
            f"{word}{i}"
            for i, word in enumerate(generate_words(size, size + size // 2))
        ]
        for _ in range(n_variants):
            core_words = rng.sample(base[:size], size - rng.randint(0, size // 4))
            lines.append(
                " ".join(
                    core_words + rng.sample(base[size:], rng.randint(0, size // 4))
                )
            )
    lines += [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9))) for _ in range(400)
    ]
    rng.shuffle(lines)
    return dict(
        enumerate(
            "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
        )
    )


def test_removes_only_later_duplicate_lines_from_sample(spark, tmp_path):
    edge_cases = [
        None,
        "",
        "\n \n\n \n",
        "v w x y z\nw x y z\n\nv  w x\ty z z\r\nV W x y z",
    ]
    texts = {row["doc_id"]: row["text"] for row in sample("documents")[:150]}
    texts |= dict(enumerate(edge_cases, -4))
    input_dir = data_dir(tmp_path, documents=make_documents_table(texts.items()))
    actual = collect_records(deduplicated_lines(spark, input_dir))
    removed = removed_by_brute_force(texts)
    assert removed[-1] == [1, 3]
    assert {row["doc_id"]: (row["text"], row["n_removed"]) for row in actual} == {
        doc_id: (remove_lines(text, removed[doc_id]), len(removed[doc_id]))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("threshold, per_part", [("0.8", 16), ("0.6", 1 << 13)])
def test_token_splitting_and_early_termination_preserve_recall(
    spark, no_broadcasts, monkeypatch, threshold, per_part
):
    monkeypatch.setattr("panelspark.llm.line_dedup._FIRST_CANDIDATES", 1)
    texts = generate_similar_lines()
    config = LineDedupConfig(float(threshold), 12, 2_000, per_part)
    actual = collect_records(
        dedup_lines(
            to_partitioned_df(spark, make_documents_table(texts.items())), config
        )
    )
    expected = removed_by_brute_force(texts, Fraction(threshold))
    assert {row["doc_id"]: row["removed_lines"] for row in actual} == expected


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a\nb\na"),
        (1, "a\nb\na"),
        (2, "b\nc"),
        (2, "d\ne"),
        (None, "f\ne"),
        (None, None),
    ]
    docs_df = to_partitioned_df(
        spark,
        make_documents_table(rows),
        ["doc", "line", "numbers", "removed_lines", "row"],
    )
    actual = collect_records(dedup_lines(docs_df))
    assert sorted(str(row["text"]) for row in actual) == [
        "None",
        "a\nb",
        "a\nb",
        "c",
        "d\ne",
        "f",
    ]
    assert {row["numbers"] for row in actual} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(dedup_lines(to_partitioned_df(spark, make_documents_table([]))))
        == []
    )
