"""Tests for quality counts against a brute-force reference and for each rule's threshold."""

from collections import Counter

from panelspark.llm.quality_rules import (
    QUALITY_RULES,
    QualityRule,
    assess_quality,
    drop_low_quality,
)
from panelspark.llm.queries import quality_verdicts
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    to_partitioned_df,
    generate_words,
    generate_text,
    collect_records,
    sample,
    words,
)


def compute_quality_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_counts_match_brute_force_and_verdicts_match_labels(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " \n\t\n \n",
        "a a a a",
        "a b",
        "😀\xa0é x\r\nx\r\nx",
        generate_text(0, 100_000),
    ]
    texts = {row["doc_id"]: row["text"] for row in sample("documents")} | dict(
        enumerate(edge_cases, -9)
    )
    input_dir = data_dir(tmp_path, documents=make_documents_table(texts.items()))
    actual = {
        row["doc_id"]: row
        for row in collect_records(quality_verdicts(spark, input_dir))
    }
    for doc_id, text in texts.items():
        assert compute_quality_counts(text).items() <= actual[doc_id].items()
    assert actual[-3]["kept"]
    for label in sample("labels"):
        row = actual[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about 20 pairs collide on the 33-bit hash.
    docs_df = to_partitioned_df(
        spark,
        make_documents_table([(1, " ".join(map(str, range(600_000))) + " 7 8 9")]),
    )
    assert assess_quality(docs_df).select("n_repeat_words").first()[0] == 6


def test_each_rule_fails_just_past_its_threshold(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    repeated_text = " ".join(generate_words("twice", 20))
    cases = [
        (generate_text(1, 50), []),
        (generate_text(1, 49), ["too_short"]),
        (generate_text(1, 60) + "x" * 400, ["word_length"]),
        ("#" * 7 + generate_text(1, 70), []),
        ("#" * 8 + generate_text(1, 70), ["symbols"]),
        (generate_text(1).upper(), ["capitals"]),
        (" ".join(generate_words(1, 49)) + " the", []),
        (" ".join(generate_words(1, 50)) + " the", ["stop_words"]),
        (f"{repeated_text} {generate_text(1, 40)} {repeated_text}", []),
        (f"{repeated_text} {generate_text(1, 39)} {repeated_text}", ["repeated_words"]),
        (generate_text(1) + "\nagain" * 3, []),
        (generate_text(1) + "\nagain" * 4, ["repeated_lines"]),
        ("\n".join([*generate_words(1, 60), "the", "of"]), ["short_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_lines"]),
        ("\n".join(f"{line}..." for line in lines), ["ellipsis_lines"]),
    ]
    docs_df = to_partitioned_df(
        spark, make_documents_table(enumerate(text for text, _ in cases))
    )
    actual = {
        row["doc_id"]: row["broken_rules"]
        for row in collect_records(assess_quality(docs_df))
    }
    assert actual == dict(enumerate(violations for _, violations in cases))
    assert {name for _, violations in cases for name in violations} == {
        rule.name for rule in QUALITY_RULES
    }


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    table = make_documents_table([(None, "a b c"), (None, "a b c"), (1, None)])
    docs_df = to_partitioned_df(
        spark, table, ["words", "lines", "counts", "row", "result", "Kept", "a.b"]
    )
    rules = [QualityRule("tiny", "n_words", at_least=3)]
    actual = collect_records(assess_quality(docs_df, rules))
    assert sorted(row["kept"] for row in actual) == [False, True, True]
    assert (
        {row["words"] for row in actual} == {row["a.b"] for row in actual} == {"extra"}
    )
    assert [
        row["Kept"] for row in collect_records(drop_low_quality(docs_df, rules))
    ] == ["extra"] * 2
    assert collect_records(assess_quality(docs_df.limit(0))) == []


def test_query_plan_has_no_shuffle_or_udf(spark, tmp_path, capsys):
    quality_verdicts(
        spark, data_dir(tmp_path, documents=make_documents_table([(1, "a")]))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Python", "UDF"))
    # All output columns share one evaluation, which sorts the hashes and then the candidate repeats.
    assert (plan.count("xxhash64"), plan.count("sort_array")) == (1, 2)
