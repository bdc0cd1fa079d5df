"""Tests for the wildcard automaton against regexes and URL verdicts against hand-written cases."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.queries import url_verdicts
from panelspark.llm.url_filter import BLOCK, UrlRule, classify_urls
from panelspark.llm.wildcards import WildcardAutomaton, escape
from tests.llm.corpora import PAGES_SCHEMA, data_dir, to_partitioned_df, collect_records


@settings(deadline=None)
@given(
    st.lists(st.text("abé#*?", max_size=7), max_size=60),
    st.lists(st.text("abé😀#", max_size=9), max_size=20),
)
def test_first_matching_glob_agrees_with_regex(globs, strings):
    patterns = [glob.replace("?", "[^#]").replace("*", "[^#]*") for glob in globs]
    matches = (
        (i for i, p in enumerate(patterns) if re.fullmatch(p, s)) for s in strings
    )
    expected = [next(match_indices, -1) for match_indices in matches]
    assert WildcardAutomaton(globs, "#").first_match(strings).tolist() == expected


def test_match_state_carries_across_bitset_words():
    automaton = WildcardAutomaton(["ab" * 70 + "*c", escape("a*?\\")], "#")
    assert automaton.words == 3
    strings = ["ab" * 70 + "xc", "ab" * 69 + "c", "a*?\\", "abc\\"]
    assert automaton.first_match(strings).tolist() == [0, -1, 1, -1]


def test_parses_urls_and_assigns_verdicts(spark, tmp_path):
    long_path = "/en/" + "a" * 50_000
    cases = [
        ("https://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
        ("https://com/", "com", "/", "com/", "allow"),
        ("https://a.com", "a.com", "", None, "allow"),
        ("https://telecom/", "telecom", "/", None, "allow"),
        ("http://EXAMPLE.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://m.example.com/EN/", "m.example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        ("http://a.org?u=http://b.net/es/", "a.org", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "block"),
        ("http://big-casino.org/", "big-casino.org", "/", None, "block"),
        ("http://big-casino.com/", "big-casino.com", "/", "com/", "allow"),
        ("http://alphabets.org/", "alphabets.org", "/", None, "allow"),
        ("http://a.org/setup.exe", "a.org", "/setup.exe", None, "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = pa.Table.from_pylist(
        [{"page_id": i, "url": c[0]} for i, c in enumerate(cases)], PAGES_SCHEMA
    )
    actual = (
        url_verdicts(spark, data_dir(tmp_path, pages=pages))
        .orderBy("page_id")
        .collect()
    )
    assert [tuple(row[1:5]) for row in actual] == [case[1:] for case in cases]


def test_rule_matches_equivalent_urls_after_normalisation(spark):
    equivalent_urls = [
        "http://ann@a.org:8080/x/y/",
        "http://a.org./X/%79/",
        "http://%41.org//x/./z/../y//",
        "http://a.org/../x/y/z/..",
    ]
    unmatched_urls = [
        "http://a.org@b.org/x/y/",
        "http://a.org/x/y",
        "http://a.org%23/x/y/",
        None,
    ]
    pages_df = to_partitioned_df(
        spark,
        pa.table({"url": ["http://a.org/x/y/", *equivalent_urls, *unmatched_urls]}),
    )
    actual = collect_records(
        classify_urls(pages_df, [UrlRule("page", BLOCK, ".a.org", "/x/y/")])
    )
    assert {row["url"]: (row["verdict"], row["as_written"]) for row in actual} == {
        "http://a.org/x/y/": (BLOCK, True),
        **dict.fromkeys(equivalent_urls, (BLOCK, False)),
        **dict.fromkeys(unmatched_urls, ("allow", False)),
    }


def test_handles_tied_rules_duplicate_rows_and_column_name_collisions(spark):
    pages_df = to_partitioned_df(
        spark, pa.table({"url": ["a://b/c"] * 2}), ["host", "outcome", "verdict"]
    )
    rules = [UrlRule("first", BLOCK, path="/?"), UrlRule("second", "allow", path="/c")]
    actual = collect_records(
        classify_urls(pages_df, rules).select("host", "outcome", "rule", "verdict")
    )
    assert (
        actual
        == [{"host": "b", "outcome": "extra", "rule": "first", "verdict": BLOCK}] * 2
    )
    assert collect_records(classify_urls(pages_df.limit(0))) == []
