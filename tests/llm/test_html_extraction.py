"""Tests for main text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.html_extraction import extract_main_text, main_text
from panelspark.llm.queries import page_texts
from tests.llm.corpora import (
    to_partitioned_df,
    generate_text,
    collect_records,
    sample,
    sample_dir,
    words,
)

A, B, C = (
    f"{generate_text(seed, 20)}, {generate_text(-seed, 20)}." for seed in (1, 2, 3)
)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = "<ul>" + '<li><a href="/x">Some other page, worth a visit</a>' * 9 + "</ul>"
NOISE = "Words that are no part of it, at all."
AUTHOR_BLOCK = f"<b>Ann</b><p>{NOISE * 9}</p>"

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{NOISE}</aside></main><footer>{NOISE}",
    "named": f'<div id="cookieNotice">{NOISE}</div><div class="post-body">{BODY}</div>'
    f'<div class="comments">{f"<article><p>{NOISE * 20}</article>" * 9}</div>',
    "unnamed": f"<div>{LINKS}</div><div>{BODY}</div><div>{NOISE}</div>",
    "unnamed_comments": f'<div id="story">{BODY}</div><div>{f"<div><p>{NOISE}</div>" * 12}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{A}<br>{B}<br><br>{C}<tr><td>{NOISE}</table>",
    "siblings": f'<div class="x"><p>{A}<p>{B}</div><div class="ad">{NOISE}</div>'
    f'<div class="x"><p>{C}</div><div>{LINKS}</div>',
    "sections": f"<article><section><p>{A}<p>{B}</section><div><div>{C}</div></div></article>",
    "divs": f"<div><div>{A}</div><div>{B}</div><div>{C}</div></div><div>{NOISE}</div>",
    "wrapped": f'<form><div class="page sidebar-left"><main>{BODY}</main>{NOISE}</div></form>',
    "in_a_form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "interrupted": f'<article><p>{A}<span class="ad">{NOISE}</span><script>a("</p>")</script>'
    f"<form><p>{NOISE}<button>Go</button></form><p>{B}</p><div hidden><p>{NOISE}</div>"
    f"<!-- {NOISE} --><style>p{{}}</style><p>{C}</p>{LINKS}</article>",
    "unclosed": f"<title>{NOISE}</title><article><p><b>{A}<br><p><i>{B}</b><p>{C}</article>{NOISE}",
    "bare": BODY,
    "named_after_its_sidebar": '<header><h1>Site</h1></header><div class="content-sidebar-wrap">'
    f"<div>{BODY}</div><aside><p>{NOISE * 20}</aside></div>",
    "form_below_a_site_name": f"<header><h1>Site</h1></header><form><div>{BODY}</div></form>",
    "long_sidebar": f'<div>{BODY}</div><div class="sidebar-wrap"><nav></nav><p>{NOISE * 40}</div>',
    "long_thread": f"<div><div>{BODY}</div><div>{f'<div>{AUTHOR_BLOCK}</div>' * 50}</div></div>",
    "listed_thread": f"<div><div>{BODY}</div><ol>{f'<li>{AUTHOR_BLOCK}' * 3}</ol></div>",
    "thread_of_articles": f"<div>{BODY}</div><section>{f'<article><p>{NOISE * 9}</article>' * 9}",
    "nested_thread": f"<article>{BODY}{f'<article><p>{NOISE * 9}</article>' * 3}</article>",
    "headed_thread": f"<article>{BODY}<div><h3>1 response</h3><p>{NOISE * 9}</div></article>",
    "unclosed_menu": f"<header><nav>{LINKS}<div><article>{BODY}</article></div><footer>{NOISE}",
    "bare_notices": f"<p>This site uses cookies. {NOISE}</p><div>{BODY}</div><p>© 2024 {NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"{A}\n{B}\n{C}"


def test_keeps_short_blocks_inline_links_and_html_entities():
    page = """<article><header><h1> A &amp;\n B </h1></header><p>x<b>y</b> <a href="/">z</a>&#x21;
        <p>&nbsp;<ul><li>1<li>&lt;p&gt;</ul><pre>a\n\tb</pre><p>Ok<p>Ok</article>"""
    assert main_text(page).split("\n") == [
        "A & B",
        "xy z!",
        "1",
        "<p>",
        "a b",
        "Ok",
        "Ok",
    ]


def test_merges_sibling_text_container_into_article():
    page = f'<div class="a">{BODY * 3}</div><div class="b"><div>{BODY * 2}</div></div>'
    assert main_text(page) == "\n".join([A, B, C] * 5)


def test_heading_ids_do_not_trigger_boilerplate_removal():
    headings = (
        '<h2 id="side-effects">Side effects</h2><h2><a id="Related">Related</a></h2>'
    )
    actual = main_text(f"<article>{headings}{BODY}</article>")
    assert actual.split("\n") == ["Side effects", "Related", A, B, C]


def test_keeps_labelled_list_inside_article():
    page = f"<div>{BODY}<ol>{f'<li><b>Step</b><p>{A}' * 4}</ol></div><div>{NOISE}</div>"
    assert main_text(page).split("\n") == [A, B, C, *["Step", A] * 4]


def test_returns_empty_text_for_link_only_or_boilerplate_only_page():
    assert main_text('<div><a href="/">Home</a> | <a href="/news">News</a></div>') == ""
    assert (
        main_text(
            f'<div class="sidebar">{BODY}</div><div class="comments">{BODY}</div>'
        )
        == ""
    )


def test_ignores_article_inside_closed_nav():
    assert main_text(f"<nav>{LINKS}<article>{BODY}</article></nav>") == ""


def test_keeps_copyright_notice_inside_article():
    notice = "Copyright 2024. All rights reserved."
    assert main_text(f"<div>{BODY}<p>{notice}</div><p>{A}").split("\n") == [
        A,
        B,
        C,
        notice,
        A,
    ]


def test_selects_first_container_on_tie():
    assert main_text("<article>one</article><article>two</article>") == "one"


def test_handles_long_deeply_nested_page():
    assert main_text("<div>" * 20_000 + BODY * 2_000) == "\n".join([A, B, C] * 2_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> </a> <li> <td> </div> <svg> <![ & x <".split()
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_by_regex(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(words(html.unescape(re.sub("<[^>]*>", "", b)))) for b in blocks
        )
        return "\n".join(filter(None, texts))

    actual = {
        row["page_id"]: row["text"]
        for row in collect_records(page_texts(spark, sample_dir()))
    }
    assert actual == {
        page["page_id"]: extract_article_by_regex(page["html"])
        for page in sample("pages")
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    table = pa.table({"html": [None, "", f"<nav>{LINKS}</nav>", "<p>😀é", "<p>😀é"]})
    pages_df = to_partitioned_df(spark, table, ["text", "row", "n_chars"])
    actual = extract_main_text(pages_df).select("text", "n_chars", "row").collect()
    assert (
        sorted(map(tuple, actual)) == [("", 0, "extra")] * 3 + [("😀é", 2, "extra")] * 2
    )
    assert collect_records(extract_main_text(pages_df.limit(0))) == []
