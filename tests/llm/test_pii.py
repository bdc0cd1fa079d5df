"""Tests for PII detection against reference regexes and disclosure against brute-force counts.

All addresses, names and numbers are synthetic test data.
"""

import hashlib
import math
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.identifiers import (
    IDENTIFIER_KINDS,
    normalise_identifier,
    find_identifiers,
)
from panelspark.llm.pii import DisclosureThresholds, sanitise
from panelspark.llm.queries import personal_data_spans
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    to_partitioned_df,
    generate_text,
    collect_records,
    sample,
)

CARD = "4111 1111-1111 1111"
TERM = "[0-9a-z\xc0-\u1fff\u2040-\U0010ffff]+"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_pii_by_regex(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def proximity_score(text, term, entity):
    """Return min(1, 5 / d), where d is the shortest token distance from the term to the entity."""
    term_matches = list(re.finditer(TERM, text.lower()))
    entity_spans = [
        (a, b)
        for kind, a, b in find_pii_by_regex(text)
        if normalise_identifier(kind, text[a:b]) == entity
    ]
    min_gap = min(
        sum(
            min(match.end(), b) <= t.start() and t.end() <= max(match.start(), a)
            for t in term_matches
        )
        for match in term_matches
        if match[0] == term
        for a, b in entity_spans
    )
    return min(1, 5 / (min_gap + 1))


def find_disclosing_spans(texts):
    """Return, per document, the spans of non-identifier terms that disclose one of its identifiers."""
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in texts.items():
        for term in re.findall(TERM, text.lower()):
            docs_by_term[term].add(doc_id)
        for kind, start, end in find_pii_by_regex(text):
            docs_by_entity[normalise_identifier(kind, text[start:end])].add(doc_id)
    spans = defaultdict(set)
    for entity, entity_docs in docs_by_entity.items():
        prior = len(entity_docs) / len(texts)
        for doc_id in entity_docs:
            pii_offsets = {
                i
                for _, start, end in find_pii_by_regex(texts[doc_id])
                for i in range(start, end)
            }
            for match in re.finditer(TERM, texts[doc_id].lower()):
                shared_docs = entity_docs & docs_by_term[match[0]]
                pmi = math.log(len(shared_docs) / len(docs_by_term[match[0]]) / prior)
                threshold = -0.95 * math.log(prior)
                if pmi >= threshold and len({texts[k] for k in shared_docs}) == 1:
                    pmi += math.log(proximity_score(texts[doc_id], match[0], entity))
                if pmi >= threshold and pii_offsets.isdisjoint(range(*match.span())):
                    spans[doc_id].add(("term", *match.span()))
    return spans


def serialize_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@@..+- (é1", "b.c", "256", "0255", "1.2.", "+1 555 0100", CARD]
        )
    )
)
def test_identifiers_match_reference_regexes(fragments):
    assert find_identifiers("".join(fragments)) == find_pii_by_regex("".join(fragments))


def test_scans_long_runs_in_linear_time():
    text = " x ".join(run * 300_000 for run in ("a", "7", "a@", "+1(", "1-"))
    assert find_identifiers(text + " a@b.example") == [
        ("email", len(text) + 1, len(text) + 12)
    ]


def test_sample_spans_match_brute_force(spark, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    texts |= {
        -i: f"😀 {generate_text(i, 9)} Ängström, ann@mail.example" for i in range(1, 5)
    }
    input_dir = data_dir(
        tmp_path, documents=make_documents_table([*texts.items(), (-9, None)])
    )
    actual = collect_records(personal_data_spans(spark, input_dir))
    term_spans = find_disclosing_spans(texts | {-9: ""})
    assert len(actual) == len(texts) + 1 and term_spans[-1]
    for row in actual:
        pii_spans = find_pii_by_regex(texts.get(row["doc_id"], ""))
        assert row["spans"] == serialize_spans(
            [*pii_spans, *sorted(term_spans[row["doc_id"]])]
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(serialize_spans(pii_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            serialize_spans(pii_spans).count(k) for k in IDENTIFIER_KINDS
        ]


def test_generalises_terms_when_safe_and_redacts_otherwise(spark, no_broadcasts):
    expected = {
        **{
            f"Zyxa {word} Martinek: ZM@mail.example": f"[REMOVED] {word} Mar*: [EMAIL]"
            for word in ("of", "at", "to")
        },
        **{
            f"the market {i} of, at, to": f"the market {i} of, at, to"
            for i in range(20)
        },
        "a long call, paid by him or her": "a long call, paid by him or her",
        f"Quill paid by {CARD}, 10.0.0.1": "[REMOVED] paid by [CARD], [IP]",
        "call +1.22.33.444 or +10.20.30.40": "call [PHONE] or [PHONE]",
        "long " * 200_000 + "end@mail.example": "long " * 200_000 + "[EMAIL]",
        "": "",
        None: None,
    }
    rows = [(None, text) for text in expected] + [
        (1, f"Quill paid by {CARD}, 10.0.0.1")
    ] * 9
    docs_df = to_partitioned_df(
        spark, make_documents_table(rows), ["spans", "risky", "text_key", "row"]
    )
    actual = collect_records(
        sanitise(
            docs_df.selectExpr("*", "text AS original"),
            DisclosureThresholds(threshold=1),
        )
    )
    assert len(actual) == len(rows) and {row["risky"] for row in actual} == {"extra"}
    assert {row["original"]: row["text"] for row in actual} == expected


def test_redacts_names_near_rare_identifiers_and_keeps_distant_rare_words(spark):
    gap = "and so on " * 10
    expected = {
        "Okonjo is at a1@mail.example": "[REMOVED] is at [EMAIL]",
        "Vasquel is at b2@mail.example": "[REMOVED] is at [EMAIL]",
        "b2@mail.example is Vasquel": "[EMAIL] is [REMOVED]",
        f"Ybarra {gap}c3@mail.example": f"[REMOVED] {gap}[EMAIL]",
        f"c3@mail.example {gap}Ybarra": f"[EMAIL] {gap}[REMOVED]",
        f"Jutta {gap}zephyr {gap}Jutta 10.0.0.4": f"[REMOVED] {gap}zephyr {gap}[REMOVED] [IP]",
        f"Ulm 10.0.0.5 {gap}fjord {gap}_@-.- Wren": f"[REMOVED] [IP] {gap}fjord {gap}[EMAIL] Wre*",
        "%@-.-": "[EMAIL]",
        **{
            f"wreck {i} is at sea, {gap}": f"wreck {i} is at sea, {gap}"
            for i in range(20)
        },
    }
    docs_df = to_partitioned_df(
        spark, make_documents_table(enumerate(expected))
    ).selectExpr("*", "text AS original")
    assert {
        row["original"]: row["text"] for row in collect_records(sanitise(docs_df))
    } == expected


def test_masks_every_name_in_long_contact_list(spark):
    contact_list = "\n".join(f"Name{i}: box{i}@mail.example" for i in range(10_000))
    actual = collect_records(
        sanitise(
            to_partitioned_df(
                spark, make_documents_table([(1, contact_list), (2, "no name")])
            )
        )
    )
    assert {row["text"] for row in actual} == {
        "\n".join(["Nam*: [EMAIL]"] * 10_000),
        "no name",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(sanitise(to_partitioned_df(spark, make_documents_table([]))))
        == []
    )
