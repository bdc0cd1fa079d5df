"""Information-theoretic PII sanitisation, based on Sánchez and Batet (2016).

The protected entities of a text are the identifiers it contains. Redacting them isn't enough if the
remaining terms allow re-identification, e.g. a name that only ever co-occurs with one address. A
term's disclosure of an entity is their pointwise mutual information divided by the entity's
information content, estimated from corpus-wide document frequencies:

    disclosure = log(p(entity | term) / p(entity)) / -log p(entity)

The score is 1 if the term implies the entity, and 0 if the two are independent. A term at or above
the threshold is generalised to a prefix if that prefix scores below it, and is removed otherwise.

Every entity is scored, however rare. With raw counts, any rare term would imply the entities of the
only text it appears in. So when a term and an entity co-occur in only one distinct text,
p(entity | term) is weighted by their proximity, min(1, reach / distance), with distance measured in
terms. Pairs that co-occur in multiple distinct texts get full weight at any distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.corpus import (
    Materializer,
    salted_left_join,
    nest_row,
    scratch_tables,
    unnest_row,
)
from panelspark.llm.identifiers import (
    PREFILTER_PATTERN,
    normalise_identifier,
    find_identifiers,
)
from panelspark.llm.tokens import (
    Tokens,
    count_hashes_per_parent,
    offsets_to_parent_indices,
    iter_text_blocks,
)
from panelspark.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

TERM_KIND = "term"
GENERALISED_BYTES = 3
_COUNT_BATCH_BYTES = 32 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SANITISED_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})

Span = tuple[str, int, int, str]


@dataclass(frozen=True)
class DisclosureThresholds:
    """Minimum disclosure of a risky term, and maximum distance (``reach``) for full weight."""

    threshold: float = 0.95
    reach: int = 5


def _hash_term_forms(terms: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes (even), generalised prefix hashes (odd) and prefix lengths in bytes."""
    prefix_lengths = np.minimum(terms.lengths, GENERALISED_BYTES)
    for _ in range(GENERALISED_BYTES):
        prefix_lengths -= terms.content.take(terms.starts + prefix_lengths) >> 6 == 0b10
    return terms.hashes() & ~1, terms.hashes(prefix_lengths) | 1, prefix_lengths


def _extract_distinct_term_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and each text's distinct term and prefix hashes."""
    terms = Tokens.terms(texts)
    form_hashes = np.column_stack(_hash_term_forms(terms)[:2]).ravel()
    return count_hashes_per_parent(
        offsets_to_parent_indices(2 * terms.bounds), form_hashes
    )[:2]


def _map_bytes_to_code_points(terms: Tokens) -> np.ndarray:
    """Return the code point index of each UTF-8 byte."""
    return np.cumsum(terms.content >> 6 != 0b10) - 1


def _compute_term_distances(
    text: str, entity_groups: list[list[str]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text's term and prefix hashes with their minimum distances to each entity group."""
    terms = Tokens.terms(pa.array([text]))
    starts, ends = _map_bytes_to_code_points(terms)[
        np.stack([terms.starts, terms.starts + terms.lengths])
    ]
    spans_by_entity = defaultdict(list)
    for kind, start, end in find_identifiers(text):
        first = ends.searchsorted(start, "right")
        last = starts.searchsorted(end) - 1
        spans_by_entity[normalise_identifier(kind, text[start:end])].append(
            (first, last)
        )
    forms, form_indices = np.unique(
        np.concatenate(_hash_term_forms(terms)[:2]), return_inverse=True
    )
    positions = np.tile(np.arange(len(starts)), 2)
    for names in entity_groups:
        mentions = sorted(span for name in names for span in spans_by_entity[name])
        mention_starts, mention_ends = np.array(
            [(-np.inf, -np.inf), *mentions, (np.inf, np.inf)]
        ).T
        next_mention = mention_starts.searchsorted(positions, "right")
        prev_distances = np.maximum(
            positions - np.maximum.accumulate(mention_ends)[next_mention - 1], 0
        )
        min_distances = np.full(len(forms), np.inf)
        np.minimum.at(
            min_distances,
            form_indices,
            np.minimum(prev_distances, mention_starts[next_mention] - positions),
        )
        yield forms, min_distances


def _find_texts_with_entities(docs: DataFrame) -> DataFrame:
    """Return distinct texts with identifiers: ``text_key``, ``text``, ``entities``, ``copies``."""

    def extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            entities_per_text = [
                sorted(
                    {
                        normalise_identifier(kind, text[start:end])
                        for kind, start, end in find_identifiers(text)
                    }
                )
                for text in block["text"].to_pylist()
            ]
            block = block.append_column(
                "entities", pa.array(entities_per_text, pa.list_(pa.string()))
            )
            yield block.filter([bool(entities) for entities in entities_per_text])

    return (
        docs.select("text")
        .where(col("text").rlike(PREFILTER_PATTERN))
        .mapInArrow(extract_entities, "text string, entities array<string>")
        .groupBy(xxhash64("text").alias("text_key"))
        .agg(
            *to_aliased_columns(
                text="first(text)", entities="first(entities)", copies="count(*)"
            )
        )
    )


def _compute_co_occurrences(texts: DataFrame, materialize: Materializer) -> DataFrame:
    """Return every (``term``, ``entity``) pair in each text with its minimum ``distance``.

    Entities that occur in exactly the same texts have identical counts, so they are grouped. A term
    is scored against the nearest entity in the group, for which its disclosure is highest.
    """
    mentions = texts.selectExpr("text_key", "copies", "explode(entities) AS name")
    entities = (
        mentions.groupBy("name")
        .agg(
            *to_aliased_columns(
                members="count(*)", n_entity="sum(copies)", company="bit_xor(text_key)"
            )
        )
        .selectExpr(
            "*", "members AS n_texts", "xxhash64(company, members, n_entity) AS entity"
        )
        .drop("company")
    )
    entity_groups = (
        salted_left_join(mentions, materialize(entities), ["name"], "text_key")
        .groupBy("text_key", "copies", "entity", "n_entity", "n_texts")
        .agg(*to_aliased_columns(names="collect_list(name)"))
        .groupBy("text_key")
        .agg(
            *to_aliased_columns(
                groups="collect_list(struct(copies, entity, n_entity, n_texts, names))"
            )
        )
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row for block in iter_text_blocks(batches) for row in block.to_pylist()
        ):
            term_distances = _compute_term_distances(
                row["text"], [group.pop("names") for group in row["groups"]]
            )
            for group, (terms, distances) in zip(
                row["groups"], term_distances, strict=True
            ):
                group_fields = {"text_key": row["text_key"], **group}
                columns = {
                    name: np.full(len(terms), value)
                    for name, value in group_fields.items()
                }
                yield pa.record_batch({**columns, "term": terms, "distance": distances})

    return entity_groups.join(texts.select("text_key", "text"), "text_key").mapInArrow(
        generate_pairs,
        "text_key long, copies long, entity long, n_entity long, n_texts long,"
        " term long, distance double",
    )


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Compute the document frequency ``n_term`` of each ``term`` and generalised prefix."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _COUNT_BATCH_BYTES):
            terms = [
                _extract_distinct_term_forms(block["text"])[1]
                for block in iter_text_blocks([batch])
            ]
            term_counts = np.unique(np.concatenate(terms), return_counts=True)
            yield pa.record_batch(list(term_counts), ["term", "n_term"])

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "term long, n_term long"
    )
    return partial_counts.groupBy("term").agg(*to_aliased_columns(n_term="sum(n_term)"))


def _find_risky_terms(docs: DataFrame, limits: DisclosureThresholds) -> DataFrame:
    """Return the ``risky`` term and prefix hashes per ``text_key``, omitting texts with none."""
    n_docs = docs.count()
    proximity = expr(f"IF(distance > {limits.reach}, {limits.reach} / distance, 1)")

    def build_risk_predicate(probability: str) -> str:
        disclosure = f"1 + try_divide(ln({probability}), ln({n_docs} / n_entity))"
        return f"round({disclosure}, 12) >= {limits.threshold}"

    with scratch_tables(docs.sparkSession) as materialize:
        co_occurrences = _compute_co_occurrences(
            materialize(_find_texts_with_entities(docs)), materialize
        )
        co_occurrences = co_occurrences.withColumn("nearness", proximity).drop(
            "distance"
        )
        # Safe to prune early: for single-text entities, proximity caps the weighted p(entity | term).
        co_occurrences = materialize(
            co_occurrences.where(
                f"n_texts > 1 OR {build_risk_predicate('nearness')}"
            ).drop("n_texts")
        )
        weight = "IF(count(*) > 1, 1, max(nearness))"
        pairs = co_occurrences.groupBy("entity", "n_entity", "term")
        pairs = materialize(
            pairs.agg(
                *to_aliased_columns(
                    members="count(*)", n_both="sum(copies)", weight=weight
                )
            )
        )
        terms = pairs.groupBy("term").agg(*to_aliased_columns(members="count(*)"))
        terms = materialize(terms.join(_compute_document_frequencies(docs), "term"))
        risky_pairs = (
            salted_left_join(
                pairs.withColumnRenamed("members", "texts"), terms, ["term"], "entity"
            )
            .where(build_risk_predicate("n_both / n_term * weight"))
            .selectExpr("entity", "term", "texts AS members", "true AS is_risky")
        )
        return checkpoint(
            salted_left_join(
                co_occurrences, materialize(risky_pairs), ["entity", "term"], "text_key"
            )
            .where("is_risky")
            .groupBy("text_key")
            .agg(*to_aliased_columns(risky="collect_set(term)", members="max(copies)"))
        )


def _find_term_spans(
    text: str, risky_hashes: list[int], identifier_spans: list[Span]
) -> Iterator[Span]:
    terms = Tokens.terms(pa.array([text]))
    term_hashes, prefix_hashes, prefix_lengths = _hash_term_forms(terms)
    code_points = _map_bytes_to_code_points(terms)
    in_identifier = np.zeros(len(text), bool)
    for _, start, end, _ in identifier_spans:
        in_identifier[start:end] = True
    can_generalise = (
        ~np.isin(prefix_hashes, risky_hashes)
        & (0 < prefix_lengths)
        & (prefix_lengths < terms.lengths)
    )
    for i in np.flatnonzero(np.isin(term_hashes, risky_hashes)):
        start, prefix_end, end = code_points[
            terms.starts[i] + [0, prefix_lengths[i], terms.lengths[i]]
        ].tolist()
        if not in_identifier[start:end].any():
            yield TERM_KIND, start, end, (
                text[start:prefix_end] + "*" if can_generalise[i] else "[REMOVED]"
            )


def _sanitise_text(
    text: str, risky_hashes: list[int] | None
) -> tuple[list[Span], str | None]:
    """Return the spans and redacted text (None if no spans). Overlapping spans are redacted once."""
    spans = [
        (kind, start, end, f"[{kind.upper()}]")
        for kind, start, end in find_identifiers(text)
    ]
    if risky_hashes:
        spans = [*spans, *_find_term_spans(text, risky_hashes, spans)]
    parts, offset = [], 0
    for _, start, end, replacement in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], replacement]
        offset = max(offset, end)
    return spans, "".join([*parts, text[offset:]]) if spans else None


def sanitise(
    docs: DataFrame, limits: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Redact identifiers and the terms that disclose them from ``text``, and add ``spans``.

    Each span has a ``kind`` (email, ip, card, phone or term, in that order), a ``start`` and an
    exclusive ``end`` as code point offsets into the original text, and a ``replacement``. Terms are
    compared in lower case. Texts without an identifier, including null and empty texts, are
    unchanged and have no spans. An entity present in every document can't be disclosed. Texts are
    processed in full, with no length limit.

    Duplicate rows count as separate documents but as one distinct text, and get the same result.
    ``doc_id`` is nullable and only used to salt the join. Empty input returns an empty DataFrame.
    Other columns pass through, including nulls, but an existing ``spans`` column is overwritten.
    """

    @arrow_udf(from_arrow_type(_SANITISED_TYPE))
    def redact(texts: pa.Array, risky_hashes: pa.Array) -> pa.Array:
        rows = zip(texts, risky_hashes, strict=True)
        results = (_sanitise_text(text.as_py(), terms.as_py()) for text, terms in rows)
        return pa.array(results, _SANITISED_TYPE)

    rows = nest_row(docs, text_key="xxhash64(text)")
    rows = salted_left_join(
        rows, _find_risky_terms(docs, limits), ["text_key"], spread_by="row.doc_id"
    )
    prefiltered_text = expr(f"IF(row.text RLIKE '{PREFILTER_PATTERN}', row.text, '')")
    rows = rows.withColumn("result", redact(prefiltered_text, "risky"))
    return unnest_row(
        rows, text="coalesce(result.text, row.text)", spans="result.spans"
    )
