"""Lexicon and regex labelling functions (voters) for the toxicity model, plus lexicon mining."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.tokens import (
    Tokens,
    to_list_array,
    count_hashes_per_parent,
    offsets_to_parent_indices,
    iter_text_blocks,
)
from panelspark.operators.blocks import as_column
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "insults": """clown dumbass idiot idiots imbecile jerk loser losers moron morons dummkopf
        trottel versager abruti crétin imbécile idiota imbécil""",
    "contempt": """brainless disgusting pathetic stupid worthless ekelhaft erbärmlich wertlos
        dégoûtant minable stupide asqueroso estúpido patético""",
    "dehumanising": """filth scum subhuman trash vermin abschaum ungeziefer ordure racaille vermine
        basura escoria""",
    "profanity": """asshole bastard bitch bullshit fuck fucking shit arschloch scheiße connard merde
        putain cabrón gilipollas mierda""",
}
# Abusive phrases, as RE2 patterns.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|a total|a complete) \w",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|kill yourself|shut up)\b",
    "masked_word": r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|1d[i1][o0]t|id[i1]0t|m0r[o0]n|l0s[e3]r)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}
# A term is a whole word or a stem (a byte prefix of a longer word). The lowest hash bit flags stems.
STEM_BYTES = range(4, 8)
_STEM_FLAG = 1
WORD_VOTERS, STEM_VOTERS = 5, 4
DENSITY_THRESHOLD = 0.003
# G-test thresholds: a strict one for testing millions of terms, and a looser one for the few left.
_CERTAIN, _SIGNIFICANT = 40, 20

EVIDENCE_SCHEMA = "votes long, strengths array<double>, terms array<int>"


def _iter_term_hashes(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (document indices, term hashes) for whole words, then for each stem length."""
    doc_indices = offsets_to_parent_indices(tokens.bounds)
    yield doc_indices, tokens.hashes() & ~_STEM_FLAG
    for stem_length in STEM_BYTES:
        longer_tokens = np.flatnonzero(tokens.lengths > stem_length)
        doc_indices = doc_indices[longer_tokens]
        tokens = tokens.select(longer_tokens)
        yield doc_indices, tokens.hashes(
            np.full_like(tokens.lengths, stem_length)
        ) | _STEM_FLAG


def _count_term_occurrences(
    tokens: Tokens, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (document indices, term ids, counts) for the terms of a sorted vocabulary."""
    num_buckets = 1 << 18
    is_occupied = np.zeros(num_buckets, bool)
    is_occupied[vocabulary % num_buckets] = True
    matches = []
    for doc_indices, hashes in _iter_term_hashes(tokens):
        candidates = np.flatnonzero(is_occupied.take(hashes & (num_buckets - 1)))
        term_ids = np.searchsorted(vocabulary, hashes[candidates])
        in_vocabulary = np.append(vocabulary, -1)[term_ids] == hashes[candidates]
        matches.append(np.stack([doc_indices[candidates], term_ids])[:, in_vocabulary])
    doc_indices, term_ids = np.concatenate(matches, axis=1)
    order = np.argsort(doc_indices, kind="stable")
    return count_hashes_per_parent(doc_indices[order], term_ids[order])


def _find_candidate_terms(examples: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the sorted hashes of terms that occur mostly in toxic examples, and in at least two."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 4 << 20):
            for occurrences in _iter_term_hashes(Tokens.terms(block["text"])):
                doc_indices, hashes, _ = count_hashes_per_parent(*occurrences)
                packed_keys = hashes << 1 | block["label"].to_numpy()[doc_indices]
                packed_keys, doc_counts = np.unique(packed_keys, return_counts=True)
                columns = [packed_keys >> 1, doc_counts * (packed_keys & 1), doc_counts]
                yield pa.record_batch(columns, ["term", "toxic", "texts"])

    candidates = (
        examples.mapInArrow(count_doc_frequencies, "term long, toxic long, texts long")
        .groupBy("term")
        .agg(*to_aliased_columns(toxic="sum(toxic)", texts="sum(texts)"))
        .filter(f"toxic >= 2 AND toxic / texts > {(1 + toxic_rate) / 2}D")
        .select("term")
    )
    return np.sort(candidates.toArrow()["term"].to_numpy())


def _g_statistic(labels: np.ndarray, toxic_rate: float) -> float:
    """Return the one-sided G statistic for labels being toxic more often than ``toxic_rate``."""
    observed = np.array([labels.sum(), len(labels) - labels.sum()])
    expected = len(labels) * np.array([toxic_rate, 1 - toxic_rate])
    if observed[0] <= expected[0]:
        return 0.0
    return float(2 * observed @ np.log(np.maximum(observed, 1) / expected))


def _select_discriminative_terms(
    postings: Mapping[int, np.ndarray], labels: np.ndarray
) -> list[int]:
    """Select terms with a two-stage G-test and return them by descending overall score.

    Terms that reach the strict threshold are always kept. The rest must be significant on the
    examples that those terms do not cover.
    """
    scores = {
        term: _g_statistic(labels[indices], labels.mean())
        for term, indices in postings.items()
    }
    strong_terms = {term for term in postings if scores[term] >= _CERTAIN}
    uncovered = np.ones(len(labels), bool)
    for term in strong_terms:
        uncovered[postings[term]] = False
    residual_rate = max(
        (labels[uncovered].sum() + 1) / (uncovered.sum() + 2), labels.mean() / 4
    )

    def is_discriminative(term: int) -> bool:
        indices = postings[term][uncovered[postings[term]]]
        return (
            term in strong_terms
            or _g_statistic(labels[indices], residual_rate) >= _SIGNIFICANT
        )

    return sorted(filter(is_discriminative, postings), key=scores.get, reverse=True)


def mine_lexicons(examples: DataFrame) -> tuple[np.ndarray, dict[str, list[int]]]:
    """Return the ``text`` terms associated with ``label`` 1, and lexicons of discriminative ones."""
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.int64), {}
    candidates = _find_candidate_terms(examples, toxic_rate)
    doc_terms = examples.select(
        "label", LabellingFunctions.of({}, {}, candidates).evidence("text")["terms"]
    )
    labels, terms = doc_terms.toArrow().columns
    doc_indices = pc.list_parent_indices(terms).to_numpy()
    term_ids = pc.list_flatten(terms).to_numpy()
    docs_by_term = np.split(
        doc_indices[np.argsort(term_ids)], np.cumsum(np.bincount(term_ids))
    )

    def build_lexicons(name: str, kind: int, num_lexicons: int) -> dict[str, list[int]]:
        postings = {
            term: docs_by_term[i]
            for i, term in enumerate(candidates)
            if term & _STEM_FLAG == kind
        }
        selected = _select_discriminative_terms(postings, labels.to_numpy())
        return {
            f"mined_{name}_{i + 1}": selected[i::num_lexicons]
            for i in range(num_lexicons)
        }

    return candidates, build_lexicons("words", 0, WORD_VOTERS) | build_lexicons(
        "stems", _STEM_FLAG, STEM_VOTERS
    )


def hash_lexicons(lexicons: Mapping[str, str]) -> dict[str, list[int]]:
    """Convert each lexicon's words to term hashes."""
    return {
        name: list(next(_iter_term_hashes(Tokens.terms(pa.array([words]))))[1])
        for name, words in lexicons.items()
    }


@dataclass(frozen=True)
class LabellingFunctions:
    """Labelling functions that either vote a text toxic or abstain.

    Each lexicon or pattern votes when it matches. Two additional functions vote when a text has
    multiple lexicon word matches or a high density of them.
    """

    names: tuple[str, ...]
    vocabulary: np.ndarray
    in_lexicon: np.ndarray
    patterns: tuple[str, ...]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, list[int]],
        patterns: Mapping[str, str],
        extra_terms: np.ndarray,
    ) -> LabellingFunctions:
        """Build labelling functions that also report occurrences of ``extra_terms``."""
        lexicon_terms = np.array(
            [term for terms in lexicons.values() for term in terms], np.int64
        )
        vocabulary = np.union1d(lexicon_terms, extra_terms)
        in_lexicon = np.zeros((len(lexicons), len(vocabulary)), bool)
        for row, terms in zip(in_lexicon, lexicons.values(), strict=True):
            row[np.searchsorted(vocabulary, terms)] = True
        names = (*lexicons, *patterns, "repeated", "dense")
        return cls(names, vocabulary, in_lexicon, tuple(patterns.values()))

    def _examine(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.terms(texts)
        doc_indices, term_ids, counts = _count_term_occurrences(tokens, self.vocabulary)
        is_lexicon_word = self.in_lexicon.any(axis=0) & (
            self.vocabulary & _STEM_FLAG == 0
        )
        *hits, word_hits = (
            np.bincount(doc_indices, counts * term_mask[term_ids], len(texts))
            for term_mask in (*self.in_lexicon, is_lexicon_word)
        )
        for pattern in self.patterns:
            hits.append(
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .to_numpy(False)
            )
        word_counts = np.diff(tokens.bounds)
        hits = np.column_stack(
            [
                *hits,
                np.maximum(word_hits - 1, 0),
                word_hits > DENSITY_THRESHOLD * word_counts,
            ]
        )
        votes = (hits > 0) @ (1 << np.arange(len(self.names)))
        strengths = as_column(np.log1p(np.column_stack([hits, word_counts / 1000])))
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        fields = votes, strengths, to_list_array(offsets, term_ids.astype(np.int32))
        return pa.StructArray.from_arrays(fields, ["votes", "strengths", "terms"])

    def evidence(self, text_col: str) -> Column:
        """Apply the labelling functions to a text column.

        Returns a struct of ``votes`` (a bitmask), ``strengths`` (log-scaled hit counts and text
        length) and ``terms`` (vocabulary indices of the matched terms).
        """

        @arrow_udf(EVIDENCE_SCHEMA)
        def extract_evidence(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._examine(block["text"]) for block in blocks])

        return extract_evidence(text_col)
