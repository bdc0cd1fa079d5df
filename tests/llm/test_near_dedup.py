"""Tests for ProbMinHash and near-duplicate clustering against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelspark.llm.components import connected_components
from panelspark.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from panelspark.llm.prob_minhash import Shingles, probability_jaccard
from panelspark.llm.queries import near_duplicates
from tests.llm.corpora import (
    make_documents_table,
    to_partitioned_df,
    generate_words,
    collect_records,
    sample,
    sample_dir,
    words,
)


def count_shingles(text, width=5):
    tokens = words((text or "").lower())
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def similarity(x, y):
    """Compute probability Jaccard from its definition, grouping elements with equal weights."""
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(a / xi, b / yi) for (a, b), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def cluster_by_brute_force(texts):
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        if (
            clusters[a] != clusters[b]
            and similarity(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5))))
def test_probability_jaccard_matches_definition(weights):
    x, y = np.array([*weights, (1, 2)]).T
    shared = (x > 0) & (y > 0)
    expected = similarity(Counter(dict(enumerate(x))), Counter(dict(enumerate(y))))
    assert probability_jaccard(
        (x / x.sum())[shared], (y / y.sum())[shared]
    ) == pytest.approx(expected)


def test_sketch_collision_rate_approximates_weighted_similarity():
    base = generate_words(0, 300)
    texts = [
        " ".join(w)
        for w in (base, base[:200], base + base[:10] * 30, base * 3, base[:1])
    ]
    sketches = Shingles.of(pa.array(texts), 1).sketches(4_096)
    for text, sketch in zip(texts, sketches):
        expected = similarity(count_shingles(texts[0], 1), count_shingles(text, 1))
        assert (sketch == sketches[0]).mean() == pytest.approx(expected, abs=0.025)
        assert (sketch == Shingles.of(pa.array([text]), 1).sketches(4_096)).all()


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 500),
    ]
    actual = connected_components(
        to_partitioned_df(spark, pa.table(list(zip(*edges)), ["a", "b"]))
    ).collect()
    assert sorted(actual) == [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in range(101, 301)
    ]


def test_sample_clusters_match_brute_force(spark):
    actual = dict(
        near_duplicates(spark, sample_dir()).select("doc_id", "class_id").collect()
    )
    assert actual == cluster_by_brute_force(
        {r["doc_id"]: r["text"] for r in sample("documents")}
    )


def test_bucket_leaders_shared_passages_and_tile_boundaries_preserve_recall(
    spark, no_broadcasts
):
    rng = random.Random(0)
    base = generate_words("base", 104)
    long_doc = generate_words("long", 50_000)
    word_lists = [
        base[:70] + generate_words(seed, 4 + seed // 2) for seed in range(40, 0, -1)
    ]
    for _ in range(60):
        word_lists.append(list(base))
        for position in rng.sample(range(104), rng.choice([1, 2, 3])):
            word_lists[-1][position] = f"edit{rng.randrange(2)}"
    word_lists += [long_doc[start : start + 100] for start in range(0, 80, 8)]
    # Include one pair exactly at the similarity threshold and one just below it.
    word_lists += [
        long_doc[500:604],
        long_doc[500:584],
        long_doc[900:1004],
        long_doc[900:983],
        long_doc,
        long_doc[:-9],
    ]
    texts = dict(
        enumerate([*map(" ".join, word_lists), None, "", "\n", "a b", "A\tB", "a c"])
    )
    rows = [*texts.items(), (5, texts[5]), (None, texts[5])]
    docs_df = to_partitioned_df(
        spark, make_documents_table(rows), ["class_id", "bucket", "members", "row"]
    )

    actual = collect_records(
        cluster_near_duplicates(docs_df, NearDedupConfig(tile_bytes=16_000))
    )
    expected = cluster_by_brute_force(texts)
    assert len(actual) == len(rows)
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected | {None: None}
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in actual)
    assert (expected[111], expected[113], expected[115]) == (110, 113, 114)
    assert {row["bucket"] for row in actual} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            cluster_near_duplicates(to_partitioned_df(spark, make_documents_table([])))
        )
        == []
    )
