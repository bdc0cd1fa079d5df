"""Tests for the label model on simulated votes and the toxicity classifier on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm.label_model import LabelModel
from panelspark.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from panelspark.llm.toxicity import fit_toxicity
from panelspark.llm.voters import hash_lexicons
from tests.llm.corpora import (
    data_dir,
    make_documents_table,
    to_partitioned_df,
    generate_text,
    collect_records,
    sample,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.1, 0.03, 0.1], [0.7, 0.6, 0.4, 0.5, 0.8, 0.1]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    correlated_votes = votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[voted].mean() for voted in votes.T], abs=0.02
    )
    assert model.parents[6] == 3 or model.parents[3] == 6
    assert model.correlations[3, 6] > 0.85 and abs(model.correlations[0, 1]) < 0.03
    correlated_pair_only = np.array([[0, 0, 0, 1, 0, 0, 1]], bool)
    expected = true_labels[(votes == correlated_pair_only).all(axis=1)].mean()
    assert model.posterior(correlated_pair_only) == pytest.approx(expected, abs=0.01)


def test_classifies_held_out_documents_despite_flipped_labels(spark, tmp_path):
    rng = random.Random(0)
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    true_labels = {row["doc_id"]: row["toxic"] for row in sample("labels")}
    # Add synthetic insults that do not appear in any built-in lexicon.
    for doc_id in range(10_000, 10_600):
        true_labels[doc_id] = int(doc_id % 7 == 0)
        insults = rng.sample(
            ["grax", "plonk", "zurk", "vrell", "snib"], 3 * true_labels[doc_id]
        )
        texts[doc_id] = " ".join([generate_text(doc_id), *insults])
    label_rows = [
        {"doc_id": key, "toxic": label ^ is_held_out(key)}
        for key, label in true_labels.items()
    ]
    label_rows += [
        label_rows[0],
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
    ]
    tables = {
        "documents": make_documents_table(texts.items()),
        "labels": pa.Table.from_pylist(label_rows, LABELS_SCHEMA),
    }

    scores_pdf = toxicity_scores(spark, data_dir(tmp_path, **tables)).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(texts)
    assert (scores_pdf.held_out == scores_pdf.doc_id.map(is_held_out)).all()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    test_pdf = (
        scores_pdf[scores_pdf.held_out]
        .assign(truth=scores_pdf.doc_id.map(true_labels))
        .dropna()
    )
    assert (
        2
        * test_pdf.predicted
        @ test_pdf.truth
        / (test_pdf.predicted + test_pdf.truth).sum()
        > 0.9
    )


def test_learns_rare_insult_among_thousands_of_frequent_ones(spark):
    # Synthetic insults: 2,500 appear in 20 documents each, and one appears in only 8.
    rng = random.Random(0)
    common_insults = [f"x{i:03x}" for i in range(2_500)]
    texts = [" ".join(rng.sample(common_insults[i % 5 :: 5], 500)) for i in range(100)]
    texts += [f"{generate_text(i)} grax" for i in range(8)] + [
        generate_text(i) for i in range(8, 308)
    ]
    labels = [{"doc_id": i, "toxic": int(i < 108)} for i in range(len(texts))]
    docs_df = to_partitioned_df(spark, make_documents_table(enumerate(texts)))
    model = fit_toxicity(
        docs_df, to_partitioned_df(spark, pa.Table.from_pylist(labels, LABELS_SCHEMA))
    )

    unseen_df = to_partitioned_df(
        spark,
        make_documents_table(
            [(0, generate_text(999)), (1, f"{generate_text(999)} grax")]
        ),
    )
    scores = {
        row["doc_id"]: row["score"] for row in collect_records(model.score(unseen_df))
    }
    assert scores[0] < TOXICITY_THRESHOLD < scores[1]
    insult_hashes = hash_lexicons({"all": " ".join([*common_insults, "grax"])})["all"]
    assert np.isin(insult_hashes, model.voters.vocabulary).all()


def test_trains_without_labels_and_scores_edge_case_rows(spark):
    # The abusive text is synthetic test data.
    rng = random.Random(0)
    toxic_terms = ["idiot", "scum", "pathetic", "shut up", "bullshit"]
    texts = [
        " ".join([generate_text(i), *rng.sample(toxic_terms, 3 * (i % 5 == 0))])
        for i in range(300)
    ]
    unlabelled_df = to_partitioned_df(
        spark,
        make_documents_table([*enumerate(texts), (None, None)]),
        ["label", "votes"],
    )
    model = fit_toxicity(
        unlabelled_df, to_partitioned_df(spark, LABELS_SCHEMA.empty_table())
    )

    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, texts[5]),
        (3, texts[1]),
        (3, texts[1]),
        (4, long_text),
    ]
    rows.append((5, f"{long_text} You PATHETIC idiot, scum!"))
    docs_df = to_partitioned_df(
        spark,
        make_documents_table(rows),
        ["score", "features", "probability", "terms", "row"],
    )
    actual = collect_records(model.score(docs_df))
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == 7 and {row["features"] for row in actual} == {"extra"}
    assert scores[1] == scores[2] < 0.1 and scores[3] < 0.1 and scores[None] > 0.9
    assert scores[4] < TOXICITY_THRESHOLD < scores[5]


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = data_dir(
        tmp_path, documents=make_documents_table([]), labels=LABELS_SCHEMA.empty_table()
    )
    assert collect_records(toxicity_scores(spark, input_dir)) == []
