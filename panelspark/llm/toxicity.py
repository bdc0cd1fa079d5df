"""Toxicity scoring with weak supervision.

Lexicon and regex labelling functions (voters) run on every document. A generative label model
estimates their accuracies and correlations from the votes and produces posterior labels. A linear
classifier is trained on these soft labels, so it can also weight terms that are in no lexicon.
Ground-truth labels are optional: they anchor the label model and are used to mine lexicons for
languages that the built-in ones do not cover.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.corpus import nest_row, scratch_tables, unnest_row
from panelspark.llm.label_model import LabelModel
from panelspark.llm.prob_minhash import Shingles
from panelspark.llm.tokens import iter_text_blocks
from panelspark.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    hash_lexicons,
    mine_lexicons,
)
from panelspark.session import checkpoint, literal_frame

# Vote pattern counts over all documents are collected to the driver, so limit the number of voters.
MAX_VOTERS = 20
_REGULARISATION_STRENGTH = 0.1
_EXAMPLES_PER_TASK = 25_000


def _with_features(evidence: DataFrame, voters: LabellingFunctions) -> DataFrame:
    term_ids = [str(term_id) for term_id in range(len(voters.vocabulary) + 1)]
    vectoriser = CountVectorizerModel.from_vocabulary(
        term_ids, "terms", "present", binary=True
    )
    evidence = evidence.withColumns(
        {
            "terms": col("terms").cast("array<string>"),
            "strengths": array_to_vector("strengths"),
        }
    )
    assembler = VectorAssembler(
        inputCols=["strengths", "present"], outputCol="features"
    )
    with_metadata = evidence.withMetadata(
        "strengths", {"ml_attr": {"num_attrs": len(voters.names) + 1}}
    )
    return assembler.transform(vectoriser.transform(with_metadata))


@dataclass(frozen=True)
class ToxicityModel:
    """Labelling functions together with the fitted label model and classifier."""

    voters: LabellingFunctions
    label_model: LabelModel
    classifier: LogisticRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, computed from that column alone.

        Null text is scored as an empty string, and long texts are not truncated. No shuffle is
        needed: identical texts get identical scores, duplicate rows are kept, and empty input gives
        empty output. Other columns pass through, nulls included. An existing ``score`` is replaced.
        """
        evidence = nest_row(docs, found=self.voters.evidence("text")).select(
            "row", "found.*"
        )
        scored = self.classifier.transform(_with_features(evidence, self.voters))
        return unnest_row(
            scored.withColumn("score", vector_to_array("probability")[1]), score="score"
        )


def _sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by key hash, keeping all if there are at most that many."""
    return df.filter(f"pmod(xxhash64({key}), {max(df.count(), 1)}) < {sample_size}")


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, so copied texts don't skew term statistics."""

    def add_dedup_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = Shingles.of(block["text"], width=5)
            yield block.append_column(
                "family", pa.array(shingles.hashes[shingles.bounds[:-1]])
            )

    schema = "text string, label long, family long"
    examples = labelled.select("text", "label").mapInArrow(add_dedup_key, schema)
    return (
        examples.groupBy("family", "label")
        .agg(*to_aliased_columns(text="min(text)"))
        .drop("family")
    )


def _fit_label_model(
    evidence: DataFrame, voters: LabellingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each ``votes`` pattern."""
    vote_counts = evidence.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    patterns, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    votes = patterns[:, None] >> np.arange(len(voters.names)) & 1 == 1
    model = LabelModel.fit(votes, counts, labels.astype(float))
    unique_patterns, first_indices = np.unique(patterns, return_index=True)
    posteriors = pa.table(
        {"votes": unique_patterns, "posterior": model.posterior(votes[first_indices])}
    )
    return model, evidence.sparkSession.createDataFrame(posteriors)


def _train_classifier(
    examples: DataFrame, voters: LabellingFunctions
) -> LogisticRegressionModel:
    """Fit logistic regression on soft labels, using a posterior-weighted row per example and class.

    Two synthetic examples, with no votes and with all votes, keep the fit defined for any corpus.
    """
    synthetic_rows = [
        ([vote] * len(voters.names) + [0.0], [], vote) for vote in (0.0, 1.0)
    ]
    schema = "strengths array<double>, terms array<int>, posterior double"
    examples = examples.unionByName(
        literal_frame(examples.sparkSession, synthetic_rows, schema)
    )
    count = examples.count()
    weighted = _with_features(examples, voters).selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARISATION_STRENGTH / count,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return estimator.fit(
        checkpoint(weighted.repartition(count // _EXAMPLES_PER_TASK + 1))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and any available ``labels`` (``doc_id``, ``toxic``).

    The label model uses vote counts from all documents. Lexicons of unbounded size are mined from
    up to about ``sample_rows`` labelled documents. The classifier is trained on those documents,
    using their labels as posteriors, plus up to about as many unlabelled ones.

    Label rows containing a null are ignored, and conflicting labels for an id resolve to toxic.
    Documents with a null id are treated as unlabelled, and duplicate rows each contribute votes.
    Other columns are not read.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    labels = labels.groupBy("doc_id").agg(
        *to_aliased_columns(label="bigint(max(boolean(toxic)))")
    )
    with scratch_tables(docs.sparkSession) as materialise:
        sampled_labels = broadcast(
            _sample_by_hash(materialise(labels), "doc_id", sample_rows)
        )
        docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id", "left")
        examples = materialise(_deduplicate_examples(docs.filter("label IS NOT NULL")))
        candidates, mined_lexicons = mine_lexicons(examples)
        voters = LabellingFunctions.of(
            hash_lexicons(lexicons) | mined_lexicons, patterns, candidates
        )
        if len(voters.names) > MAX_VOTERS:
            raise ValueError(
                f"{len(voters.names)} voters are more than {MAX_VOTERS}; merge some"
            )

        evidence = docs.withColumn("found", voters.evidence("text"))
        evidence = materialise(
            evidence.selectExpr("xxhash64(doc_id, text) AS draw", "label", "found.*")
        )
        label_model, posteriors = _fit_label_model(evidence, voters)
        unlabelled = _sample_by_hash(
            evidence.filter("label IS NULL"), "draw", sample_rows
        )
        training = unlabelled.union(evidence.filter("label IS NOT NULL"))
        training = training.join(broadcast(posteriors), "votes").selectExpr(
            "strengths", "terms", "coalesce(label, posterior) AS posterior"
        )
        return ToxicityModel(voters, label_model, _train_classifier(training, voters))
