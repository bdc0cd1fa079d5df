"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from panelspark.functions.expressions import is_in
from panelspark.llm.corpus import ARROW_BATCH_CONF, session_settings
from panelspark.llm.exact_dedup import find_exact_duplicates
from panelspark.llm.html_extraction import extract_main_text
from panelspark.llm.identifiers import IDENTIFIER_KINDS
from panelspark.llm.line_dedup import dedup_lines
from panelspark.llm.mixing import cyclic_weights, plan_mix
from panelspark.llm.near_dedup import cluster_near_duplicates
from panelspark.llm.packing import (
    tokenise_into_chunks,
    pack_chunks,
    compute_shard_count,
)
from panelspark.llm.pii import sanitise
from panelspark.llm.quality_rules import assess_quality
from panelspark.llm.toxicity import fit_toxicity
from panelspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCK_LIST,
    classify_urls,
    build_site_rules,
)
from panelspark.session import checkpoint
from panelspark.sources.raw import table_path

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
SITE_VERDICTS = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
    FROM normalised
    WINDOW equal AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest and all PII spans."""

    def serialise_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, s -> {is_in('s.kind', kinds)})"

    return sanitise(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans(kind)})) AS n_{kind}"
            for kind in IDENTIFIER_KINDS
        ),
        f"sha2({serialise_spans(filter_spans(*IDENTIFIER_KINDS))}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match earlier lines from each document, and list which were removed."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(cast(removed_lines AS array<string>), ',') AS removed_lines",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "inclusion",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document in its exact-duplicate group."""
    return find_exact_duplicates(spark, table_path(data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return assess_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document chunks to packed sequences, replacing their token IDs with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenise_into_chunks(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("ids")
    )
    with session_settings(docs.sparkSession, ARROW_BATCH_CONF):
        chunks = checkpoint(chunks.drop("ids"))
    return pack_chunks(chunks, compute_shard_count(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest site ``rule`` that matches its raw URL.

    Other matches, from a block list or a site rule on the canonical URL, appear in ``category``.
    """
    rules = [*build_site_rules(SITE_VERDICTS), *BLOCK_LIST]
    is_site_rule = f"as_written AND {is_in('rule', SITE_VERDICTS)}"
    return classify_urls(read_table(spark, data_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        f"IF({is_site_rule}, rule, NULL) AS rule",
        "verdict",
        f"IF({is_site_rule}, NULL, rule) AS category",
    )
