"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Produces the same clusters as verifying every pair in every LSH bucket, without enumerating those
pairs:

1. Collapse documents with identical shingles to one representative.
2. Verify each bucket member against the bucket's most central document. This resolves groups of
   near duplicates of any size in linear time.
3. Search for further edges in buckets that still span several clusters. A document can only have
   such an edge if most of its weight is on shingles that also occur in another cluster, which prunes
   the many documents that merely share a passage. Compare the rest in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.components import connected_components
from panelspark.llm.corpus import (
    Materializer,
    salted_left_join,
    nest_row,
    lookup,
    scratch_tables,
    unnest_row,
)
from panelspark.llm.prob_minhash import Shingles
from panelspark.llm.tokens import to_binary_array, iter_text_blocks
from panelspark.operators.blocks import as_column
from panelspark.operators.keys import first_per_key
from panelspark.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Short texts count as this many bytes, so a tile's byte limit also bounds its document count.
_MIN_LOAD = 1024


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair exactly at the threshold fails to share a bucket with probability
    3e-6. ``tile_bytes`` limits the text size on each side of a tile and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    tile_bytes: int = 256 << 10


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = Shingles.of(block["text"], config.shingle_words)
            fingerprints = to_binary_array(
                2 * np.arange(len(block) + 1), shingles.fingerprints().ravel()
            )
            buckets = as_column(shingles.bands(config.bands, config.rows_per_band))
            block = block.drop_columns("text").append_column(
                "fingerprint", fingerprints
            )
            yield block.append_column("buckets", buckets)

    sized_texts = texts.selectExpr(
        "*", f"greatest(octet_length(text), {_MIN_LOAD}) AS load"
    )
    schema = "doc_id long, load int, fingerprint binary, buckets array<long>"
    return sized_texts.mapInArrow(sketch_batches, schema)


def _find_edges_in_blocks(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Find edges between clusters by comparing each ``probe`` with all documents in its ``block``.

    Probes and documents are both hash-partitioned into chunks, and a tile pairs one chunk of each.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"], config.shingle_words)
        probes = np.flatnonzero(tile["probe"].to_numpy())
        edges = list(
            shingles.links(tile["class_id"].to_numpy(), probes, config.threshold)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    chunk_aggs = to_aliased_columns(
        members="count(*)",
        probe_chunks=f"ceil(sum(IF(probe, load, 0)) / {config.tile_bytes})",
        chunks=f"ceil(sum(load) / {config.tile_bytes})",
    )
    doc_tiles = "transform(sequence(0, probe_chunks - 1), i -> i * chunks + chunk)"
    probe_tiles = "IF(probe, sequence(probe_chunk * chunks, (probe_chunk + 1) * chunks - 1), array())"
    tile_assignments = (
        salted_left_join(
            members,
            checkpoint(members.groupBy("block").agg(*chunk_aggs)),
            ["block"],
            "doc_id",
        )
        .selectExpr("*", "pmod(xxhash64(doc_id), probe_chunks) AS probe_chunk")
        .selectExpr("*", "pmod(xxhash64(doc_id), chunks) AS chunk")
        .selectExpr("*", f"explode(array_union({doc_tiles}, {probe_tiles})) AS tile")
        .withColumn("probe", expr("probe AND tile DIV chunks = probe_chunk"))
        .select("block", "tile", "doc_id", "class_id", "probe")
    )
    tiles = tile_assignments.join(texts, "doc_id").groupBy("block", "tile")
    return tiles.applyInArrow(compare_tile, "one long, other long")


def _find_shared_buckets(
    representatives: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the members of multi-document buckets, with the most central member as ``leader``.

    The most central member is the one with the most bucket collisions. Among edited copies this is
    the original or the closest copy to it, and therefore the one most others are similar to.
    """
    members = representatives.selectExpr("doc_id", "load", "explode(buckets) AS bucket")
    bucket_sizes = members.groupBy("bucket").agg(
        *to_aliased_columns(size="count(*)", members="count(*)")
    )
    members = salted_left_join(
        members, materialize(bucket_sizes.filter("size > 1")), ["bucket"], "doc_id"
    ).dropna()
    members = materialize(
        members.selectExpr("*", "sum(size - 1) OVER (PARTITION BY doc_id) AS company")
    )
    leader_aggs = to_aliased_columns(
        leader="min(struct(-company, doc_id)).doc_id", members="count(*)"
    )
    return salted_left_join(
        members,
        materialize(members.groupBy("bucket").agg(*leader_aggs)),
        ["bucket"],
        "doc_id",
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several clusters.

    Members outside the cluster with the largest total ``load`` are marked as probes. Buckets with
    identical members share one ``block``.
    """
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        *to_aliased_columns(
            members="count(*)", load="sum(load)", company="bit_xor(xxhash64(doc_id))"
        )
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        *to_aliased_columns(
            members="sum(members)", block="bit_xor(company)", classes="count(*)"
        ),
        *to_aliased_columns(heaviest="max(struct(load, class_id)).class_id"),
    )
    joined = salted_left_join(
        members, checkpoint(bucket_stats.filter("classes > 1")), ["bucket"], "doc_id"
    )
    return joined.filter("classes > 1").selectExpr(
        *members.columns, "block", "class_id != heaviest AS probe"
    )


def _filter_link_candidates(
    candidates: DataFrame, config: NearDedupConfig, materialize: Materializer
) -> DataFrame:
    """Return the ids of texts whose weight fraction on cross-cluster shingles meets the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = Shingles.of(block["text"], config.shingle_words)
            shingle_rows = block.select(["doc_id", "class_id"]).take(shingles.owners)
            shingle_rows = shingle_rows.append_column(
                "shingle", pa.array(shingles.hashes)
            )
            yield shingle_rows.append_column("share", pa.array(shingles.shares))

    schema = "doc_id long, class_id long, shingle long, share double"
    weighted_shingles = materialize(candidates.mapInArrow(explode_shingles, schema))
    aggs = to_aliased_columns(
        is_foreign="min(class_id) < max(class_id)", members="count(*)"
    )
    shared_shingles = materialize(
        weighted_shingles.groupBy("shingle").agg(*aggs).filter("is_foreign")
    )
    return checkpoint(
        salted_left_join(weighted_shingles, shared_shingles, ["shingle"], "doc_id")
        .filter("is_foreign")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(share="round(sum(share), 9)"))
        .filter(col("share") >= config.threshold)
        .select("doc_id")
    )


def _find_duplicates(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all but the smallest id in each cluster."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, config))
        aggs = to_aliased_columns(first="min(doc_id)", members="count(*)")
        duplicate_groups = materialize(
            sketches.groupBy("fingerprint").agg(*aggs).filter("members > 1")
        )
        sketches = salted_left_join(
            sketches, duplicate_groups, ["fingerprint"], "doc_id"
        )
        members = _find_shared_buckets(
            sketches.filter("doc_id = coalesce(first, doc_id)"), materialize
        )

        leader_blocks = materialize(
            members.selectExpr("leader AS block", "doc_id", "load").distinct()
        )
        texts = materialize(
            texts.join(lookup(leader_blocks.select("doc_id")), "doc_id", "left_semi")
        )
        leader_blocks = leader_blocks.selectExpr(
            "*", "doc_id AS class_id", "doc_id = block AS probe"
        )
        clusters = connected_components(
            _find_edges_in_blocks(leader_blocks, texts, config)
        )

        members = members.join(lookup(clusters), "doc_id", "left").selectExpr(
            "bucket", "doc_id", "load", "coalesce(class_id, doc_id) AS class_id"
        )
        members = materialize(_find_unresolved_buckets(members).drop("block", "probe"))
        candidates = texts.join(
            members.select("doc_id", "class_id").distinct(), "doc_id"
        )
        members = members.join(
            lookup(_filter_link_candidates(candidates, config, materialize)), "doc_id"
        )
        unresolved_blocks = materialize(
            _find_unresolved_buckets(members).drop("bucket").distinct()
        )

        exact_duplicates = sketches.filter("doc_id > first").select("doc_id", "first")
        edges = clusters.union(exact_duplicates).union(
            _find_edges_in_blocks(unresolved_blocks, texts, config)
        )
        return connected_components(edges)


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates, adding ``class_id`` and ``kept`` columns.

    ``class_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    document. Texts are compared in full, regardless of length. Two texts share an edge if the
    probability Jaccard similarity of their lowercased, count-weighted word shingles is at or above
    the threshold. A text with too few words becomes a single shingle, so all null and blank texts
    form one cluster.

    Rows with the same ``doc_id`` are treated as one document and get the same result. Rows with a
    null id can't be matched, so they have no cluster and are kept. Empty input produces empty
    output. Other columns pass through, including nulls, unless overwritten by an output column of
    the same name.
    """
    joined = nest_row(docs, doc_id="doc_id").join(
        lookup(_find_duplicates(docs, config)), "doc_id", "left"
    )
    return unnest_row(
        joined, class_id="coalesce(class_id, doc_id)", kept="class_id IS NULL"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster, plus rows with a null id."""
    duplicate_ids = checkpoint(
        docs.groupBy("doc_id").count().dropna().filter("count > 1")
    )
    near_duplicates = lookup(_find_duplicates(docs, config))
    deduped = nest_row(docs, doc_id="doc_id").join(
        near_duplicates, "doc_id", "left_anti"
    )
    if duplicate_ids.isEmpty():
        return unnest_row(deduped)
    first_per_id = first_per_key(
        deduped.filter("doc_id IS NOT NULL"), ["doc_id"], "row.text"
    )
    return unnest_row(first_per_id.union(deduped.filter("doc_id IS NULL")))
