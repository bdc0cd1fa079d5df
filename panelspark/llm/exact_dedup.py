"""Exact deduplication with stateful streaming, using only built-in functions.

One stream reads each document file once and appends every row's digest, id and location (file and
row index) to a ledger. A second stream aggregates the ledger into RocksDB state with no TTL,
storing the surviving row's id and location and the row count for each digest. The state holds no
text. When digests match, both texts are fetched by location and compared in full.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.corpus import salted_left_join, lookup, session_settings
from panelspark.session import checkpoint, literal_frame, new_scratch_path
from panelspark.sources.files import Folder

SHA_256_EXPR = "sha2(text, 256)"
BYTES_PER_BATCH = 256 << 30

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = "digest string, doc_id long, file string, position long"
_STATE_SCHEMA = (
    "digest string, keep_id long, keep_file string, keep_position long, members long"
)
# Match every whitespace run except a single space, which is already normalised.
_NORMALISED_TEXT_EXPR = r"regexp_replace(coalesce(text, ''), r'[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+', ' ')"
_SURVIVOR_EXPR = "min(struct(doc_id IS NULL AS unnamed, doc_id, file, position))"
_SURVIVOR_COLUMNS = (
    "keeper.doc_id AS keep_id",
    "keeper.file AS keep_file",
    "keeper.position AS keep_position",
)
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def _select_texts_with_location(documents: DataFrame) -> DataFrame:
    location_cols = "_metadata.file_path AS file", "_metadata.row_index AS position"
    return documents.selectExpr(
        "doc_id", *location_cols, f"{_NORMALISED_TEXT_EXPR} AS text"
    )


class IncrementalDeduplicator:
    """Incrementally deduplicates texts in a Parquet file or a folder that receives new files.

    ``state_dir`` holds the ledger and the state, so a later run can resume where this one stopped.
    Input files must not change once written. ``digest_expr`` is a SQL expression over the
    normalised ``text``; a weak hash slows the run but never merges different texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        digest_expr: str = SHA_256_EXPR,
    ) -> None:
        self._spark = spark
        self._state_dir = state_dir
        self._digest = digest_expr
        # The streaming file source only accepts a single file as a glob pattern.
        self._files = re.sub(r"([^/]+)/*$", r"{\1}", str(path))

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._state_dir}/{checkpoint_name}"
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            writer.trigger(availableNow=True).start().awaitTermination()

    def catch_up(self, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
        """Ingest files added since the last call into the ledger and the state store."""

        def read_stream(path: str, schema: str) -> DataFrame:
            reader = self._spark.readStream.option(
                "maxBytesPerTrigger", bytes_per_batch
            )
            return reader.option("maxFileAge", "36500d").schema(schema).parquet(path)

        ledger_path = f"{self._state_dir}/ledger"
        entries = _select_texts_with_location(
            read_stream(self._files, _DOCUMENT_SCHEMA)
        ).selectExpr(f"string({self._digest}) AS digest", "doc_id", "file", "position")
        self._drain(
            entries.writeStream.format("parquet").option("path", ledger_path), "intake"
        )
        by_digest = read_stream(ledger_path, _LEDGER_SCHEMA).groupBy("digest")
        by_digest = by_digest.agg(
            *to_aliased_columns(keeper=_SURVIVOR_EXPR, members="count(*)")
        )
        self._drain(by_digest.writeStream.outputMode("update").format("noop"), "state")

    def state(self) -> DataFrame:
        """Return ``keep_id``, ``keep_file``, ``keep_position`` and ``members`` per ``digest``."""
        if not Folder(self._spark, self._state_dir).names("state/commits"):
            return literal_frame(self._spark, [], _STATE_SCHEMA)
        raw_state = self._spark.read.format("statestore").load(
            f"{self._state_dir}/state"
        )
        entries = raw_state.select("key.*", "value.*").toDF(
            "digest", "keeper", "members"
        )
        return entries.selectExpr("digest", *_SURVIVOR_COLUMNS, "members")

    def _compared(
        self, candidates: DataFrame, duplicate_digests: DataFrame
    ) -> DataFrame:
        """Add ``variant``: empty if the text equals the survivor's, else '=' plus the text."""
        location_cols = ["file", "position"]
        documents = _select_texts_with_location(
            self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._files)
        )
        candidate_locations = lookup(
            checkpoint(candidates.select(*location_cols, "digest"))
        )
        texts = checkpoint(documents.join(candidate_locations, location_cols))
        survivors = duplicate_digests.selectExpr(
            "keep_file AS file", "keep_position AS position", "members"
        )
        survivors = survivors.join(texts, location_cols).selectExpr(
            "digest", "text AS kept_text", "members"
        )
        return salted_left_join(
            texts, checkpoint(survivors), ["digest"], "file, position"
        ).selectExpr(
            "digest",
            "doc_id",
            *location_cols,
            "IF(text = kept_text, '', '=' || text) AS variant",
        )

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every ingested row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, followed
        by the row's location as ``file`` and ``position``.
        """
        ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self._state_dir}/ledger"
        )
        with session_settings(self._spark, _ROCKSDB_STATE_CONF):
            duplicate_digests = checkpoint(self.state().filter("members > 1"))
        flagged_digests = duplicate_digests.selectExpr(
            "digest", "members", "true AS is_hit"
        )
        entries = salted_left_join(
            ledger, flagged_digests, ["digest"], "file, position"
        )
        candidates = checkpoint(
            self._compared(entries.filter("is_hit"), duplicate_digests)
        )
        groups = (
            candidates.groupBy("digest", "variant")
            .agg(*to_aliased_columns(keeper=_SURVIVOR_EXPR, members="count(*)"))
            .selectExpr(
                "digest",
                "variant",
                *_SURVIVOR_COLUMNS,
                "members",
                "members AS group_size",
            )
        )
        resolved = salted_left_join(
            candidates, checkpoint(groups), ["digest", "variant"], "file, position"
        )
        is_survivor = "file = keep_file AND position = keep_position AS kept"
        ledger_cols = "digest", "file", "position"
        return resolved.selectExpr(
            "doc_id", "keep_id", "group_size", is_survivor, *ledger_cols
        ).union(
            entries.filter("is_hit IS NULL").selectExpr(
                "doc_id", "doc_id", "1L", "true", *ledger_cols
            )
        )


def find_exact_duplicates(
    spark: SparkSession,
    path: str,
    state_dir: str | None = None,
    digest_expr: str = SHA_256_EXPR,
) -> DataFrame:
    """Run ``IncrementalDeduplicator`` on the documents at ``path`` and return its per-row results.

    Texts of any length are duplicates if they are identical after collapsing each run of ASCII
    whitespace to one space; null is treated as empty. The smallest ``doc_id`` in each group is
    kept, even if it arrives last. Null ids sort last, and ties, including repeated rows, are broken
    by file order. Only ``doc_id`` and ``text`` are read, so column names cannot collide. Empty
    input produces empty output.
    """
    deduplicator = IncrementalDeduplicator(
        spark, path, state_dir or new_scratch_path(spark), digest_expr
    )
    deduplicator.catch_up()
    return deduplicator.verdicts()
