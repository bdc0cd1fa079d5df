"""Pack tokenised documents into fixed-length sequences using best-fit decreasing.

Chunks are hash-partitioned into shards of bounded size. Spark sorts each shard by descending length,
and a task streams over it, placing each chunk in the open sequence with the smallest remaining
capacity that fits. A segment tree over the remaining capacities finds that sequence in logarithmic
time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from panelspark.functions.expressions import to_aliased_columns
from panelspark.llm.corpus import BATCH_BYTES, nest_row, unnest_row
from panelspark.llm.encoding import BlockEncoder
from panelspark.llm.tokens import iter_text_blocks
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

CAPACITY = 2048
# Each shard leaves about one sequence half empty, which is negligible at this shard size.
DOCUMENTS_PER_SHARD = 50_000

_CHUNK_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_CHUNKS_PER_BATCH = 1024


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf r of the segment tree holds r if some sequence has exactly that much capacity left, and 0
    otherwise. Each internal node holds the maximum of its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _refresh(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] < length:
            sequence, remaining = self._opened, self._capacity
            self._opened += 1
        else:
            remaining = self._tightest_room(length)
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence)
            self._refresh(remaining - length)
        return sequence, self._capacity - remaining


def tokenise_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text`` in full into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every document ends with ``eos_token_id``, which is the only token for a null or empty text. Only
    documents longer than ``capacity`` are split, and every chunk but the first is always full.
    ``ids`` holds little-endian uint32 token ids, and ``start`` is the chunk's token offset in the
    document. Every row produces its own chunks, even if it is a duplicate or has a null ``doc_id``.
    Other columns aren't read. The tokenizer file is broadcast, so executors don't need a local copy.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        eos = np.array([eos_token_id], "<u4")
        for block in iter_text_blocks(batches, BATCH_BYTES):
            encoder = encoder or BlockEncoder(broadcast_tokenizer.value)
            encoded = encoder.encode(block["text"])
            for doc_id, ids in zip(block["doc_id"].to_pylist(), encoded, strict=True):
                ids = np.concatenate([ids, eos])
                bounds = [0, *reversed(range(len(ids), 0, -capacity))]
                for chunk_idx, (start, stop) in enumerate(pairwise(bounds)):
                    yield doc_id, chunk_idx, start, stop - start, ids[
                        start:stop
                    ].tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_chunks(batches), _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHUNK_TYPE))
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(tokenise, from_arrow_schema(pa.schema(_CHUNK_TYPE)))


def compute_shard_count(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards needed, given that each document has at most one partial chunk."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def pack_chunks(chunks: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, packing sequences contiguously from 0.

    Ties in length are broken by ``doc_id`` and ``piece``, so results are deterministic regardless of
    partitioning. Duplicate chunks are each placed, and empty input produces empty output. Other
    columns pass through, including nulls, unless overwritten by an output column of the same name.
    Omit ``ids`` to shuffle only the packing metadata.
    """

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            assignments = np.zeros((2, len(batch)), np.int64)
            lengths = batch["length"].to_pylist()
            for i, shard in enumerate(batch["shard"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                sequence, offset = packer.place(lengths[i])
                assignments[:, i] = sequence * shards + shard, offset
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    shard_expr = f"pmod(xxhash64(doc_id, piece, length), {shards})"
    sorted_chunks = (
        nest_row(chunks, shard=shard_expr, length="length")
        .repartition(shards, "shard")
        .sortWithinPartitions(
            "shard", desc("length"), "row.doc_id", "row.piece", F.hash("row")
        )
    )
    schema = (
        StructType([sorted_chunks.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unnest_row(
        sorted_chunks.mapInArrow(assign_sequences, schema),
        sequence_id="sequence_id",
        offset="offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*to_aliased_columns(pieces=sorted_chunks_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> joined || more) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
