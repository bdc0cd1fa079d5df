"""Vectorised tokenisation and hashing of text blocks, without allocating a string per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Reserve 12 of the 64 bits for the parent index, so one sort can order the tokens of many texts.
HASH_BITS = 52
BLOCK_BYTES = 1 << 20
_PARENTS_PER_SORT = 1 << (64 - HASH_BITS)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers, returning unsigned values."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate 64-bit hashes to their top ``HASH_BITS`` bits."""
    return (hashes >> (64 - HASH_BITS)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from element offsets and fixed-width values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        block_ids = counts_to_offsets(sizes)[:-1] // block_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def count_hashes_per_parent(
    parents: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (parent index, hash) pairs with counts. ``parents`` must be sorted."""
    packed = (parents << HASH_BITS | hashes).view(np.uint64)
    sort_boundaries = np.arange(0, parents.max(initial=0) + 1, _PARENTS_PER_SORT)
    for start, end in pairwise(
        [*np.searchsorted(parents, sort_boundaries), len(parents)]
    ):
        packed[start:end].sort()
    is_group_start = np.ones(len(parents), bool)
    is_group_start[1:] = (packed[1:] != packed[:-1]) | (parents[1:] != parents[:-1])
    group_starts = np.flatnonzero(is_group_start)
    distinct_hashes = packed.view(np.int64)[group_starts] & ((1 << HASH_BITS) - 1)
    return (
        parents[group_starts],
        distinct_hashes,
        np.diff(group_starts, append=len(parents)),
    )


@dataclass(frozen=True)
class Tokens:
    """The tokens of a text block, stored as UTF-8 byte ranges. Null texts have no tokens."""

    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        """Split texts on ASCII whitespace."""
        content, text_offsets = _to_newline_terminated_bytes(texts)
        return cls._runs(
            content, text_offsets, (content != 0x20) & (content - np.uint8(9) > 4)
        )

    @classmethod
    def terms(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        """Lowercase texts and split on whitespace and ASCII, Latin-1 or general punctuation."""
        content, text_offsets = _to_newline_terminated_bytes(pc.utf8_lower(texts))
        in_token = _IS_LETTER.take(content)
        latin = np.flatnonzero(content == 0xC2)
        general = np.flatnonzero(content == 0xE2)
        general = general[content[general + 1] == 0x80]
        in_token[
            np.concatenate([latin, latin + 1, general, general + 1, general + 2])
        ] = False
        return cls._runs(content, text_offsets, in_token)

    @classmethod
    def _runs(
        cls, content: np.ndarray, text_offsets: np.ndarray, in_token: np.ndarray
    ) -> Tokens:
        edges = np.flatnonzero(np.diff(in_token, prepend=False))
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        return cls(padded, text_offsets, edges[::2].copy(), edges[1::2] - edges[::2])

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.starts, self.text_bounds)

    def select(self, selection: np.ndarray) -> Tokens:
        """Select tokens by boolean mask or index array."""
        return Tokens(
            self.content,
            self.text_bounds,
            self.starts[selection],
            self.lengths[selection],
        )

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset together with the remaining token length."""
        sliding_windows = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        chunks = sliding_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        return mix64(chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def hashes(self, lengths: np.ndarray | None = None) -> np.ndarray:
        """Hash each token, or only its first ``lengths`` bytes if given."""
        lengths = self.lengths if lengths is None else lengths
        token_hashes = self._chunks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_tokens] - 1) >> 3
        indices = np.repeat(long_tokens, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = self._chunks(
            self.starts[indices] + offsets, lengths[indices] - offsets
        )
        token_hashes[long_tokens] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return truncate_hashes(token_hashes)


def _to_newline_terminated_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
    )
