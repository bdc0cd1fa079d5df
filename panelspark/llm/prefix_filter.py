"""Candidate filters for an exact set-similarity join, applied to one task's lines and postings.

Two sets that meet the similarity threshold share one of their rarest tokens (prefix filter), have
similar sizes (length filter), have enough tokens remaining from the first shared token (positional
filter), and differ in few bits of a parity bitmap (bitmap filter). See Xiao et al. (2008) and
Sandes et al. (2020). None of the filters produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from panelspark.llm.tokens import (
    HASH_BITS,
    Tokens,
    to_list_array,
    counts_to_offsets,
    count_hashes_per_parent,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

FREQUENCY_BITS = 6
# A bitmap has 2 ** tier 64-bit words. Longer lines need wider bitmaps, and lines are only compared
# within a tier.
_TIERS = 7
_MAX_POSITION = 0xFFFF
_PAIRS_PER_BATCH = 1 << 20


def posting_dtype(tier: int) -> np.dtype:
    """Return the dtype of a posting: one prefix token plus the line metadata the filters need."""
    line_fields = [
        ("size", "<i4"),
        ("doc", "<i8"),
        ("line", "<i8"),
        ("bitmap", "<u8", (1 << tier,)),
    ]
    return np.dtype([("token", "<i4"), ("position", "<u2"), *line_fields])


def quantise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantise counts into log-scale buckets that fit in ``FREQUENCY_BITS`` bits."""
    buckets = 2 * np.log2(counts.astype(np.float32) + 1)
    return np.minimum(buckets, (1 << FREQUENCY_BITS) - 1).astype(np.uint8)


@dataclass(frozen=True)
class PrefixFilter:
    """Candidate filters for a Jaccard threshold. Integer bounds keep pairs exactly at it."""

    threshold: Fraction

    def shortest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set for each set size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def longest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each set size."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def overlap(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum token overlap for a match, given the sum of the two set sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return -(-size_sums * numerator // (numerator + denominator))

    def tiers(self, sizes: np.ndarray) -> np.ndarray:
        """Return the lowest tiers that put unrelated lines four standard deviations from matches."""
        tier_limits = [
            (64 << tier) / 2 - 2 * math.sqrt(64 << tier) for tier in range(_TIERS - 1)
        ]
        diff_ratio = 2 * (1 - self.threshold) / (1 + self.threshold)
        return np.searchsorted(tier_limits, sizes * float(diff_ratio))

    def summarise(
        self, block: pa.RecordBatch, frequencies: np.ndarray
    ) -> pa.RecordBatch:
        """Return each non-blank line's location and token set fingerprint, size, prefix and bitmap."""
        words = Tokens.words(block["text"])
        line_ends = np.flatnonzero(words.content == ord("\n"))
        line_of_word = offsets_to_parent_indices(
            np.searchsorted(words.starts, np.append(0, line_ends))
        )
        hashes = words.hashes()
        frequency = frequencies.take(hashes & (len(frequencies) - 1)).astype(np.int64)
        frequency_keys = (
            frequency << (HASH_BITS - FREQUENCY_BITS) | hashes >> FREQUENCY_BITS
        )
        line_of_token, tokens, _ = count_hashes_per_parent(line_of_word, frequency_keys)

        sizes = np.bincount(line_of_token)
        lines = np.flatnonzero(sizes)
        sizes, mixed_hashes = sizes[lines], mix64(tokens)
        starts = counts_to_offsets(sizes)[:-1]
        prefix_sizes = sizes - self.shortest_partner(sizes) + 1
        prefixes = (
            tokens[concat_ranges(starts, prefix_sizes)] >> 15 & 0x7FFFFFFF
        ).astype(np.int32)

        widths = 1 << self.tiers(sizes)
        bitmap_offsets = counts_to_offsets(widths)
        bitmap_indices = np.repeat(bitmap_offsets[:-1], sizes) + (
            tokens & np.repeat(widths - 1, sizes)
        )
        bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
        np.bitwise_xor.at(bitmaps, bitmap_indices, np.uint64(1) << (mixed_hashes >> 58))

        first_lines = np.searchsorted(line_ends, words.text_bounds)
        text_indices = offsets_to_parent_indices(first_lines)[lines]
        columns = {
            "doc": block["doc"].take(text_indices),
            "line": block["first_line"].to_numpy()[text_indices]
            + lines
            - first_lines[text_indices],
            "print_a": np.add.reduceat(mixed_hashes, starts).view(np.int64),
            "print_b": np.add.reduceat(tokens, starts),
            "size": sizes.astype(np.int32),
            "prefix": to_list_array(counts_to_offsets(prefix_sizes), prefixes),
            "bitmap": to_list_array(bitmap_offsets, bitmaps.view(np.int64)),
        }
        return pa.record_batch(columns)

    def postings(self, lines: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tier with postings for the summarised lines that are in it or may match in it."""
        sizes = lines["size"].to_numpy().astype(np.int64)
        line_tiers = self.tiers(sizes)
        min_tiers = self.tiers(self.shortest_partner(sizes))
        prefix_offsets = lines["prefix"].offsets.to_numpy()
        tokens = lines["prefix"].values.to_numpy()
        bitmap_offsets = lines["bitmap"].offsets.to_numpy()
        bits = lines["bitmap"].values.to_numpy()
        for tier in range(_TIERS):
            selected = np.flatnonzero((min_tiers <= tier) & (tier <= line_tiers))
            bitmap_chunks = bits[
                concat_ranges(bitmap_offsets[selected], 1 << line_tiers[selected])
            ].reshape(-1, 1 << tier)
            folded = np.bitwise_xor.reduceat(
                bitmap_chunks, counts_to_offsets(1 << line_tiers[selected] - tier)[:-1]
            )
            line_records = np.zeros(len(selected), posting_dtype(tier))
            line_records["bitmap"] = folded.view(np.uint64)
            for name in ("size", "doc", "line"):
                line_records[name] = lines[name].to_numpy()[selected]
            counts = np.diff(prefix_offsets)[selected]
            postings = line_records.repeat(counts)
            postings["token"] = tokens[concat_ranges(prefix_offsets[selected], counts)]
            postings["position"] = np.minimum(concat_ranges(0, counts), _MAX_POSITION)
            yield tier, postings

    def _may_match(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose candidate line precedes the probe and passes the filters."""
        same_doc = candidates["doc"] == probes["doc"]
        in_order = (candidates["doc"] < probes["doc"]) | same_doc & (
            candidates["line"] < probes["line"]
        )
        size_sums = probes["size"].astype(np.int64) + candidates["size"]
        min_overlap = self.overlap(size_sums)
        remaining = np.minimum(
            probes["size"] - probes["position"],
            candidates["size"] - candidates["position"],
        )
        hamming_distance = np.bitwise_count(
            probes["bitmap"] ^ candidates["bitmap"]
        ).sum(1, dtype=np.int64)
        return (
            in_order
            & (remaining >= min_overlap)
            & (hamming_distance <= size_sums - 2 * min_overlap)
        )

    def candidates(
        self, probes: np.ndarray, index: np.ndarray, candidate_limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices of candidate (probe, earlier posting) pairs and of probes stopped early.

        Both arrays must be sorted with ``sort_postings``. Each probe scans the postings for its
        token that pass the length filter, doubling the stride each round, and stops once it has at
        least ``candidate_limit`` candidates.
        """
        keys = _build_sort_keys(index["token"], index["size"])
        sizes = probes["size"].astype(np.int64)
        cursors = np.searchsorted(
            keys, _build_sort_keys(probes["token"], self.shortest_partner(sizes))
        )
        ends = np.searchsorted(
            keys,
            _build_sort_keys(probes["token"], self.longest_partner(sizes)),
            "right",
        )
        max_hamming = (self.longest_partner(sizes) - sizes).astype(np.int32)
        probe_bits = probes["bitmap"].T.copy()
        index_bits = index["bitmap"].T.copy()
        candidate_counts = np.zeros(len(probes), np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        active = np.flatnonzero(cursors < ends)
        stride = candidate_limit
        while len(active):
            for batch in np.array_split(
                active, math.ceil(len(active) * stride / _PAIRS_PER_BATCH)
            ):
                steps = np.minimum(ends[batch] - cursors[batch], stride)
                probe_idx = batch.repeat(steps)
                posting_idx = concat_ranges(cursors[batch], steps)
                bit_budget = max_hamming.take(probe_idx)
                for probe_word, index_word in zip(probe_bits, index_bits, strict=True):
                    bit_budget -= np.bitwise_count(
                        probe_word.take(probe_idx) ^ index_word.take(posting_idx)
                    )
                probe_idx = probe_idx[bit_budget >= 0]
                posting_idx = posting_idx[bit_budget >= 0]
                passed = self._may_match(
                    probes.take(probe_idx), index.take(posting_idx)
                )
                pairs.append(np.stack([probe_idx[passed], posting_idx[passed]]))
                np.add.at(candidate_counts, probe_idx[passed], 1)
                cursors[batch] += steps
            active = active[
                (cursors[active] < ends[active])
                & (candidate_counts[active] < candidate_limit)
            ]
            stride *= 2
        probe_idx, posting_idx = np.concatenate(pairs, axis=1)
        return probe_idx, posting_idx, np.flatnonzero(cursors < ends)


def _build_sort_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (tokens.astype(np.int64) << 32) + np.minimum(sizes, 0x7FFFFFFF)


def sort_postings(postings: np.ndarray) -> np.ndarray:
    """Sort postings by token, then by line size."""
    return postings.take(
        np.argsort(_build_sort_keys(postings["token"], postings["size"]))
    )
