"""Weighted word shingles, probability Jaccard similarity and ProbMinHash sketches.

The similarity follows Moulton and Jiang (2018) and equals standard Jaccard similarity when no
shingle repeats. Sketches use the first algorithm in Ertl (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.tokens import (
    GOLDEN_GAMMA,
    Tokens,
    counts_to_offsets,
    count_hashes_per_parent,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    truncate_hashes,
)
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUNDING_TOLERANCE = 1e-9


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the similarity of two distributions from the probabilities of their shared elements."""
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Element i contributes 1 / sum over j of max(x[j] / x[i], y[j] / y[i]). Sorting by x / y
    # determines which ratio is larger.
    x_suffix_mass = 1 - (np.cumsum(x) - x)
    y_prefix_mass = 1 - np.cumsum(y[::-1])[::-1]
    return float(np.sum(1 / (x_suffix_mass / x + y_prefix_mass / y)))


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a block, weighted by occurrence count."""

    texts: int
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        """Build shingles of ``width`` lower-cased words. Shorter texts produce a single shingle."""
        words = Tokens.words(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        starts = counts_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA + padded[shift : shift - width]
            )
        shingle_counts = np.maximum(word_counts - width + 1, 1)
        hashes = truncate_hashes(
            mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)])
        )
        return cls(
            len(texts),
            *count_hashes_per_parent(
                offsets_to_parent_indices(counts_to_offsets(shingle_counts)), hashes
            ),
        )

    @property
    def bounds(self) -> np.ndarray:
        """The offset of each text's first shingle, followed by the total shingle count."""
        return np.searchsorted(self.owners, np.arange(self.texts + 1))

    @property
    def shares(self) -> np.ndarray:
        """The shingle weights, normalised to sum to 1 within each text."""
        return self.weights / np.bincount(self.owners, self.weights)[self.owners]

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per text, equal for texts with the same shingles and weights."""
        weighted_hashes = mix64(mix64(self.hashes) + self.weights.view(np.uint64))
        return np.add.reduceat(
            np.column_stack([weighted_hashes, mix64(weighted_hashes)]), self.bounds[:-1]
        )

    def sketches(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash sketch of ``size`` components for each text.

        Two texts agree on a component with probability equal to their similarity. Each shingle is
        a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals are
        assigned to random components. Each component keeps the shingle that arrives first. A
        shingle stops once its arrival time exceeds every component's minimum, since it can no
        longer change the sketch.
        """
        min_arrivals = np.full(self.texts * size, np.inf)
        signatures = np.zeros(self.texts * size, np.int64)
        text_indices = self.owners
        hashes = self.hashes
        rates = self.weights
        last_arrivals, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            steps = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)[
                :, None
            ]
            random_bits = mix64(hashes.view(np.uint64) + steps * GOLDEN_GAMMA)
            uniform = ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
            arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / rates
            components = text_indices * size + (
                (random_bits.view(np.int64) & 0xFFFFFF) * size >> 24
            )
            np.minimum.at(min_arrivals, components.ravel(), arrivals.ravel())
            is_min = arrivals == min_arrivals[components]
            signatures[components[is_min]] = np.broadcast_to(hashes, is_min.shape)[
                is_min
            ]

            stop_limits = min_arrivals.reshape(-1, size).max(axis=1)
            active = np.flatnonzero(arrivals[-1] < stop_limits[text_indices])
            text_indices = text_indices[active]
            hashes = hashes[active]
            rates = rates[active]
            last_arrivals = arrivals[-1][active]
            n_draws = n_draws + len(steps)
        return signatures.reshape(-1, size)

    def bands(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return the LSH band hashes of each text's sketch."""
        sketches = self.sketches(n_bands * rows_per_band).view(np.uint64)
        positional_hashes = mix64(
            sketches
            + np.arange(n_bands * rows_per_band, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return (
            positional_hashes.reshape(-1, n_bands, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def links(
        self, cluster_ids: np.ndarray, probes: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the fewest cluster edges that connect each probe to all texts meeting ``threshold``."""
        cluster_ids = cluster_ids.copy()
        probs = self.shares
        offsets = self.bounds
        shingle_ids = np.unique(self.hashes, return_inverse=True)[1]
        for probe in probes:
            if (cluster_ids == cluster_ids[probe]).all():
                return
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_probs = np.bincount(
                shingle_ids[probe_slice], probs[probe_slice], len(shingle_ids)
            )[shingle_ids]
            is_shared = probe_probs > 0
            a, b = (
                np.add.reduceat(mass, offsets[:-1])
                for mass in (probe_probs, probs * is_shared)
            )
            # Given shared probability masses a and b, similarity is at most 1 / (1/a + 1/b - 1).
            for candidate in np.flatnonzero(
                a * b > (threshold - _ROUNDING_TOLERANCE) * (a + b - a * b)
            ):
                if cluster_ids[candidate] == cluster_ids[probe]:
                    continue
                shared_idx = offsets[candidate] + np.flatnonzero(
                    is_shared[offsets[candidate] : offsets[candidate + 1]]
                )
                if (
                    probability_jaccard(probe_probs[shared_idx], probs[shared_idx])
                    >= threshold - _ROUNDING_TOLERANCE
                ):
                    yield cluster_ids[probe], cluster_ids[candidate]
                    cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[
                        probe
                    ]
