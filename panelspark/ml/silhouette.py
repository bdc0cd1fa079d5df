"""Euclidean silhouette scores for all points in two passes, without pairwise distances or sampling.

MLlib's evaluator uses squared distances, which gives much larger values. Here each cluster is split
by micro-cluster into small subclusters. A subcluster's moments give the exact mean and variance of
the squared distance from a point to its members. The mean distance is approximated from those two,
which puts the mean silhouette within a few thousandths of the exact value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelspark.ml.clustering import (
    MICRO_CLUSTERS,
    Clusterings,
    augment_points,
    augment_centres,
)
from panelspark.operators.blocks import as_matrix, aggregate_blocks
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EPSILON = 1e-30


def _outer_products(rows: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)


def _pieces(block: pa.RecordBatch) -> np.ndarray:
    """Return each point's subcluster ID for every clustering."""
    return as_matrix(block["clusters"]).T * MICRO_CLUSTERS + block["cell"].to_numpy()


def _compute_moments(block: pa.RecordBatch, shape: tuple[int, ...]) -> np.ndarray:
    products = _outer_products(augment_points(as_matrix(block["point"])))
    moments = np.zeros(shape)
    for level, subcluster_labels in enumerate(_pieces(block)):
        order = subcluster_labels.argsort()
        subcluster_ids, starts = np.unique(subcluster_labels[order], return_index=True)
        moments[level, subcluster_ids] = np.add.reduceat(products[order], starts)
    return moments


def _silhouette_samples(
    points: np.ndarray,
    subcluster_labels: np.ndarray,
    subcluster_ids: np.ndarray,
    moments: np.ndarray,
) -> np.ndarray:
    augmented = augment_centres(points)
    other_counts = moments[:, 0] - (subcluster_labels[:, None] == subcluster_ids)
    sq_distance_sums = np.maximum(
        augmented @ moments[:, : augmented.shape[1]].T, _EPSILON
    )
    rel_variance = (
        other_counts * (_outer_products(augmented) @ moments.T) / sq_distance_sums**2
        - 1
    ).clip(0, other_counts)
    # If X has mean m and variance c * m^2, E[sqrt(X)] is approximately sqrt(m / (1 + c / 4)).
    distance_sums = np.sqrt(other_counts * sq_distance_sums / (1 + rel_variance / 4))

    one_hot = np.eye(subcluster_ids.max() // MICRO_CLUSTERS + 1)
    is_own_cluster = one_hot[subcluster_labels // MICRO_CLUSTERS] > 0
    member_counts = other_counts @ one_hot[subcluster_ids // MICRO_CLUSTERS]
    mean_distances = (
        distance_sums
        @ one_hot[subcluster_ids // MICRO_CLUSTERS]
        / np.maximum(member_counts, 1)
    )
    intra_dist = mean_distances[is_own_cluster]
    inter_dist = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
    return np.where(
        member_counts[is_own_cluster] > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def compute_silhouette_scores(clusterings: Clusterings) -> list[tuple[float, float]]:
    """Return the mean silhouette score and the percentage of negative scores for each clustering.

    Points in singleton clusters score 0.
    """
    if not clusterings.sums:
        return []
    points_df = clusterings.points.select("point", "cell", "clusters")
    max_clusters, num_stats = max(stats.shape for stats in clusterings.sums)
    shape = (len(clusterings.sums), max_clusters * MICRO_CLUSTERS, num_stats**2)
    moments = aggregate_blocks(
        points_df, lambda block: _compute_moments(block, shape), shape
    )
    levels = [
        (np.flatnonzero(level[:, 0]), level[level[:, 0] > 0]) for level in moments
    ]

    def score_block(block: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(block["point"])
        assignments = zip(_pieces(block), levels, strict=True)
        scores = np.array(
            [
                _silhouette_samples(points, labels, *level)
                for labels, level in assignments
            ]
        )
        return np.column_stack([scores.sum(axis=1), 100 * (scores < 0).sum(axis=1)])

    metrics = (
        aggregate_blocks(points_df, score_block, (len(levels), 2))
        / clusterings.sums[0][:, 0].sum()
    )
    return [tuple(level) for level in metrics.tolist()]
