"""Scalable k-means with multiple restarts, and Ward hierarchical clustering.

MLlib first groups the points into a fixed number of micro-clusters (the ``cell`` column), which
initialise the k-means runs and form the leaves of the hierarchy. A set of points is represented by
its sufficient statistics, the sum of (1, x, |x|^2), which give its size, its mean and its total
squared distance to any centre.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr

from panelspark.functions.expressions import array_of
from panelspark.operators.blocks import as_column, as_matrix, aggregate_blocks
from panelspark.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

MICRO_CLUSTERS = 128
# Runs on micro-clusters are cheap, so try many and refine only the best on the full dataset.
TRIALS_PER_RESTART = 10
MAX_ITERATIONS = 300
# A run converges when its relative inertia improvement per pass drops below the tolerance. The best
# run for each k uses the stricter one.
TOLERANCE = 1e-3
BEST_RUN_TOLERANCE = 1e-6

# Maps the centres of several runs to their cluster statistics, stacked in run order.
AssignFn = Callable[[Sequence[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Clusterings:
    """Cluster assignments and statistics for several values of k.

    ``points`` is checkpointed and has a ``clusters`` array with one label per k. ``sums`` holds the
    cluster statistics for each k.
    """

    points: DataFrame
    sums: Sequence[np.ndarray]


def augment_points(points: np.ndarray) -> np.ndarray:
    """Return (1, x, |x|^2) for each point x."""
    return np.column_stack([np.ones(len(points)), points, (points**2).sum(axis=1)])


def augment_centres(centres: np.ndarray) -> np.ndarray:
    """Return (|c|^2, -2c, 1), whose dot product with an augmented point is the squared distance."""
    return np.column_stack(
        [(centres**2).sum(axis=1), -2 * centres, np.ones(len(centres))]
    )


def _centroids(stats: np.ndarray) -> np.ndarray:
    return stats[:, 1:-1] / np.maximum(stats[:, :1], 1)


def inertia(stats: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return max(float((stats * augment_centres(_centroids(stats))).sum()), 0.0)


def _nearest_centre(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (stats @ augment_centres(centres).T).argmin(axis=1).astype(np.int32)


def _sum_by_cluster(
    stats: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    return np.eye(num_clusters)[labels].T @ stats


def _assign(stats: np.ndarray, runs: Sequence[np.ndarray]) -> np.ndarray:
    return np.vstack(
        [_sum_by_cluster(stats, _nearest_centre(stats, run), len(run)) for run in runs]
    )


def _build_micro_clusters(df: DataFrame, seed: int) -> tuple[DataFrame, np.ndarray]:
    """Return ``df`` with a ``cell`` column, and statistics for each (possibly empty) micro-cluster."""
    vectors_df = df.withColumn("features", array_to_vector("point"))
    model = KMeans(
        predictionCol="cell", k=MICRO_CLUSTERS, initSteps=4, maxIter=5, seed=seed
    ).fit(vectors_df)
    df = checkpoint(model.transform(vectors_df).drop("features"))

    def compute_block_stats(block: pa.RecordBatch) -> np.ndarray:
        return _sum_by_cluster(
            augment_points(as_matrix(block["point"])),
            block["cell"].to_numpy(),
            MICRO_CLUSTERS,
        )

    num_stats = len(df.first().point) + 2
    return df, aggregate_blocks(
        df.select("point", "cell"), compute_block_stats, (MICRO_CLUSTERS, num_stats)
    )


def _kmeans_plus_plus(
    micro_clusters: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres from the micro-clusters, weighted by size and squared distance."""
    centroids = _centroids(micro_clusters)
    distances = np.full(len(micro_clusters), np.inf)
    centres = []
    for _ in range(k):
        weights = micro_clusters[:, 0] * (distances if centres else 1)
        centres.append(rng.choice(centroids, p=weights / weights.sum()))
        distances = np.minimum(distances, ((centroids - centres[-1]) ** 2).sum(axis=1))
    return np.array(centres)


def _run_lloyd(
    runs: Sequence[np.ndarray], restarts: int, assign_fn: AssignFn
) -> tuple[Sequence[np.ndarray], list[np.ndarray], np.ndarray]:
    """Apply Lloyd's algorithm to all runs together.

    Returns each run's centres and cluster statistics, and the index of the best run for each k.
    """
    split_indices = np.cumsum([len(run) for run in runs])[:-1]
    costs = np.full(len(runs), np.inf)
    next_centres = runs
    for _ in range(MAX_ITERATIONS):
        runs, stats = next_centres, np.split(assign_fn(next_centres), split_indices)
        prev_costs = costs
        costs = np.array([inertia(run_stats) for run_stats in stats])
        valid_costs = np.where(
            [run_stats[:, 0].all() for run_stats in stats], costs, np.inf
        )
        best_indices = np.arange(0, len(runs), restarts) + valid_costs.reshape(
            -1, restarts
        ).argmin(axis=1)
        tolerance = np.where(
            np.isin(range(len(runs)), best_indices), BEST_RUN_TOLERANCE, TOLERANCE
        )
        if (prev_costs - costs <= tolerance * (costs + 1)).all():
            break
        next_centres = [
            np.where(s[:, :1], _centroids(s), run)
            for s, run in zip(stats, runs, strict=True)
        ]
    else:
        log.warning(
            "k-means hasn't settled after %d passes; its clusters may improve",
            MAX_ITERATIONS,
        )
    return runs, stats, best_indices


def _select_initial_centres(
    micro_clusters: np.ndarray, k: int, restarts: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centres of the lowest-inertia trial runs on the micro-clusters."""
    trials = [
        _kmeans_plus_plus(micro_clusters, k, rng)
        for _ in range(restarts * TRIALS_PER_RESTART)
    ]
    runs, stats, _ = _run_lloyd(
        trials, len(trials), lambda centres: _assign(micro_clusters, centres)
    )
    costs = [
        inertia(run_stats) if run_stats[:, 0].all() else np.inf for run_stats in stats
    ]
    return [runs[i] for i in np.argsort(costs, kind="stable")[:restarts]]


def kmeans(
    df: DataFrame, k_values: Sequence[int], restarts: int, seed: int
) -> Clusterings:
    """Return the best of several k-means runs for each k with enough distinct points.

    ``df`` must have a ``point`` array column. All runs for all k share each pass over the data.
    """
    df, micro_clusters = _build_micro_clusters(df, seed)
    micro_clusters, rng = micro_clusters[
        micro_clusters[:, 0] > 0
    ], np.random.default_rng(seed)
    runs = [
        run
        for k in k_values
        if k <= len(micro_clusters)
        for run in _select_initial_centres(micro_clusters, k, restarts, rng)
    ]
    if not runs:
        return Clusterings(df.withColumn("clusters", array().cast("array<int>")), [])
    points_df = df.select("point")

    def assign_points(centres: Sequence[np.ndarray]) -> np.ndarray:
        shape = (sum(map(len, centres)), micro_clusters.shape[1])
        return aggregate_blocks(
            points_df,
            lambda block: _assign(augment_points(as_matrix(block["point"])), centres),
            shape,
        )

    runs, stats, best_indices = _run_lloyd(runs, restarts, assign_points)
    best_centres = [runs[i] for i in best_indices]

    @arrow_udf("array<int>")
    def nearest_centres(point: pa.Array) -> pa.Array:
        block = augment_points(as_matrix(point))
        return as_column(
            np.column_stack(
                [_nearest_centre(block, centres) for centres in best_centres]
            )
        )

    labelled_df = checkpoint(df.withColumn("clusters", nearest_centres("point")))
    return Clusterings(labelled_df, [stats[i] for i in best_indices])


def _ward_levels(micro_clusters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield micro-cluster labels and cluster statistics per level, merging the lowest-cost pair."""
    labels = np.maximum(np.cumsum(micro_clusters[:, 0] > 0) - 1, 0)
    for num_clusters in range(labels.max() + 1, 1, -1):
        stats = _sum_by_cluster(micro_clusters, labels, num_clusters)
        yield labels, stats
        sizes, centroids, (a, b) = (
            stats[:, 0],
            _centroids(stats),
            np.triu_indices(num_clusters, 1),
        )
        costs = ((centroids[a] - centroids[b]) ** 2).sum(axis=1) / (
            1 / sizes[a] + 1 / sizes[b]
        )
        target = a[costs.argmin()]
        source = b[costs.argmin()]
        labels = np.where(labels == source, target, labels - (labels > source))


def ward(df: DataFrame, k_values: Sequence[int], seed: int) -> Clusterings:
    """Return nested Ward clusterings, where level k splits one cluster of level k - 1."""
    df, micro_clusters = _build_micro_clusters(df, seed)
    levels = [
        level for level in _ward_levels(micro_clusters) if len(level[1]) in k_values
    ][::-1]
    labels_sql = ", ".join(f"{array_of(labels.tolist())}[cell]" for labels, _ in levels)
    labelled_df = df.withColumn(
        "clusters", expr(f"array({labels_sql})").cast("array<int>")
    )
    return Clusterings(labelled_df, [stats for _, stats in levels])
