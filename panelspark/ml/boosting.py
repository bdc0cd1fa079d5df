"""Gradient-boosted trees trained on several datasets at once, such as all folds and the final fit.

Rows are binned once and cached as blocks of bytes. Each pass builds residual histograms by node,
feature and bin for one level of every fit's tree, and only the histograms go to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from panelspark.functions.expressions import to_aliased_columns
from panelspark.operators.blocks import as_matrix
from panelspark.operators.ordering import running_totals
from panelspark.session import (
    checkpoint,
    literal_frame,
    get_checkpoint_dir,
    register_pickle_by_value,
)
from panelspark.sources.files import VersionLog

register_pickle_by_value(__name__)

MAX_BINS = 32
MIN_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 1_000_000
TASKS_PER_REDUCER = 64
TREES_PER_CHECKPOINT = 20
# Gains within this relative tolerance differ only by rounding, so take the first feature and split.
TIE_TOLERANCE = 1e-9

# Per-node arrays: split feature, threshold, left child and value. Points above the threshold go to
# the right child (left + 1). A leaf is its own left child, with a threshold no point can exceed.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# One partition's rows for one fit: fit ID, bin indices by feature, labels, weights and margins.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Bin thresholds keyed by (fit ID, feature index).
BinThresholds = dict[tuple[int, int], list[float]]
# Per fit: row count, weight sum and weighted residual sum, each indexed by node, feature and bin.
Histograms = dict[int, np.ndarray]


def _leaves(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index of each point in a matrix of shape (features, points)."""
    feature, threshold, left, _ = tree
    num_points = columns.shape[1]
    offsets = feature * num_points
    point_idx = np.arange(num_points)
    node = np.zeros(num_points, np.intp)
    max_node = 0
    while max_node < len(left) - 1:
        node = left.take(node) + (
            columns.take(offsets.take(node) + point_idx) > threshold.take(node)
        )
        max_node = left[: max_node + 1].max() + 1
    return node


@dataclass(frozen=True, eq=False)
class Booster:
    """A tree ensemble whose leaf values sum to the prediction or its log odds."""

    trees: Sequence[Tree]

    def output(self, point: Column) -> Column:
        """Return the summed tree outputs for a feature array column."""
        trees = self.trees

        @arrow_udf("double")
        def predict_raw(points: pa.Array) -> pa.Array:
            columns = as_matrix(points).T.copy()
            return pa.array(
                sum(tree[-1].take(_leaves(tree, columns)) for tree in trees)
            )

        return predict_raw(point)

    def nodes(self) -> pd.DataFrame:
        """Return one row per node, with feature and children set to -1 for leaves."""

        def tree_to_frame(tree_idx: int, tree: Tree) -> pd.DataFrame:
            feature, threshold, left, value = tree
            nodes_pdf = pd.DataFrame(
                {"feature": feature, "left": left, "right": left + 1}
            )
            nodes_pdf.loc[left == nodes_pdf.index] = -1
            return nodes_pdf.assign(tree=tree_idx, threshold=threshold, value=value)

        return pd.concat(
            tree_to_frame(*indexed_tree) for indexed_tree in enumerate(self.trees)
        )

    def save(self, path: str) -> None:
        """Save the trees to ``path``."""
        trees = [[array.tolist() for array in tree] for tree in self.trees]
        VersionLog(SparkSession.active(), path).add({"trees": trees})

    @classmethod
    def load(cls, path: str) -> Booster:
        """Load the booster saved at ``path``."""
        saved = VersionLog(SparkSession.active(), path).latest()
        return cls([tuple(map(np.array, tree)) for tree in saved["trees"]])


def _find_bin_starts(min_rank_by_bin: dict[int, int], num_distinct: int) -> list[int]:
    """Return the starting rank of each bin after the first, given each quantile bin's lowest rank.

    If one value's weight spans several bins, the unused bins go to the values after it.
    """
    if num_distinct <= MAX_BINS:
        return list(range(1, num_distinct))
    starts = [0]
    for bin_idx in range(1, MAX_BINS):
        candidate = min(
            (rank for idx, rank in min_rank_by_bin.items() if idx >= bin_idx),
            default=num_distinct,
        )
        starts.append(max(candidate, starts[-1] + 1))
    return [rank for rank in starts[1:] if rank < num_distinct]


def compute_weighted_bin_thresholds(points: DataFrame) -> BinThresholds:
    """Compute weighted quantile thresholds over all rows, as midpoints between adjacent values."""
    group_cols = ["fit", "feature"]
    values_df = points.selectExpr(
        "fit", "weight", "posexplode(point) AS (feature, value)"
    )
    distinct_df = values_df.groupBy(*group_cols, "value").agg(
        *to_aliased_columns(weight="sum(weight)", rank="1L")
    )
    bin_expr = f"ceil(try_divide((weight_before + weight / 2) * {MAX_BINS}, weight_total)) - 1 AS past"
    totals_df = running_totals(distinct_df, group_cols, "value", ["weight", "rank"])
    ranked_df = checkpoint(
        totals_df.selectExpr(
            *group_cols, "value", "rank_before AS rank", "rank_total", bin_expr
        )
    )

    min_ranks = defaultdict(dict)
    for *group, bin_idx, rank in (
        ranked_df.groupBy(*group_cols, "rank_total", "past").min("rank").collect()
    ):
        min_ranks[tuple(group)][bin_idx or 0] = rank
    starts = {
        (fit, feature): _find_bin_starts(by_bin, n)
        for (fit, feature, n), by_bin in min_ranks.items()
    }
    boundary_keys = {
        (*key, rank - offset)
        for key, ranks in starts.items()
        for rank in ranks
        for offset in (0, 1)
    }
    keys_df = literal_frame(
        points.sparkSession, boundary_keys, "fit int, feature int, rank long"
    )
    boundary_df = ranked_df.join(broadcast(keys_df), keys_df.columns).select(
        *keys_df.columns, "value"
    )
    boundary_values = {tuple(key): value for *key, value in boundary_df.collect()}
    return {
        key: [
            (boundary_values[*key, rank - 1] + boundary_values[*key, rank]) / 2
            for rank in ranks
        ]
        for key, ranks in starts.items()
    }


def _bin_batches(
    batches: Iterable[pa.RecordBatch], cuts: BinThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fit_ids = batch["fit"].to_numpy()
        for fit in np.unique(fit_ids).tolist():
            fit_batch = batch.filter(fit_ids == fit)
            columns = enumerate(as_matrix(fit_batch["point"]).T)
            bins = [
                np.searchsorted(cuts[fit, feature], values)
                for feature, values in columns
            ]
            arrays = {name: fit_batch[name].to_numpy() for name in ("label", "weight")}
            arrays["bins"] = np.column_stack(bins).astype(np.uint8)
            yield pa.record_batch(
                {
                    "fit": [fit],
                    **{name: [arr.tobytes()] for name, arr in arrays.items()},
                }
            )


def _blocks(pieces: Iterable[tuple[int, bytes, bytes, bytes]]) -> Iterator[Block]:
    buffers_by_fit = defaultdict(list)
    for fit, *buffers in pieces:
        buffers_by_fit[fit].append(buffers)
    for fit, fit_buffers in buffers_by_fit.items():
        label_bytes, weight_bytes, bin_bytes = map(
            b"".join, zip(*fit_buffers, strict=True)
        )
        label = np.frombuffer(label_bytes)
        weight = np.frombuffer(weight_bytes)
        columns = np.frombuffer(bin_bytes, np.uint8).reshape(len(label), -1).T.copy()
        yield fit, columns, label, weight, np.zeros(len(label))


def _update_margins(block: Block, trees: Sequence[Tree]) -> Block:
    fit, bins, label, weight, margin = block
    return (
        fit,
        bins,
        label,
        weight,
        margin + trees[fit][-1].take(_leaves(trees[fit], bins)),
    )


def _compute_block_histograms(
    block: Block, trees: Sequence[Tree], wanted: Sequence[np.ndarray], logistic: bool
) -> Histograms:
    fit, bins, *columns = block
    nodes = wanted[fit]
    node_offsets = np.full(len(trees[fit][0]), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * MAX_BINS
    row_offsets = node_offsets.take(_leaves(trees[fit], bins))
    active_rows = np.flatnonzero(row_offsets >= 0)
    row_offsets, label, weight, margin = (
        column.take(active_rows) for column in (row_offsets, *columns)
    )
    # Scale the logistic residual by 4, the slope of the logit at p = 0.5.
    residual = 4 * label - 2 - 2 * np.tanh(margin / 2) if logistic else label - margin
    stats = (None, weight, weight * residual)
    histograms = np.empty((len(stats), len(nodes), len(bins), MAX_BINS))
    for feature, feature_bins in enumerate(bins):
        indices = row_offsets + feature_bins.take(active_rows)
        for hist, stat in zip(histograms, stats, strict=True):
            hist[:, feature] = np.bincount(
                indices, stat, len(nodes) * MAX_BINS
            ).reshape(-1, MAX_BINS)
    return {fit: histograms}


def _merge_sums(total: Histograms, more: Histograms) -> Histograms:
    return total | {
        fit: total[fit] + hist if fit in total else hist for fit, hist in more.items()
    }


class _TreeBuilder:
    """Grows a tree one level at a time from the histograms of its ``wanted`` nodes.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived by
    subtracting it from the parent.
    """

    def __init__(self, rate: float, min_leaf: int) -> None:
        self.tree: Tree = (
            np.array([0]),
            np.array([MAX_BINS], np.uint8),
            np.array([0]),
            np.zeros(1),
        )
        self.wanted = np.array([0])
        self._rate, self._min_leaf = rate, min_leaf
        self._parents: np.ndarray | None = None

    def grow(self, histograms: np.ndarray) -> None:
        (feature, split_bin, left, value), nodes = self.tree, self.wanted
        if not len(nodes):
            return
        if self._parents is None:
            _, weight, residual = histograms[:, 0, 0].sum(axis=1)
            value[0] = self._rate * residual / weight
        else:
            nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=1
            )

        left_stats = histograms.cumsum(axis=3)
        child_stats = np.stack([left_stats, left_stats[..., -1:] - left_stats], axis=1)
        counts, weight, residual = child_stats.reshape(3, 2, len(nodes), -1)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = residual / weight
            gain = weight.prod(axis=0) / weight.sum(axis=0) * (mean[0] - mean[1]) ** 2
        gain[((counts < self._min_leaf) | (weight <= 0)).any(axis=0)] = 0
        to_split = np.flatnonzero(gain.max(axis=1) > 0)
        best_splits = (
            gain >= gain.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)
        ).argmax(axis=1)[to_split]

        children = len(left) + np.arange(2 * len(to_split))
        feature[nodes[to_split]], split_bin[nodes[to_split]] = np.divmod(
            best_splits, MAX_BINS
        )
        left[nodes[to_split]] = children[::2]
        leaf_values = self._rate * mean[:, to_split, best_splits].T.ravel()
        leaves = (
            0 * children,
            np.full(len(children), MAX_BINS, np.uint8),
            children,
            leaf_values,
        )
        self.tree = tuple(map(np.concatenate, zip(self.tree, leaves, strict=True)))
        self.wanted = children[::2] + counts[:, to_split, best_splits].argmin(axis=0)
        self._parents = histograms[:, to_split]


def _grow(
    blocks: RDD, builders: Sequence[_TreeBuilder], max_depth: int, logistic: bool
) -> list[Tree]:
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), TASKS_PER_REDUCER)), 1
    )
    for _ in range(max_depth):
        trees, active_nodes = zip(
            *((builder.tree, builder.wanted) for builder in builders), strict=True
        )
        if not any(map(len, active_nodes)):
            break
        histograms_rdd = blocks.map(
            partial(
                _compute_block_histograms,
                trees=trees,
                wanted=active_nodes,
                logistic=logistic,
            )
        )
        for fit, histograms in histograms_rdd.treeReduce(
            _merge_sums, reduce_depth
        ).items():
            builders[fit].grow(histograms)
    return [builder.tree for builder in builders]


def _with_thresholds(tree: Tree, fit: int, cuts: BinThresholds) -> Tree:
    feature, split_bin, left, value = tree
    splits = zip(feature.tolist(), split_bin.tolist(), strict=True)
    thresholds = [
        cuts[fit, feature_idx][bin_idx] if bin_idx < MAX_BINS else math.inf
        for feature_idx, bin_idx in splits
    ]
    return feature, np.array(thresholds), left, value


def fit_boosters(
    points: DataFrame,
    trees: int,
    max_depth: int,
    min_leaf: int,
    rate: float,
    logistic: bool,
) -> list[Booster]:
    """Train one booster per ``fit`` on the ``point``, ``label`` and ``weight`` columns.

    Fit IDs must be consecutive from 0. The first tree is not shrunk; each later tree fits the
    remaining residuals and is scaled by the learning rate ``rate``.
    """
    spark = points.sparkSession
    get_checkpoint_dir(spark)
    thresholds = compute_weighted_bin_thresholds(points)
    num_rows = points.count()
    fit_ids = sorted({fit for fit, _ in thresholds})
    parallelism = min(
        num_rows / MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    binned_df = points.repartition(
        math.ceil(max(parallelism, num_rows / MOST_ROWS_PER_TASK))
    ).mapInArrow(
        partial(_bin_batches, cuts=thresholds),
        "fit long, label binary, weight binary, bins binary",
    )
    storage_level = StorageLevel.MEMORY_AND_DISK
    cached_rdds = [binned_df.rdd.mapPartitions(_blocks).persist(storage_level)]
    trees_by_round = []
    try:
        for round_idx in range(trees):
            if trees_by_round:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, trees=trees_by_round[-1]))
                    .persist(storage_level)
                )
            if round_idx % TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            builders = [
                _TreeBuilder(rate if trees_by_round else 1.0, min_leaf) for _ in fit_ids
            ]
            trees_by_round.append(_grow(cached_rdds[-1], builders, max_depth, logistic))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [
        Booster(
            [
                _with_thresholds(round_trees[fit], fit, thresholds)
                for round_trees in trees_by_round
            ]
        )
        for fit in fit_ids
    ]
