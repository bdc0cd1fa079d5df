"""Vectorised scoring of feature blocks on executors, for jobs that score each row many times.

MLlib evaluates all trees for one row at a time. A forest is far larger than the CPU cache, so nearly
every node access is a cache miss. This module evaluates one tree at a time for a whole block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from panelspark.ml.boosting import Booster
from panelspark.ml.model import Model, TreeEnsemble
from panelspark.ml.preparation import standardised_array
from panelspark.operators.blocks import as_column, as_matrix
from panelspark.operators.keys import require_columns
from panelspark.session import map_concurrently, register_pickle_by_value
from panelspark.sources.files import scratch_folder

register_pickle_by_value(__name__)

BIN_BITS = 16
# The top subtree is shallow enough for each of its branches to have one bit in a 64-bit mask.
TOP_SUBTREE_DEPTH = 6
TOP_SUBTREES_PER_BATCH = 8

# Maps a matrix of standardised features, one row per point, to predictions.
Scorer = Callable[[np.ndarray], np.ndarray]
# A scorer for points along paths. Also takes a mask of the changed features per path and step.
PathScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Per-node arrays of split features, encoded transitions and values, followed by the tree depth.
FlatTree = tuple[np.ndarray, np.ndarray, np.ndarray, int]
# A batch of trees, the exit nodes of their top subtrees, and one column of branch masks per tree.
TopSubtreeBatch = tuple[Sequence[FlatTree], Sequence[np.ndarray], np.ndarray]
# The number of trees and their maximum depth.
EnsembleSize = tuple[int, int]


def _load_tree_nodes(spark: SparkSession, trees: TreeEnsemble) -> pd.DataFrame:
    """Load a fitted ensemble's nodes, with ``value`` set to prediction times tree weight."""
    if isinstance(trees, Booster):
        return trees.nodes()
    with scratch_folder(spark) as folder:
        trees.save(f"{folder}/trees")
        saved_df = spark.read.parquet(f"{folder}/trees/data").select(
            "treeID", "nodeData.*"
        )
        nodes_df = saved_df.selectExpr(
            *(
                "treeID AS tree",
                "id",
                "leftChild AS left",
                "rightChild AS right",
                "prediction",
            ),
            "split.featureIndex AS feature",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        nodes = nodes_df.toArrow().to_pandas().sort_values(["tree", "id"])
    return nodes.assign(
        value=nodes.prediction * np.array(trees.treeWeights)[nodes.tree]
    )


def _get_ensemble_divisor(trees: TreeEnsemble) -> int:
    """Return the tree count for a random forest (averaged), or 1 for boosted trees (summed)."""
    return trees.getNumTrees if isinstance(trees, RandomForestRegressionModel) else 1


def _flatten_tree(nodes: pd.DataFrame, cuts: dict[int, np.ndarray]) -> FlatTree:
    """Flatten a tree in breadth-first order, so each right child follows its left sibling.

    A transition stores the left child's index in its high bits. Adding a bin index above the split
    threshold carries out of the low bits and selects the right child. Leaves point to themselves.
    """
    children = nodes[["left", "right"]].to_numpy()
    levels = [np.array([0])]
    while (next_level := children[levels[-1]].ravel()).max() >= 0:
        levels.append(next_level[next_level >= 0])
    order = np.concatenate(levels)
    feature, threshold, value = (
        nodes[name].to_numpy()[order] for name in ("feature", "threshold", "value")
    )
    is_internal = feature >= 0
    transition = (
        np.where(is_internal, 2 * is_internal.cumsum(), np.arange(len(order)))
        << BIN_BITS
    )
    for feature_index, thresholds in cuts.items():
        uses_feature = feature == feature_index
        transition[uses_feature] -= thresholds.searchsorted(threshold[uses_feature]) + 1
    return np.maximum(feature, 0).astype(np.intp), transition, value, len(levels) - 1


def _bin_features(points: np.ndarray, cuts: dict[int, np.ndarray]) -> np.ndarray:
    bins = np.zeros(points.shape, np.uint16)
    for feature_index, thresholds in cuts.items():
        bins[:, feature_index] = thresholds.searchsorted(points[:, feature_index])
    return bins


def _traverse_tree(
    tree: FlatTree,
    node: np.ndarray,
    level: int,
    bins: np.ndarray,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Traverse the tree from each point's ``node`` at ``level`` and return the leaf values."""
    feature, transition, value, depth = tree
    for _ in range(level, depth):
        flat_indices = feature.take(node, mode="wrap")
        flat_indices += row_offsets
        node = transition.take(node, mode="wrap")
        node += bins.take(flat_indices, mode="wrap")
        node >>= BIN_BITS
    return value.take(node, mode="wrap")


def _sum_tree_predictions(
    points: np.ndarray, cuts: dict[int, np.ndarray], trees: Sequence[FlatTree]
) -> np.ndarray:
    bins = _bin_features(points, cuts)
    row_offsets = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree in trees:
        feature, transition, *_ = tree
        total += _traverse_tree(
            tree,
            (transition[0] + bins[:, feature[0]]) >> BIN_BITS,
            1,
            bins,
            row_offsets,
        )
    return total


def _sum_truncated_tree_predictions(
    points: np.ndarray,
    size: EnsembleSize,
    cuts: dict[int, np.ndarray],
    trees: Sequence[FlatTree],
) -> np.ndarray:
    num_trees, max_depth = size
    truncated_trees = [
        (*nodes, min(depth, max_depth)) for *nodes, depth in trees[:num_trees]
    ]
    return _sum_tree_predictions(points, cuts, truncated_trees)


def _build_top_subtree_masks(
    tree: FlatTree, num_features: int, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each branch's exit node, and a bitmask of reachable branches per (bin, feature)."""
    feature, transition, *_ = tree
    bins, features = np.divmod(np.arange(num_bins * num_features), num_features)
    exit_nodes, reachable = np.array([0]), np.ones((1, len(bins)), bool)
    for _ in range(TOP_SUBTREE_DEPTH):
        left = transition[exit_nodes] >> BIN_BITS
        goes_right = (transition[exit_nodes, None] + bins) >> BIN_BITS > left[:, None]
        is_other_feature = feature[exit_nodes, None] != features
        reachable = np.vstack(
            [
                reachable & (is_other_feature | side)
                for side in (~goes_right, goes_right)
            ]
        )
        exit_nodes = np.concatenate([left, left + goes_right[:, -1]])
    bits = np.arange(len(exit_nodes), dtype=np.uint64)[:, None]
    return exit_nodes, (reachable.astype(np.uint64) << bits).sum(axis=0)


def _accumulate_branch_masks(masks: np.ndarray, mask_rows: np.ndarray) -> np.ndarray:
    """Return the cumulative AND of the selected masks per path and tree, starting from all ones."""
    cumulative = np.empty(
        (len(mask_rows) + 1, mask_rows.shape[1], masks.shape[1]), np.uint64
    )
    cumulative[0] = np.iinfo(np.uint64).max
    for i, mask_row in enumerate(mask_rows):
        np.bitwise_and(
            cumulative[i], masks.take(mask_row, axis=0), out=cumulative[i + 1]
        )
    return cumulative


def _sum_predictions_along_paths(
    points: np.ndarray,
    changed: np.ndarray,
    cuts: dict[int, np.ndarray],
    crowns: Sequence[TopSubtreeBatch],
) -> np.ndarray:
    """Compute ``_sum_tree_predictions`` along paths that move between two points feature by feature.

    At each step, exactly one branch of each top subtree in ``crowns`` is consistent with both the
    changed and the unchanged features. A prefix scan and a suffix scan find it for all steps.
    """
    num_paths, num_steps, num_features = changed.shape
    first = _bin_features(points[::num_steps], cuts)
    last = _bin_features(points[num_steps - 1 :: num_steps], cuts)
    order = (~changed).sum(axis=1).argsort(axis=1)
    old_mask_rows, new_mask_rows = (
        (
            np.take_along_axis(endpoint, order, axis=1).astype(np.intp) * num_features
            + order
        ).T.copy()
        for endpoint in (first, last)
    )
    step_indices = (
        changed.sum(axis=2) * num_paths + np.arange(num_paths)[:, None]
    ).ravel()
    bins = np.where(changed, last[:, None], first[:, None]).reshape(-1, num_features)
    row_offsets = np.arange(len(points)) * num_features
    total = np.zeros(len(points))
    for trees, exit_nodes, masks in crowns:
        reachable = _accumulate_branch_masks(masks, new_mask_rows)
        reachable &= _accumulate_branch_masks(masks, old_mask_rows[::-1])[::-1]
        reachable -= 1
        branches = (
            np.bitwise_count(reachable)
            .reshape(-1, len(trees))
            .take(step_indices, axis=0)
        )
        for tree, nodes, branch in zip(trees, exit_nodes, branches.T, strict=True):
            total += _traverse_tree(
                tree,
                nodes.take(branch, mode="wrap"),
                TOP_SUBTREE_DEPTH,
                bins,
                row_offsets,
            )
    return total


def _flatten_ensemble(
    spark: SparkSession, trees: TreeEnsemble
) -> tuple[dict[int, np.ndarray], list[FlatTree]]:
    """Return each feature's sorted split thresholds and the trees flattened to use those bins."""
    nodes = _load_tree_nodes(spark, trees)
    splits = nodes[nodes.feature >= 0].groupby("feature").threshold
    cuts = {
        feature_index: np.unique(thresholds) for feature_index, thresholds in splits
    }
    return cuts, [_flatten_tree(tree, cuts) for _, tree in nodes.groupby("tree")]


def _build_top_subtree_batches(
    spark: SparkSession, trees: TreeEnsemble, num_features: int
) -> tuple[dict[int, np.ndarray], list[TopSubtreeBatch]]:
    cuts, flat_trees = _flatten_ensemble(spark, trees)
    num_bins = max(map(len, cuts.values()), default=0) + 1
    subtree_batches = []
    for batch in batched(flat_trees, TOP_SUBTREES_PER_BATCH):
        exit_nodes, masks = zip(
            *(_build_top_subtree_masks(tree, num_features, num_bins) for tree in batch),
            strict=True,
        )
        subtree_batches.append((batch, exit_nodes, np.column_stack(masks)))
    return cuts, subtree_batches


def _build_scorer(
    spark: SparkSession,
    model: Model,
    prepare_ensemble: Callable[[TreeEnsemble], tuple],
    sum_predictions: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    forests = map_concurrently(prepare_ensemble, model.forests)
    broadcast_forests = spark.sparkContext.broadcast(forests)
    divisors = list(map(_get_ensemble_divisor, model.forests))
    coefficients = np.array(model.coefficients or [0.0] * len(model.features))
    # Keep the model out of the closure: it holds JVM objects, which can't be serialised with a task.
    intercept = model.intercept
    weight = model.forest_weight
    logistic, scale = model.logistic, model.scale

    def score(points: np.ndarray, *changed: np.ndarray) -> np.ndarray:
        total = intercept + np.einsum("pf,f->p", points, coefficients)
        for forest, divisor in zip(broadcast_forests.value, divisors, strict=True):
            total += weight * (sum_predictions(points, *changed, *forest) / divisor)
        with np.errstate(over="ignore"):
            return scale * (1 / (1 + np.exp(-total)) if logistic else total)

    return score


def build_block_scorer(spark: SparkSession, model: Model) -> Scorer:
    """Build an executor-side scoring function equivalent to ``model.predict``."""
    return _build_scorer(
        spark,
        model,
        lambda trees: _flatten_ensemble(spark, trees),
        _sum_tree_predictions,
    )


def build_path_scorer(spark: SparkSession, model: Model) -> PathScorer:
    """Like ``build_block_scorer``, but share top-subtree evaluation across the steps of a path."""
    num_features = len(model.features)
    return _build_scorer(
        spark,
        model,
        lambda trees: _build_top_subtree_batches(spark, trees, num_features),
        _sum_predictions_along_paths,
    )


def to_feature_vectors(model: Model, rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and a ``point`` array of each row's standardised features."""
    require_columns(rows, model.predictors, "the scoring input")
    point_expr = f"CAST({standardised_array(model.features)} AS array<double>) AS point"
    return rows.selectExpr(*keep_cols, point_expr)


def predict_in_blocks(model: Model, rows: DataFrame) -> DataFrame:
    """Return the same predictions as ``model.predict``, using block scoring.

    Flattening the trees costs a few Spark jobs, which pays off on large inputs.
    """
    score = build_block_scorer(rows.sparkSession, model)

    @arrow_udf("double")
    def predict(points: pa.Array) -> pa.Array:
        return pa.array(score(as_matrix(points)))

    return (
        to_feature_vectors(model, rows, "*")
        .withColumn("predicted", predict("point"))
        .drop("point")
    )


def predict_at_sizes(
    model: Model, rows: DataFrame, sizes: Sequence[EnsembleSize]
) -> DataFrame:
    """Add a ``predicted`` array with the predictions of the model truncated to each size.

    Random forests can be truncated to a smaller depth, and boosted models to fewer trees.
    """
    spark = rows.sparkSession
    score = _build_scorer(
        spark,
        model,
        lambda trees: _flatten_ensemble(spark, trees),
        _sum_truncated_tree_predictions,
    )

    @arrow_udf("array<double>")
    def predict(points: pa.Array) -> pa.Array:
        scores = {size: score(as_matrix(points), size) for size in set(sizes)}
        return as_column(np.column_stack([scores[size] for size in sizes]))

    return (
        to_feature_vectors(model, rows, "*")
        .withColumn("predicted", predict("point"))
        .drop("point")
    )
