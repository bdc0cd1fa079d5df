"""Naive reference implementations of the statistics and models, for small in-memory data."""

import math

import numpy as np
import pandas as pd


def preprocess_features(
    train_df: pd.DataFrame, df: pd.DataFrame, flags: bool
) -> pd.DataFrame:
    """Impute and standardise ``df`` based on ``train_df``. ``flags`` adds missing indicators."""

    def impute(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[train_df.columns].astype(float)
        indicators = (
            frame.loc[:, train_df.isna().any() & flags].isna().add_suffix("_missing")
        )
        return pd.concat(
            [frame.fillna(train_df.median().fillna(0)), indicators.astype(float)],
            axis=1,
        )

    imputed_train = impute(train_df)
    return (impute(df) - imputed_train.mean()) / imputed_train.std(ddof=0).where(
        imputed_train.nunique() > 1, 1
    )


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def predict_probability(features, coefficients) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(add_intercept(features) @ coefficients / 2)


def fit_logistic_regression(features, labels, weights) -> np.ndarray:
    """Return the intercept and coefficients that minimise the L2-regularised weighted log loss."""
    design = add_intercept(features)
    labels = np.asarray(labels)
    weights = np.asarray(weights)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(150):
        p = predict_probability(features, coefficients)
        gradient = design.T @ (weights * (p - labels)) + penalty @ coefficients
        hessian = (design.T * weights * p * (1 - p)) @ design + penalty
        coefficients -= 0.3 * np.linalg.solve(hessian, gradient)
    return coefficients


def balanced_sample_weights(labels: pd.Series) -> pd.Series:
    return len(labels) / (2 * labels.map(labels.value_counts()))


def fit_ridge_regression(features, labels, reg_param: float) -> np.ndarray:
    design = add_intercept(features)
    penalty = math.sqrt(reg_param) * np.eye(design.shape[1])[1:]
    targets = np.r_[labels, np.zeros(len(penalty))]
    return np.linalg.lstsq(np.vstack([design, penalty]), targets, rcond=None)[0]


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def mann_whitney_u(x, y) -> float:
    """Count the pairs in which the ``x`` value exceeds the ``y`` value, with ties counting half."""
    y = np.sort(y)
    return sum(np.searchsorted(y, x, side).sum() for side in ("left", "right")) / 2


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        mann_whitney_u(scores[labels == 1], scores[labels == 0])
        / labels.sum()
        / (1 - labels).sum()
    )


def f_survival_function(
    statistic: float, dof_between: float, dof_within: float
) -> float:
    """Compute the upper tail of the F distribution by integrating its density on a log scale."""
    x = statistic * np.exp((np.arange(40_000) + 0.5) / 1_000)
    a, b = dof_between / 2, dof_within / 2
    log_norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return (
        np.exp(log_norm + a * np.log(a * x / b) - (a + b) * np.log1p(a * x / b)).sum()
        / 1_000
    )


def welch_test(a: pd.Series, b: pd.Series) -> tuple[float, float, float]:
    var_mean_a = a.var() / len(a)
    var_mean_b = b.var() / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(var_mean_a + var_mean_b)
    dof = (var_mean_a + var_mean_b) ** 2 / (
        var_mean_a**2 / (len(a) - 1) + var_mean_b**2 / (len(b) - 1)
    )
    return t, dof, f_survival_function(t * t, 1, dof)


def inertia(points: np.ndarray, clusters: np.ndarray) -> float:
    groups = (points[clusters == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def assign_nearest_centroid(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = pd.DataFrame(points).groupby(clusters).mean().to_numpy()
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def best_kmeans_inertia(points: np.ndarray, k: int, restarts: int = 20) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        distances = [((points - rng.choice(points)) ** 2).sum(axis=1)]
        while len(distances) < k:
            min_distances = np.min(distances, axis=0)
            distances.append(
                (
                    (points - rng.choice(points, p=min_distances / min_distances.sum()))
                    ** 2
                ).sum(axis=1)
            )
        clusters = np.argmin(distances, axis=0)
        for _ in range(15):
            clusters = assign_nearest_centroid(points, clusters)
        inertias.append(inertia(points, clusters))
    return min(inertias)


def silhouette_samples(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    sizes, scores = np.bincount(clusters), []
    for point, cluster in zip(points, clusters, strict=True):
        totals = np.bincount(clusters, np.linalg.norm(points - point, axis=1))
        intra_dist = totals[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = np.delete(totals / sizes, cluster).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[cluster] > 1
            else 0
        )
    return np.array(scores)
