"""Test clustering, silhouette scores and PCA against brute-force reference implementations."""

import numpy as np
import pytest

from panelspark.ml.clustering import kmeans, ward
from panelspark.ml.silhouette import compute_silhouette_scores
from panelspark.models import segments
from panelspark.plans.panel import PREDICTORS
from panelspark.session import literal_frame
from tests import by_hand

JOB_PARAMS = {
    segments.municipality_kmeans_sweep: {},
    segments.hierarchical_municipality_clusters: {},
    segments.municipality_pca_projection: {},
}


def standardised(matrix, columns):
    features = matrix.loc[matrix.ano == 2025, list(columns)]
    return by_hand.preprocess_features(features, features, flags=False).to_numpy()


def make_points_df(spark, points):
    return literal_frame(spark, enumerate(points), "unit int, point array<double>")


def assert_cluster_metrics(assignments, points, k):
    labels = assignments.cluster.to_numpy()
    assert set(labels) == set(range(k))
    np.testing.assert_allclose(assignments.inertia, by_hand.inertia(points, labels))
    expected = by_hand.silhouette_samples(points, labels).mean()
    np.testing.assert_allclose(assignments.silhouette, expected, atol=0.002)


def test_silhouette_scores_are_accurate_with_many_points_per_cell(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.standard_t(3, size=(2_000, 6)), np.full((1_000, 6), 0.5)])
    result = kmeans(make_points_df(spark, points.tolist()), [2, 6], restarts=3, seed=1)
    label_matrix = np.array([row.clusters for row in sorted(result.points.collect())])
    for labels, (mean, negative_pct) in zip(
        label_matrix.T, compute_silhouette_scores(result), strict=True
    ):
        expected = by_hand.silhouette_samples(points, labels)
        assert mean == pytest.approx(expected.mean(), abs=0.005)
        assert negative_pct == pytest.approx(100 * (expected < 0).mean(), abs=1)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points_df = make_points_df(
        spark, [[0.0, 0.0]] * 5 + [[1.0, 0.0]] * 5 + [[9.0, 9.0]]
    )
    for result in (
        kmeans(points_df, range(2, 9), 2, seed=1),
        ward(points_df, range(2, 9), seed=1),
    ):
        assert [sorted(sums[:, 0]) for sums in result.sums] == [[1, 10], [1, 5, 5]]
        assert compute_silhouette_scores(result)[1] == pytest.approx((10 / 11, 0))
