"""Municipality segmentation: clustering, cluster quality metrics and a 2D PCA projection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from panelspark.domain import MUNICIPALITY_KEYS, SEED, TEST_YEAR
from panelspark.functions.expressions import to_aliased_columns, percent
from panelspark.ml.clustering import Clusterings, inertia, kmeans, ward
from panelspark.ml.model import Model
from panelspark.ml.preparation import feature_vector, fit_features, standardised_array
from panelspark.ml.silhouette import compute_silhouette_scores
from panelspark.operators.keys import require_columns, require_unique
from panelspark.plans.panel import PREDICTORS, load_matrix
from panelspark.session import run_concurrently, literal_frame
from panelspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLUSTER_COUNTS = range(2, 9)
RESTARTS = 20
# A mean silhouette score below this value indicates no substantial cluster structure.
WEAK_SILHOUETTE_THRESHOLD = 0.25
TOP_N_STATES = 5

# K-means features: literacy rate, population, school indicators and living conditions.
PROFILE_COLUMNS = (
    "taxa_realizada",
    "populacao",
    "pct_rede_municipal",
    "ctx_atu_educacao_infantil",
    "ctx_atu_fundamental_anos_iniciais",
    "ctx_ibge_pct_esgoto_adequado",
    "ctx_ibge_pct_populacao_rural",
    "ctx_ibge_renda_domiciliar_per_capita_media",
    "ctx_atlas_idhm_longevidade",
    "ctx_atlas_indice_gini",
    "ctx_atlas_taxa_fora_escola_6a14",
)

_CLUSTER_SCHEMA = (
    "level int, k int, cluster int, cluster_size long, inertia double, silhouette double,"
    " negative_pct double"
)


def _build_points(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(matrix, columns, "the model matrix")
    features, _ = run_concurrently(
        lambda: fit_features(matrix, columns, flags=False),
        lambda: require_unique(matrix, MUNICIPALITY_KEYS, "the model matrix"),
    )
    return matrix.select(
        *MUNICIPALITY_KEYS, *to_aliased_columns(point=standardised_array(features))
    )


def _summarise_clusters(clusterings: Clusterings) -> tuple[DataFrame, DataFrame]:
    """Return metrics per k and cluster, and the cluster assignments joined to those metrics."""
    spark = clusterings.points.sparkSession
    levels = enumerate(
        zip(clusterings.sums, compute_silhouette_scores(clusterings), strict=True)
    )
    clusters = literal_frame(
        spark,
        (
            (level, len(sums), cluster, round(size), inertia(sums), *silhouette_stats)
            for level, (sums, silhouette_stats) in levels
            for cluster, size in enumerate(sums[:, 0])
        ),
        _CLUSTER_SCHEMA,
    )
    members = clusterings.points.selectExpr(
        *MUNICIPALITY_KEYS, "posexplode(clusters) AS (level, cluster)"
    )
    return clusters, members.join(broadcast(clusters), ["level", "cluster"])


def municipality_kmeans_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run k-means on the 2025 municipalities for k from 2 to 8, with metrics for choosing k."""
    points = _build_points(load_matrix(spark, data_dir, [TEST_YEAR]), PROFILE_COLUMNS)
    clusters, members = _summarise_clusters(
        kmeans(points, CLUSTER_COUNTS, RESTARTS, seed)
    )
    size_exprs = {"smallest": "min(cluster_size)", "largest": "max(cluster_size)"}
    pct_exprs = {
        f"{name}_pct": percent(size, "sum(cluster_size)")
        for name, size in size_exprs.items()
    }
    size_summary_df = clusters.groupBy("k").agg(
        *to_aliased_columns(**size_exprs, **pct_exprs)
    )
    Warehouse(spark, output_dir).report("kmeans_cluster_sizes", size_summary_df)
    return members.select(
        "k",
        *MUNICIPALITY_KEYS,
        "cluster",
        "cluster_size",
        "inertia",
        "silhouette",
        "negative_pct",
    )


def cluster_profiles(members: DataFrame) -> DataFrame:
    """Aggregate matrix rows by ``cluster``: size, mean rate and predictors, top states by count."""
    mean_exprs = {name: f"avg({name})" for name in ("taxa_realizada", *PREDICTORS)}
    rank_expr = (
        "row_number() OVER (PARTITION BY cluster ORDER BY count DESC, id_uf) AS place"
    )
    top_states_df = (
        members.groupBy("cluster", "id_uf")
        .count()
        .selectExpr("*", rank_expr)
        .filter(f"place <= {TOP_N_STATES}")
        .groupBy("cluster")
        .agg(
            *to_aliased_columns(
                largest_states="sort_array(collect_list(struct(place, id_uf, count)))"
            )
        )
    )
    return (
        members.groupBy("cluster")
        .agg(*to_aliased_columns(size="count(*)", **mean_exprs))
        .join(top_states_df, "cluster")
    )


def hierarchical_municipality_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run Ward clustering on the 2025 municipalities and profile the k with the best silhouette."""
    matrix = load_matrix(spark, data_dir, [TEST_YEAR])
    clusters, members = _summarise_clusters(
        ward(_build_points(matrix, PREDICTORS), CLUSTER_COUNTS, seed)
    )
    silhouette_by_k = dict(sorted(clusters.select("k", "silhouette").collect()))
    best_k = max(silhouette_by_k, key=silhouette_by_k.get, default=None)
    if silhouette_by_k.get(best_k, 0) < WEAK_SILHOUETTE_THRESHOLD:
        log.warning(
            "no level reaches a silhouette of %.2f; the groups are weak",
            WEAK_SILHOUETTE_THRESHOLD,
        )

    members = members.select(
        "k", *MUNICIPALITY_KEYS, "cluster", "inertia", "silhouette"
    )
    members = members.withColumn("chosen", col("k") == best_k)
    profiles_df = cluster_profiles(
        members.filter("chosen").join(matrix, [*MUNICIPALITY_KEYS])
    )
    Warehouse(spark, output_dir).report("cluster_profiles", profiles_df)
    return members


def _normalise_sign(loadings: Sequence[float]) -> list[float]:
    """Orient a component so its largest-magnitude loading is positive, breaking ties by name."""
    by_name = [loading for _, loading in sorted(zip(PREDICTORS, loadings, strict=True))]
    dominant_loading = max(by_name, key=lambda loading: round(abs(loading), 12))
    return [loading if dominant_loading > 0 else -loading for loading in loadings]


def municipality_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the 2025 municipalities onto their predictors' first two principal components."""
    matrix = load_matrix(spark, data_dir, [TEST_YEAR])
    features = fit_features(matrix, PREDICTORS, flags=False)
    pca_model = PCA(k=2, inputCol="features").fit(
        matrix.select(feature_vector(features))
    )
    for component, loadings in enumerate(pca_model.pc.toArray().T.tolist(), start=1):
        matrix = Model(0.0, features, _normalise_sign(loadings)).predict(
            matrix, f"pc{component}"
        )
    variance_ratios = enumerate(pca_model.explainedVariance.toArray().tolist(), start=1)
    variance_columns = (
        lit(ratio).alias(f"explained{component}")
        for component, ratio in variance_ratios
    )
    return matrix.select(*MUNICIPALITY_KEYS, "pc1", "pc2", *variance_columns)
