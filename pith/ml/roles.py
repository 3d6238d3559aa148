"""Structural roles: clusters of vertices with similar degree, core number and component size."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, expr, lit, log1p

from pith.errors import require_positive
from pith.graph import Graph
from pith.ml.features import STRUCTURAL_FEATURES, compute_structural_features
from pith.plans.scratch import Saved, save

_SCALED_FEATURES = [f"{feature}_z" for feature in STRUCTURAL_FEATURES]
_MAX_ATTEMPTS = 20


@dataclass(frozen=True)
class Roles:
    """Per-vertex features and ``role_id``, with the size and centroid of each role."""

    assignments: DataFrame
    summary: DataFrame


def structural_roles(graph: Graph, n_roles: int) -> Roles:
    """Cluster the vertices with k-means on their log1p-transformed, standardised features.

    Vertices with identical features are aggregated into one weighted point, so they always share a
    role and the clustering input stays small. The result has fewer than ``n_roles`` roles only if
    there are fewer distinct points.
    """
    require_positive(n_roles=n_roles)
    features = compute_structural_features(graph)
    points = _cluster(_standardise_features(features), n_roles)
    means = [
        expr(f"sum({scaled_col} * weight) / sum(weight) AS mean_{scaled_col}")
        for scaled_col in _SCALED_FEATURES
    ]
    summary = points.frame.groupBy("role_id").agg(
        F.sum("weight").alias("n_vertices"), *means
    )
    assignments = features.join(
        points.lookup(*STRUCTURAL_FEATURES, "role_id"), STRUCTURAL_FEATURES
    )
    return Roles(assignments.select(*features.columns, "role_id"), summary)


def _standardise_features(features: DataFrame) -> Saved:
    stats_template = (
        "struct(avg(log1p({0})), stddev_pop(log1p({0})), min({0}) < max({0}))"
    )
    stats = features.selectExpr(
        *map(stats_template.format, STRUCTURAL_FEATURES)
    ).first()
    z_scores = {
        scaled_col: (log1p(feature) - mean) / stddev if has_variance else lit(0.0)
        for scaled_col, feature, (mean, stddev, has_variance) in zip(
            _SCALED_FEATURES, STRUCTURAL_FEATURES, stats
        )
    }
    return save(
        features.groupBy(*STRUCTURAL_FEATURES)
        .agg(count("*").alias("weight"))
        .withColumns(z_scores)
    )


def _cluster(points: Saved, n_roles: int) -> Saved:
    """Add ``role_id`` to the points, retrying with a new seed if k-means leaves a cluster empty."""
    n_clusters = min(n_roles, points.n_rows)
    if n_clusters <= 1:
        return points.select("*", expr("0L AS role_id"))
    vectors = points.frame.withColumn(
        "features", array_to_vector(array(*_SCALED_FEATURES))
    )
    kmeans = KMeans(k=n_clusters, weightCol="weight", maxIter=300, tol=1e-9)
    for seed in range(_MAX_ATTEMPTS):
        kmeans.setSeed(seed).setInitMode("random" if seed else "k-means||")
        predictions = kmeans.fit(vectors).transform(vectors)
        clustered = save(
            predictions.selectExpr(
                *points.frame.columns, "bigint(prediction) AS role_id"
            ),
            roles=collect_set("role_id"),
        )
        if len(clustered.measures["roles"]) == n_clusters:
            return clustered
    raise RuntimeError(f"k-means left a role empty in all of {_MAX_ATTEMPTS} attempts")
