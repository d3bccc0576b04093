"""K-means clustering that guarantees non-empty clusters.

Spark's k-means|| is run on all points with several seeds. The lowest-cost result is then refined until it converges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclean.session import run_concurrently
from civiclean.workspace import materialize

NUM_INITS = 8
# Refinement stops when at most this fraction of the points would change cluster.
CONVERGENCE_THRESHOLD = 0.005


def _squared_distances(features_col: str, centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        squared_diffs = F.zip_with(
            features_col, F.lit(centroid), lambda a, b: F.pow(a - b, 2)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.array(*map(squared_distance, centroids))


def _nearest_centroid(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _seed_centres(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Return the centroids of the lowest-cost run, or the points themselves if there are at most ``num_clusters``."""
    first_rows = points.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return np.array([row["point"] for row in first_rows])
    vectors = points.withColumn("point", array_to_vector(F.col("point")))

    def fit_kmeans(run_index: int) -> tuple[float, list[np.ndarray]]:
        model = KMeans(
            featuresCol="point",
            weightCol="count",
            k=num_clusters,
            seed=seed * NUM_INITS + run_index,
        ).fit(vectors)
        return model.summary.trainingCost, model.clusterCenters()

    runs = run_concurrently(
        points.sparkSession,
        [partial(fit_kmeans, run_index) for run_index in range(NUM_INITS)],
    )
    _, centroids = min(runs, key=lambda run: run[0])
    # If the run returned too few centroids, pad with duplicates. Refinement moves each to the farthest point.
    return np.resize(centroids, (num_clusters, len(centroids[0])))


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points. Return the centroids used for assignment and the resulting cluster means."""
    weight = F.col("count")
    weighted_mean = F.array(
        *[
            F.sum(weight * F.get("point", i)) / F.sum(weight)
            for i in range(centroids.shape[1])
        ]
    )
    while True:
        assigned = points.withColumn("now", _squared_distances("point", centroids))
        farthest = F.max(F.struct(F.array_min("now"), "point"))
        clusters = sorted(
            assigned.groupBy(_nearest_centroid("now"))
            .agg(weighted_mean.alias("mean"), farthest.alias("far"))
            .collect()
        )
        means = np.array([cluster["mean"] for cluster in clusters])
        if len(means) < len(centroids):
            empty_cluster = min(
                set(range(len(centroids))) - {cluster[0] for cluster in clusters}
            )
            centroids[empty_cluster] = max(cluster["far"] for cluster in clusters)[
                "point"
            ]
            continue
        reassigned_weight = F.when(
            _nearest_centroid("now") != _nearest_centroid("next"), weight
        ).otherwise(0)
        reassigned = assigned.withColumn("next", _squared_distances("point", means))
        if (
            reassigned.agg(F.sum(reassigned_weight) / F.sum(weight)).first()[0]
            <= CONVERGENCE_THRESHOLD
        ):
            return centroids, means
        centroids = means


def cluster_points(
    df: DataFrame, features_col: str, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster`` and the ``distance`` from the array in ``features_col`` to its cluster's mean.

    Fewer than ``num_clusters`` clusters are produced only if there are fewer distinct points.
    """
    points = materialize(df.groupBy(F.col(features_col).alias("point")).count())
    centroids = _seed_centres(points, num_clusters, seed)
    if not len(centroids):
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids, means = _refine_centroids(points, centroids)
    return (
        df.withColumn("_to_centres", _squared_distances(features_col, centroids))
        .withColumn("cluster", _nearest_centroid("_to_centres"))
        .withColumn(
            "distance",
            F.sqrt(F.get(_squared_distances(features_col, means), "cluster")),
        )
        .drop("_to_centres")
    )
