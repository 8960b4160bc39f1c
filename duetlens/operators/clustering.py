"""k-means clustering for positively correlated proportions, such as a few samples of a cumulative curve."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features lie in [0, 1], so four features produce at most 21 ** 4 grid cells regardless of the number of points.
_GRID_STEPS = 20
_INIT_ITERATIONS = 100
_MAX_ITERATIONS = 100


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    n_clusters: int,
    tolerance: float = 0.01,
) -> Column:
    """Fit k-means and return an expression for each point's cluster id.

    Converges when at most a ``tolerance`` fraction of the points is closer to another cluster's centroid. Each
    Lloyd iteration runs one aggregation that returns a row per cluster, so ``points`` should be materialized.
    Initialization is deterministic and orders clusters from high to low feature values. MLlib's random
    initialization can waste a cluster on a few outliers and would assign different ids on every run.
    """
    centroids = _init_centroids(points, feature_cols, n_clusters)
    previous_assignment = F.lit(-1)
    for _ in range(_MAX_ITERATIONS):
        assignment = _nearest_centroid(feature_cols, centroids.tolist())
        cluster_stats = (
            points.groupBy(assignment.alias("cluster"))
            .agg(
                F.count("*").alias("size"),
                F.count_if(assignment != previous_assignment).alias("moved"),
                F.array(*map(F.avg, feature_cols)).alias("mean"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return previous_assignment
        for row in cluster_stats:
            centroids[row.cluster] = row.mean
        previous_assignment = assignment
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], n_clusters: int
) -> np.ndarray:
    """Initialize centroids by clustering a coarse histogram, so few iterations over the full data are needed."""
    cells = (
        points.groupBy(*(F.floor(F.col(name) * _GRID_STEPS) for name in feature_cols))
        .agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(name) for name in feature_cols),
        )
        .toPandas()
    )
    cells = cells.iloc[np.argsort(cells[list(feature_cols)].sum(axis=1))]
    means = cells[list(feature_cols)].to_numpy(float)
    sizes = cells["size"].to_numpy(int)

    centroids = np.zeros((n_clusters, len(feature_cols)))
    labels = (
        n_clusters - 1 - (sizes.cumsum() - sizes) * n_clusters // max(sizes.sum(), 1)
    )
    for _ in range(_INIT_ITERATIONS):
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                means[labels == cluster], axis=0, weights=sizes[labels == cluster]
            )
        labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return centroids[np.argsort(-centroids.sum(axis=1), kind="stable")]


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: list[list[float]]
) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid, strict=True)
        )

    distances = F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
