"""Cluster launches by the shape of their first month's cumulative view curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import clamp
from duetlens.operators.clustering import fit_kmeans
from duetlens.plans.learning.fitted import FitResult
from duetlens.sources.scratch import materialize

_MONTH_DAYS = 28
_SHARE_COLUMN_AGES = {f"share_{age}d": age for age in (1, 3, 7, 14)}


def compute_view_shares(launch_days: DataFrame) -> DataFrame:
    """Compute the share of 28-day views reached by days 1, 3, 7 and 14, for each launch at least 28 days old."""

    def views_at(age: int) -> Column:
        return F.max_by(
            "view_count",
            F.when(
                (F.col("age_days") <= age) & (F.col("view_count") > 0),
                F.col("age_days"),
            ),
        )

    shares = (
        clamp(views_at(age) / views_at(_MONTH_DAYS), 0.0, 1.0).alias(name)
        for name, age in _SHARE_COLUMN_AGES.items()
    )
    return (
        launch_days.groupBy("video_id")
        .agg(F.max("age_days").alias("age"), *shares)
        .filter((F.col("age") >= _MONTH_DAYS) & all_not_null("share_1d"))
        .drop("age")
    )


def cluster(launch_days: DataFrame, num_clusters: int = 4) -> FitResult:
    """Run k-means on :func:`compute_view_shares`. ``cluster_id`` runs from most front-loaded (0) to most gradual."""
    view_shares = materialize(compute_view_shares(launch_days))
    clustered = view_shares.withColumn(
        "cluster_id", fit_kmeans(view_shares, list(_SHARE_COLUMN_AGES), num_clusters)
    )
    summary = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("videos"), *(F.avg(s).alias(s) for s in _SHARE_COLUMN_AGES)
    )
    return FitResult("launch shapes", clustered, summary)
