"""Approximate distinct counts and quantiles from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.clock import week_start
from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.rollup import rollup_with_total

# A sketch keeps about 2 ** 14 hashes. It is exact below that and has a standard error of 0.8% above.
_LOG_SKETCH_SIZE = 14


def build_daily_video_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the raw row count and a theta sketch of video IDs per label and day.

    A union of theta sketches keeps the smallest hashes across all inputs. Unlike a HyperLogLog estimate,
    it is independent of the order in which rows or sketches are merged.
    """
    # Hash the IDs first because the sketch would otherwise ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("video_id"), _LOG_SKETCH_SIZE)
    return (
        bronze.filter(all_not_null("snapshot_date", "label_id", "video_id"))
        .groupBy("snapshot_date", "label_id")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per label and week, per label, and overall from :func:`build_daily_video_sketches`."""
    measures = [
        null_to_zero(F.sum("row_count")).alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _LOG_SKETCH_SIZE)).alias(
            "approx_videos"
        ),
    ]
    with_week = sketches.withColumn("week_start", week_start("snapshot_date"))
    return rollup_with_total(
        with_week, ["label_id", "week_start"], measures, "depth"
    ).drop("depth")


def estimate_gain_quantiles(
    video_gains: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily view gain quantiles per label and genre. The relative rank error is at most 1 / accuracy."""
    probabilities = {"p50_gain": 0.5, "p90_gain": 0.9, "p99_gain": 0.99}
    quantiles = F.percentile_approx("view_gain", list(probabilities.values()), accuracy)
    return (
        video_gains.filter(all_not_null("view_gain"))
        .groupBy("label_id", "genre")
        .agg(
            F.count("*").alias("observations"),
            F.min("view_gain").alias("min_gain"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("view_gain").alias("max_gain"),
        )
    )
