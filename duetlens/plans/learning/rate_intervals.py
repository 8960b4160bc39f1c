"""Bootstrap confidence intervals for each label's engagement rate."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.settings import FOCUS_GENRE
from duetlens.sources.scratch import materialize

# CDF of the Poisson(1) distribution at 0, 1, ..., 11.
_POISSON_CDF = tuple(accumulate(1 / math.e / math.factorial(k) for k in range(12)))


def bootstrap(
    latest_videos: DataFrame,
    genre: str = FOCUS_GENRE,
    resamples: int = 4000,
    min_videos: int = 30,
) -> DataFrame:
    """Compute (likes + comments) / views over each label's videos, with a 95% Poisson bootstrap interval.

    Each video gets a deterministic Poisson weight from a hash of the video and resample number. The weights are
    independent, so tasks pre-aggregate locally and each shuffles only one row per label and resample.
    """
    videos = materialize(
        latest_videos.filter(
            (F.col("genre") == genre)
            & all_not_null("label_id")
            & (F.col("view_count") > 0)
        ).select(
            "label_id",
            F.xxhash64("video_id").alias("video_hash"),
            F.col("view_count").alias("views"),
            (null_to_zero("like_count") + null_to_zero("comment_count")).alias(
                "reactions"
            ),
        )
    )
    label_rates = videos.groupBy("label_id").agg(
        F.count("*").alias("video_count"),
        _weighted_engagement_rate(F.lit(1)).alias("engagement_rate"),
    )
    bounds = F.percentile("rate", [0.025, 0.975])
    intervals = (
        videos.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("times", _poisson_weight(F.xxhash64("video_hash", "resample")))
        .groupBy("label_id", "resample")
        .agg(_weighted_engagement_rate(F.col("times")).alias("rate"))
        .groupBy("label_id")
        .agg(bounds[0].alias("rate_low"), bounds[1].alias("rate_high"))
    )
    has_min_videos = F.col("video_count") >= min_videos
    estimates = label_rates.join(intervals, "label_id")
    return estimates.withColumns(
        {
            bound: F.when(has_min_videos, F.col(bound))
            for bound in ("rate_low", "rate_high")
        }
    )


def _weighted_engagement_rate(weight: Column) -> Column:
    return F.try_divide(
        F.sum(F.col("reactions") * weight), F.sum(F.col("views") * weight)
    )


def _poisson_weight(hash_value: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(hash_value, 32)
    return sum(
        (uniform_draw >= round(probability * 2**32)).cast("int")
        for probability in _POISSON_CDF
    )
