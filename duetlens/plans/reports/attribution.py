"""View attribution per pairing, computed from the output of ``silver.get_view_snapshots``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero, ratio_if_positive, sum_if
from duetlens.operators.joins import null_safe_join
from duetlens.operators.series import calendar_day_window, date_ordered_window

_VIDEO_KEY = ("video_id", "pairing_id")


def decompose_view_deltas(view_snapshots: DataFrame) -> DataFrame:
    """Decompose each pairing's view deltas into organic growth, added videos and removed videos.

    Uses a lag per video to avoid a self-join between days. Videos that were present on the pairing's previous
    snapshot date and are not retained on the current one are counted as removed.
    """
    video_window = date_ordered_window(*_VIDEO_KEY)
    pairing_window = date_ordered_window("pairing_id")
    by_last_seen = (
        view_snapshots.withColumns(
            {
                "last_seen": F.lag("snapshot_date").over(video_window),
                "former": F.lag("view_count").over(video_window),
            }
        )
        .groupBy("pairing_id", "snapshot_date", "last_seen")
        .agg(
            F.count("*").alias("videos"),
            F.sum("view_count").alias("views"),
            F.sum("former").alias("former"),
        )
    )
    pairing_days = (
        by_last_seen.repartition("pairing_id")
        .groupBy("pairing_id", "snapshot_date")
        .agg(
            F.sum("videos").alias("videos"),
            F.sum("views").alias("views"),
            F.max(F.struct("last_seen", "videos", "views", "former")).alias(
                "most_recent"
            ),
        )
        .withColumn(
            "previous",
            F.lag(F.struct("snapshot_date", "videos", "views")).over(pairing_window),
        )
        .filter(all_not_null("previous"))
    )

    def get_retained(measure: str) -> Column:
        seen_on_previous_day = F.col("most_recent.last_seen") == F.col(
            "previous.snapshot_date"
        )
        return null_to_zero(F.when(seen_on_previous_day, F.col("most_recent")[measure]))

    return pairing_days.select(
        "snapshot_date",
        "pairing_id",
        F.col("previous.snapshot_date").alias("previous_date"),
        (F.col("views") - F.col("previous.views")).alias("total_delta"),
        (get_retained("views") - get_retained("former")).alias("organic_delta"),
        (F.col("videos") - get_retained("videos")).alias("videos_added"),
        (F.col("views") - get_retained("views")).alias("added_views"),
        (F.col("previous.videos") - get_retained("videos")).alias("videos_removed"),
        (F.col("previous.views") - get_retained("former")).alias("removed_views"),
    )


def attribute_shared_views(view_snapshots: DataFrame) -> DataFrame:
    """Compute views per pairing and day: in total, excluding shared videos, and with shared videos split evenly."""
    join_keys = ["snapshot_date", "video_id"]
    shared_videos = (
        view_snapshots.groupBy(*join_keys)
        .agg(F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    return (
        null_safe_join(view_snapshots, shared_videos, join_keys, "left")
        .groupBy("snapshot_date", "pairing_id")
        .agg(
            F.sum("view_count").alias("attributed_views"),
            sum_if(F.col("sharers").isNull(), "view_count").alias("exclusive_views"),
            F.count("sharers").alias("shared_videos"),
            F.sum(F.col("view_count") / F.coalesce("sharers", F.lit(1))).alias(
                "split_views"
            ),
        )
    )


def release_lift(view_snapshots: DataFrame, window_days: int = 7) -> DataFrame:
    """Compare the view gains of a pairing's older videos in the ``window_days`` before and after each release."""

    def get_views_at(offset_days: int) -> Column:
        return F.max("view_count").over(
            calendar_day_window(offset_days, offset_days, *_VIDEO_KEY)
        )

    is_older_video = all_not_null("before", "after")
    return (
        view_snapshots.withColumns(
            {
                "is_new": F.row_number().over(date_ordered_window(*_VIDEO_KEY)) == 1,
                "before": F.col("view_count") - get_views_at(-window_days),
                "after": get_views_at(window_days) - F.col("view_count"),
            }
        )
        .groupBy("pairing_id", F.col("snapshot_date").alias("release_date"))
        .agg(
            F.count_if("is_new").alias("new_videos"),
            F.count_if(is_older_video).alias("older_videos"),
            sum_if(is_older_video, "before").alias("views_before"),
            sum_if(is_older_video, "after").alias("views_after"),
        )
        .filter((F.col("new_videos") > 0) & (F.col("older_videos") > 0))
        .withColumn("lift", ratio_if_positive("views_after", "views_before"))
    )
