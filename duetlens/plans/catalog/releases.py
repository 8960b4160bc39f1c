"""Video publication dates and the labels' release announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.clock import wall_clock_sql
from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.joins import lookup_join
from duetlens.operators.latest import latest_per_key
from duetlens.plans.catalog import entries
from duetlens.settings import HOME_TIME_ZONE
from duetlens.sources.scratch import materialize


def build_video_dimension(
    publications: DataFrame, pairings: DataFrame, video_days: DataFrame
) -> DataFrame:
    """Return one row per registered or polled video, using its latest publication record.

    ``video_days`` has one row per video and observed day. ``release_date`` is the publication date in the home time
    zone. ``first_week_views`` is the view count exactly seven days later, or null if that snapshot is missing.
    """
    latest_records = latest_per_key(
        publications.filter(all_not_null("video_id")), ["video_id"], ["record_id"]
    )
    with_release_date = latest_records.withColumn(
        "release_date",
        F.expr(wall_clock_sql("published_at", HOME_TIME_ZONE)).cast("date"),
    )
    first_week_views = F.when(
        F.datediff("snapshot_date", "release_date") == 7, F.col("view_count")
    )
    videos = (
        with_release_date.join(
            video_days.select("video_id", "snapshot_date", "view_count"),
            "video_id",
            "full",
        )
        .groupBy(*with_release_date.columns)
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max(first_week_views).alias("first_week_views"),
        )
        .withColumn("tracking_delay_days", F.datediff("first_date", "release_date"))
    )
    return lookup_join(
        videos, entries.get_current_pairings(pairings), ["pairing_id"]
    ).select(tables.DIM_VIDEO.columns)


def get_active_releases(announcements: DataFrame) -> DataFrame:
    """Return each release's latest announcement, unless withdrawn, with ``days_moved`` from its original date."""
    announcement = F.struct(
        "announced_at",
        "announcement_id",
        "label_id",
        "pairing_id",
        "genre",
        "release_date",
    )
    return (
        announcements.groupBy("release_id")
        .agg(
            F.max(announcement).alias("last"),
            F.min(F.when(all_not_null("release_date"), announcement)).alias("first"),
        )
        .select(
            "release_id",
            "last.*",
            F.datediff("last.release_date", "first.release_date").alias("days_moved"),
        )
        .filter(all_not_null("release_date"))
        .drop("announced_at", "announcement_id")
    )


def build_release_calendar(announcements: DataFrame) -> DataFrame:
    """Return :func:`get_active_releases` with a count of other labels' releases for the same genre and date."""
    releases = materialize(get_active_releases(announcements))
    slot_keys = ["release_date", "genre"]
    label_counts = (
        releases.filter(all_not_null("label_id"))
        .groupBy(*slot_keys, "label_id")
        .agg(F.count("*").alias("own"))
    )
    slot_counts = label_counts.groupBy(*slot_keys).agg(F.sum("own").alias("all_labels"))
    with_counts = lookup_join(
        releases, label_counts.join(slot_counts, slot_keys), [*slot_keys, "label_id"]
    )
    return with_counts.select(
        *releases.columns,
        null_to_zero(F.col("all_labels") - F.col("own")).alias("rival_releases"),
    )
