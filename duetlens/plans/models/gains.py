"""Convert cumulative totals to daily gains for pairings and videos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.operators.latest import latest_per_key
from duetlens.operators.partitions import spread
from duetlens.operators.series import diff_from_previous, date_ordered_window
from duetlens.plans.models import gold, silver

# A video first seen within this many days of the start of tracking may predate it; later ones count as launches.
LAUNCH_GRACE_DAYS = 7

# Deduplicate a shared video's rows per day by latest ingestion time, then highest pairing ID. The selected row is
# also the latest for its own pairing, so a single ranking of bronze covers the silver deduplication too.
_VIDEO_DAY_KEY = ("snapshot_date", "video_id")
_VIDEO_DEDUP_ORDER = ("ingested_at", "pairing_id", *silver.ENGAGEMENT.tie_break)


def aggregate_pairing_days(totals: DataFrame) -> DataFrame:
    """Aggregate to one row per pairing and observed day, taking that day's maximum label and genre.

    ``totals`` is the stored gold table or its underlying daily totals. The result is partitioned by pairing, so
    downstream windows and aggregations by pairing add no shuffle. Each of them buffers another copy of the task's
    rows, so the partitions are not coalesced.
    """
    return (
        spread(totals.filter(all_not_null("snapshot_date", "pairing_id")), "pairing_id")
        .groupBy("pairing_id", "snapshot_date")
        .agg(
            F.max("label_id").alias("label_id"),
            F.max("genre").alias("genre"),
            *(F.sum(total).alias(total) for total in gold.TOTALS),
        )
        .select(*gold.KEY, *gold.TOTALS)
    )


def get_latest_pairing_days(totals: DataFrame) -> DataFrame:
    """Return each pairing's latest row from :func:`aggregate_pairing_days`, regardless of age."""
    return latest_per_key(
        aggregate_pairing_days(totals), ["pairing_id"], ["snapshot_date"]
    )


def daily_gains(totals: DataFrame) -> DataFrame:
    """Return :func:`aggregate_pairing_days` with view and comment gains per day since the pairing's previous row."""
    return _with_gains(
        aggregate_pairing_days(totals), "pairing_id", "total_views", "total_comments"
    )


def compute_video_gains(bronze: DataFrame) -> DataFrame:
    """Return one row per video and observed day, deduplicated across pairings, with its age and gains per day."""
    age = F.datediff(
        "snapshot_date", F.first("snapshot_date").over(date_ordered_window("video_id"))
    )
    video_days = _deduplicate_video_rows(bronze, _VIDEO_DAY_KEY).select(
        *_VIDEO_DAY_KEY, "label_id", "genre", *silver.COUNTERS, age.alias("age_days")
    )
    return _with_gains(video_days, "video_id", "view_count", "comment_count")


def get_latest_videos(bronze: DataFrame) -> DataFrame:
    """Return each video's latest bronze row, the source of its last row in :func:`compute_video_gains`."""
    return _deduplicate_video_rows(bronze, ["video_id"], "snapshot_date")


def find_launches(bronze: DataFrame) -> DataFrame:
    """Find videos released during the tracking period, with the date, label and genre of their first row."""
    first_rows = _deduplicate_video_rows(
        bronze, ["video_id"], "-unix_date(snapshot_date)"
    )
    first_seen = first_rows.select(
        "video_id", F.col("snapshot_date").alias("first_date"), "label_id", "genre"
    )
    return first_seen.filter(_is_launch(bronze))


def launch_days(bronze: DataFrame) -> DataFrame:
    """Return :func:`compute_video_gains` for videos in :func:`find_launches`, with their first date, label and genre."""
    source_columns = {
        "first_date": "snapshot_date",
        "label_id": "label_id",
        "genre": "genre",
    }
    first_values = {
        name: F.first(column).over(date_ordered_window("video_id"))
        for name, column in source_columns.items()
    }
    return (
        compute_video_gains(bronze).withColumns(first_values).filter(_is_launch(bronze))
    )


def filter_valid_video_rows(bronze: DataFrame) -> DataFrame:
    """Keep bronze rows with a non-null snapshot date and video ID."""
    return bronze.filter(all_not_null(*_VIDEO_DAY_KEY))


def _deduplicate_video_rows(
    bronze: DataFrame, keys: Sequence[str], *leading_sort_keys: str
) -> DataFrame:
    return latest_per_key(
        filter_valid_video_rows(bronze), keys, [*leading_sort_keys, *_VIDEO_DEDUP_ORDER]
    )


def _is_launch(bronze: DataFrame) -> Column:
    tracking_start = (
        filter_valid_video_rows(bronze).select(F.min("snapshot_date")).scalar()
    )
    return F.datediff("first_date", tracking_start) >= LAUNCH_GRACE_DAYS


def _with_gains(
    df: DataFrame, key: str, views_col: str, comments_col: str
) -> DataFrame:
    window = date_ordered_window(key)
    gap_days = F.datediff("snapshot_date", F.lag("snapshot_date").over(window))
    return df.withColumns(
        {
            "gap_days": gap_days,
            "view_gain": diff_from_previous(views_col, window) / gap_days,
            "comment_gain": diff_from_previous(comments_col, window) / gap_days,
        }
    )
