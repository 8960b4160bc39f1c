"""Data quality checks for catalog issues that are cheaper to catch before polling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import any_blank
from duetlens.operators.joins import lookup_join

_VIDEO_ID_PATTERN = r"\A[A-Za-z0-9_-]+\z"


def find_catalog_issues(pairings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per entry and ``issue``. Valid entries produce no rows."""
    known_labels = labels.select("label_id", F.lit(True).alias("is_known")).distinct()
    version_counts = pairings.groupBy("pairing_id").agg(
        F.count_distinct(F.struct("label_id", "genre")).alias("versions")
    )
    enriched = lookup_join(
        lookup_join(pairings, known_labels, ["label_id"]),
        version_counts,
        ["pairing_id"],
    )

    non_null_ids = F.array_compact("video_ids")
    checks = {
        "missing_field": any_blank(
            "pairing_id", "label_id", "genre", "artist_1", "artist_2"
        ),
        "unknown_label": F.col("label_id").isNotNull() & F.col("is_known").isNull(),
        "no_keyword": any_blank("trend_keyword"),
        "no_videos": F.col("video_ids").isNull() | (F.size("video_ids") == 0),
        "bad_video_id": F.exists(
            "video_ids",
            lambda video_id: video_id.isNull() | ~video_id.rlike(_VIDEO_ID_PATTERN),
        ),
        "repeated_video": F.size(F.array_distinct(non_null_ids)) < F.size(non_null_ids),
        "conflicting_entry": F.col("versions") > 1,
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return enriched.select(
        "catalog_position", "pairing_id", F.explode(issues).alias("issue")
    )
