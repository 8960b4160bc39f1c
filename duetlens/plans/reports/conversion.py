"""Conversion from series trailers to music video views, by label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.joins import asof_join, lookup_join
from duetlens.operators.latest import latest_per_key
from duetlens.operators.order_statistics import exact_quantiles
from duetlens.settings import FOCUS_GENRE
from duetlens.sources.scratch import materialize


def music_conversion(videos: DataFrame, genre: str = FOCUS_GENRE) -> DataFrame:
    """Compute each label's median gap in days and view ratio between a music video and its pairing's latest trailer.

    ``videos`` is the video dimension. Trailers are as-of joined to a pairing's distinct release dates rather than
    to its videos, so each window partition is bounded by the number of calendar days.
    """
    is_eligible = (F.col("genre") == genre) & all_not_null("label_id", "release_date")
    videos = materialize(
        videos.filter(is_eligible & F.col("content_type").isin("music", "trailer"))
    )
    music_videos = videos.filter(F.col("content_type") == "music")
    release_keys = ["pairing_id", "release_date"]
    trailers = latest_per_key(
        videos.filter(F.col("content_type") == "trailer"), release_keys, ["video_id"]
    ).select(
        *release_keys,
        F.col("release_date").alias("trailer_date"),
        F.col("first_week_views").alias("trailer_views"),
    )
    joined = lookup_join(
        music_videos,
        asof_join(
            music_videos.select(*release_keys).distinct(),
            trailers,
            ["pairing_id"],
            "release_date",
        ),
        release_keys,
    )

    music_views = F.col("first_week_views")
    trailer_views = F.col("trailer_views")
    measures = {
        "video": F.lit(0.0),
        "gap": F.datediff("release_date", "trailer_date").cast("double"),
        "ratio": F.when(
            (music_views > 0) & (trailer_views > 0), music_views / trailer_views
        ),
    }
    unpivoted = joined.withColumns(measures).unpivot(
        "label_id", list(measures), "measure", "value"
    )
    medians = exact_quantiles(
        unpivoted, ["label_id", "measure"], "value", {"median": 0.5}
    )
    by_label = medians.groupBy("label_id").pivot("measure", list(measures))
    return by_label.agg(
        F.max("count").alias("count"), F.max("median").alias("median")
    ).select(
        "label_id",
        F.col("video_count").alias("music_videos"),
        null_to_zero("gap_count").alias("matched_videos"),
        F.col("gap_median").alias("median_gap_days"),
        null_to_zero("ratio_count").alias("measured_videos"),
        F.col("ratio_median").alias("median_view_ratio"),
    )
