"""Comparison reports across labels, mascot programs, genres and countries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero, ratio_if_positive
from duetlens.operators.joins import null_safe_join, lookup_join
from duetlens.operators.latest import latest_per_key
from duetlens.operators.series import diff_from_previous, date_ordered_window
from duetlens.plans.catalog import entries
from duetlens.plans.models import gold
from duetlens.settings import FOCUS_GENRE
from duetlens.sources.scratch import materialize


def compare_by_label(snapshots: DataFrame, genre: str = FOCUS_GENRE) -> DataFrame:
    """Compute daily reach and engagement rate per label for one genre, from deduplicated snapshots.

    Each video is counted once per label. Summing gold would count a shared video once per pairing.
    """
    return _compute_daily_reach(
        _filter_valid_in_genre(snapshots, genre),
        "label_id",
        {"pairing_count": "pairing_id"},
    )


def compare_by_mascot_program(
    snapshots: DataFrame, labels: DataFrame, genre: str = FOCUS_GENRE
) -> DataFrame:
    """Compute the :func:`compare_by_label` metrics by mascot program status (true, false or unknown).

    The comparison is descriptive, not causal: the data does not measure the effect of the mascots themselves.
    """
    mascot_flags = entries.get_current_labels(labels).select(
        "label_id", "has_mascot_program"
    )
    enriched = lookup_join(
        _filter_valid_in_genre(snapshots, genre), mascot_flags, ["label_id"]
    )
    return _compute_daily_reach(
        enriched,
        "has_mascot_program",
        {"label_count": "label_id", "pairing_count": "pairing_id"},
    )


def compute_country_reach(country_scores: DataFrame) -> DataFrame:
    """Compute the days observed, days with a positive score and mean score per pairing and country."""
    return country_scores.groupBy("pairing_id", "country").agg(
        F.count("*").alias("days_observed"),
        F.count_if(F.col("interest_score") > 0).alias("days_with_interest"),
        F.avg("interest_score").alias("mean_interest"),
        F.max("snapshot_date").alias("last_date"),
    )


def compute_market_whitespace(video_gains: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each catalog label's share of views gained per month and genre, including labels with no videos."""
    market_keys = ["month_start", "genre"]
    label_ids = labels.filter(all_not_null("label_id")).select("label_id").distinct()
    view_deltas = video_gains.withColumn(
        "views", diff_from_previous("view_count", date_ordered_window("video_id"))
    )
    label_totals = materialize(
        view_deltas.filter(all_not_null("genre", "views"))
        .groupBy(
            F.trunc("snapshot_date", "month").alias("month_start"), "genre", "label_id"
        )
        .agg(
            F.count_distinct("video_id").alias("video_count"),
            F.sum("views").alias("views_gained"),
        )
        .join(label_ids, "label_id", "left_semi")
    )
    market_totals = label_totals.groupBy(*market_keys).agg(
        F.sum("views_gained").alias("genre_views_gained")
    )

    # Equi-join labels to markets on month to avoid a cross join. Only the list of months is sent to every task.
    months = label_totals.select(F.collect_set("month_start")).scalar()
    label_months = label_ids.withColumn("months", months).select(
        "label_id", F.explode("months").alias("month_start")
    )
    return (
        market_totals.join(label_months, "month_start")
        .join(label_totals, [*market_keys, "label_id"], "left")
        .fillna({"video_count": 0, "views_gained": 0})
        .select(
            *market_keys,
            "label_id",
            "video_count",
            "views_gained",
            "genre_views_gained",
            ratio_if_positive("views_gained", "genre_views_gained").alias(
                "market_share"
            ),
            (F.col("video_count") == 0).alias("is_whitespace"),
        )
    )


def _filter_valid_in_genre(snapshots: DataFrame, genre: str) -> DataFrame:
    return snapshots.filter(
        (F.col("genre") == genre)
        & all_not_null("snapshot_date", "label_id", "video_id")
    )


def _compute_daily_reach(
    snapshots: DataFrame, group_column: str, distinct_columns: Mapping[str, str]
) -> DataFrame:
    group_keys = ["snapshot_date", group_column]
    distinct_counts = snapshots.groupBy(*group_keys).agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        )
    )
    totals = (
        latest_per_key(
            snapshots, [*group_keys, "video_id"], ["ingested_at", "pairing_id"]
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("video_count"),
            *(
                null_to_zero(F.sum(counter)).alias(total)
                for total, counter in gold.TOTALS.items()
            ),
        )
    )
    engagement_rate = F.try_divide(
        F.col("total_likes") + F.col("total_comments"), "total_views"
    )
    return null_safe_join(distinct_counts, totals, group_keys).withColumn(
        "engagement_rate", engagement_rate
    )
