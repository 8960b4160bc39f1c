"""Ranking reports: overall totals, top pairings per label and weekly leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.clock import week_start
from duetlens.functions.predicates import all_not_null
from duetlens.operators.order_statistics import with_descending_rank
from duetlens.operators.rollup import rollup_with_total
from duetlens.operators.series import diff_from_previous
from duetlens.plans.models import gold


def build_overview(latest_days: DataFrame) -> DataFrame:
    """Roll up the latest pairing totals by label and genre, by label, and overall.

    These are attributed totals: a shared video is counted once for each of its pairings.
    """
    measures = [
        F.count("pairing_id").alias("pairing_count"),
        *(F.sum(total).alias(total) for total in gold.TOTALS),
    ]
    rollup = rollup_with_total(latest_days, ["label_id", "genre"], measures, "depth")
    level = F.get(F.lit(["all", "label", "genre"]), F.col("depth"))
    return rollup.select(
        level.alias("rollup_level"), "label_id", "genre", "pairing_count", *gold.TOTALS
    )


def get_top_pairings(latest_days: DataFrame, top_n: int = 4) -> DataFrame:
    """Return each label's most viewed pairings. Each task keeps only ``top_n`` per label before the shuffle."""
    rank_window = Window.partitionBy("label_id").orderBy(
        F.desc("total_views"), "pairing_id"
    )
    return (
        latest_days.filter(all_not_null("label_id", "total_views"))
        .withColumn("label_rank", F.row_number().over(rank_window))
        .filter(F.col("label_rank") <= top_n)
        .select(
            "label_id",
            "label_rank",
            "pairing_id",
            "genre",
            "snapshot_date",
            *gold.TOTALS,
        )
    )


def weekly_leaderboard(pairing_days: DataFrame) -> DataFrame:
    """Rank each label's pairings by week-over-week view gain and include the previous week's rank."""
    week_window = Window.partitionBy("pairing_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    weekly_gains = (
        pairing_days.filter(all_not_null("label_id", "total_views"))
        .groupBy("pairing_id", week_start("snapshot_date").alias("week_start"))
        .agg(
            *(
                F.max_by(column, "snapshot_date").alias(column)
                for column in ("label_id", "total_views")
            )
        )
        .withColumn(
            "views_gained",
            F.when(is_consecutive, diff_from_previous("total_views", week_window)),
        )
        .filter(all_not_null("views_gained"))
        .select("week_start", "label_id", "pairing_id", "views_gained")
    )
    same_label = F.col("label_id") == F.lag("label_id").over(week_window)
    ranked = with_descending_rank(
        weekly_gains, ["week_start", "label_id"], "views_gained", "label_rank"
    )
    return ranked.withColumn(
        "previous_rank",
        F.when(is_consecutive & same_label, F.lag("label_rank").over(week_window)),
    )
