"""Date-based dimensions and time series built from the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions import clock
from duetlens.operators.joins import asof_join, null_safe_join
from duetlens.operators.series import forward_fill_days, date_ordered_window
from duetlens.plans.models import gains, gold, interest

PAIRING_DAY_KEY = ("snapshot_date", "pairing_id")


def build_calendar(engagement: DataFrame, search_interest: DataFrame) -> DataFrame:
    """Build a date dimension spanning both bronze tables, flagging which of them has data on each day."""

    def get_distinct_dates(bronze: DataFrame, alias: str) -> DataFrame:
        return bronze.select(F.unix_date("snapshot_date").alias(alias)).distinct()

    # Each collected set holds only one integer per tracked day.
    date_sets = (
        get_distinct_dates(engagement, "engagement")
        .unionByName(
            get_distinct_dates(search_interest, "interest"), allowMissingColumns=True
        )
        .agg(
            F.collect_set("engagement").alias("engagement"),
            F.collect_set("interest").alias("interest"),
        )
    )
    all_dates = F.concat("engagement", "interest")
    day = F.date_from_unix_date("day")
    return date_sets.withColumn(
        "day", F.explode(F.sequence(F.array_min(all_dates), F.array_max(all_dates)))
    ).select(
        day.alias("calendar_date"),
        clock.iso_weekday(day).alias("iso_weekday"),
        clock.iso_year(day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        clock.week_start(day).alias("week_start"),
        F.trunc(day, "month").alias("month_start"),
        (clock.iso_weekday(day) >= 6).alias("is_weekend"),
        F.array_contains("engagement", F.col("day")).alias("has_engagement"),
        F.array_contains("interest", F.col("day")).alias("has_interest"),
    )


def build_pairing_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each pairing's label and genre. ``valid_to`` is exclusive."""
    pairing_window = date_ordered_window("pairing_id")
    unbounded_window = pairing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = F.struct("label_id", "genre")
    version_starts = (
        gains.aggregate_pairing_days(gold.compute_daily_totals(bronze))
        .withColumns(
            {
                "day_no": F.row_number().over(pairing_window),
                "days": F.count("*").over(unbounded_window),
                "changed": ~attributes.eqNullSafe(
                    F.lag(attributes).over(pairing_window)
                ),
            }
        )
        .filter("changed")
    )
    valid_to = F.lead("snapshot_date").over(pairing_window)
    next_day_no = F.coalesce(F.lead("day_no").over(pairing_window), F.col("days") + 1)
    return version_starts.select(
        "pairing_id",
        F.row_number().over(pairing_window).alias("version_no"),
        "label_id",
        "genre",
        F.col("snapshot_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_day_no - F.col("day_no")).alias("days_observed"),
    )


def build_gap_aware_series(
    engagement: DataFrame, search_interest: DataFrame
) -> DataFrame:
    """Build a continuous daily series per pairing. Totals are forward-filled; gains and scores are not."""
    running_window = date_ordered_window("pairing_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observed_days = gains.daily_gains(
        gold.compute_daily_totals(engagement)
    ).withColumns(
        {
            total: F.last(total, ignorenulls=True).over(running_window)
            for total in gold.TOTALS
        }
    )
    filled = forward_fill_days(observed_days, "pairing_id").select(
        *PAIRING_DAY_KEY,
        "is_observed",
        *gold.TOTALS,
        *(
            F.when(F.col("is_observed"), F.col(c)).alias(c)
            for c in ("gap_days", "view_gain", "comment_gain")
        ),
    )
    scores = interest.get_daily_scores(search_interest).select(
        *PAIRING_DAY_KEY, "interest_score"
    )
    return filled.join(scores, list(PAIRING_DAY_KEY), "left")


def join_engagement_interest_asof(
    engagement: DataFrame, search_interest: DataFrame
) -> DataFrame:
    """Join each gold row to the pairing's latest score on or before its date, and add that score's age."""
    facts = gold.build_content_engagement(engagement).select(
        *gold.KEY, "total_views", "views_delta_1d"
    )
    scores = interest.get_daily_scores(search_interest).select(
        *PAIRING_DAY_KEY,
        "keyword",
        "interest_score",
        F.col("snapshot_date").alias("interest_date"),
    )
    joined = asof_join(facts, scores, ["pairing_id"], "snapshot_date")
    return joined.withColumn(
        "interest_age_days", F.datediff("snapshot_date", "interest_date")
    )


def outer_join_engagement_interest(
    engagement: DataFrame, search_interest: DataFrame
) -> DataFrame:
    """Full outer join engagement and interest on pairing and day. Missing measures are null, never 0."""
    pairing_days = gains.aggregate_pairing_days(gold.compute_daily_totals(engagement))
    totals = pairing_days.select(
        *PAIRING_DAY_KEY, F.lit(True).alias("has_engagement"), *gold.TOTALS
    )
    scores = interest.get_daily_scores(search_interest).select(
        *PAIRING_DAY_KEY, "keyword", "interest_score"
    )
    return null_safe_join(totals, scores, PAIRING_DAY_KEY, "full").select(
        *PAIRING_DAY_KEY,
        F.col("has_engagement").isNotNull().alias("has_engagement"),
        F.col("interest_score").isNotNull().alias("has_interest"),
        *gold.TOTALS,
        "keyword",
        "interest_score",
    )
