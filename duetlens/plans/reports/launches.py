"""View growth and decay of new videos, computed from the output of ``gains.launch_days``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import correlation, varies
from duetlens.operators.order_statistics import exact_quantiles
from duetlens.settings import FOCUS_GENRE


def compute_view_curves(
    launch_days: DataFrame, genre: str = FOCUS_GENRE, max_age_days: int = 28
) -> DataFrame:
    """Compute the mean and exact quartiles of new videos' view counts per label and age in days."""
    early_snapshots = _filter_valid_in_genre(launch_days, genre).filter(
        F.col("age_days") <= max_age_days
    )
    quartiles = {"p25_views": 0.25, "median_views": 0.5, "p75_views": 0.75}
    summary = exact_quantiles(
        early_snapshots, ["label_id", "age_days"], "view_count", quartiles
    )
    return summary.withColumnsRenamed({"count": "video_count", "mean": "mean_views"})


def milestone_speed(
    launch_days: DataFrame, milestone: int = 100_000, genre: str = FOCUS_GENRE
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of new videos reaching ``milestone`` views, by label and age.

    Videos that have not reached the milestone are right-censored at their last observed age, not counted as failures.
    """
    milestone_age = F.min(F.when(F.col("view_count") >= milestone, F.col("age_days")))
    age_window = Window.partitionBy("label_id").orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        _filter_valid_in_genre(launch_days, genre)
        .groupBy("video_id", "label_id")
        .agg(
            F.coalesce(milestone_age, F.max("age_days")).alias("age_days"),
            milestone_age.isNotNull().alias("got_there"),
        )
        .groupBy("label_id", "age_days")
        .agg(
            F.count_if("got_there").alias("reached"),
            F.count_if(~F.col("got_there")).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("reached") + F.col("censored")).over(at_risk_window)
        )
        .withColumn(
            "share_reached",
            1 - F.product(1 - F.col("reached") / F.col("at_risk")).over(age_window),
        )
        .select(
            "label_id", "age_days", "at_risk", "reached", "censored", "share_reached"
        )
    )


def fit_power_law_decay(launch_days: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit the power law ``gain = first_day_gain * age ** -decay_exponent`` to each new video.

    Uses log-log least squares regression on the positive gains that span exactly one day.
    """
    log_age = F.log("age_days")
    log_gain = F.log("view_gain")
    exponent = F.when(
        varies("view_gain"),
        -F.try_divide(F.covar_pop(log_age, log_gain), F.var_pop(log_age)),
    ).otherwise(0.0)
    return (
        launch_days.filter((F.col("gap_days") == 1) & (F.col("view_gain") > 0))
        .groupBy("video_id", "label_id")
        .agg(
            F.count("*").alias("point_count"),
            F.exp(F.avg(log_gain) + exponent * F.avg(log_age)).alias("first_day_gain"),
            exponent.alias("decay_exponent"),
            (correlation(log_age, log_gain) ** 2).alias("r2"),
        )
        .filter(F.col("point_count") >= min_points)
    )


def _filter_valid_in_genre(launch_days: DataFrame, genre: str) -> DataFrame:
    return launch_days.filter((F.col("genre") == genre) & all_not_null("label_id"))
