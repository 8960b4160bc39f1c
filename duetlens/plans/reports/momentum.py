"""Weekday seasonality, rolling momentum and comment spike detection on pairings' daily gains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.clock import iso_weekday
from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import array_median, ratio_if_positive
from duetlens.operators.order_statistics import exact_quantiles
from duetlens.operators.series import calendar_day_window, build_lagged_pairs
from duetlens.settings import FOCUS_GENRE

# A 28-day mean at or below this threshold is treated as rounding noise and not used as a denominator.
_NEGLIGIBLE_GAIN = 1e-6


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for comment spike detection.

    A spike is a one-day comment gain of at least ``min_gain`` that exceeds ``factor`` times the baseline. The
    baseline is the median one-day gain over the preceding ``window_days`` and requires ``min_days`` observations.
    """

    window_days: int = 28
    min_days: int = 7
    min_gain: float = 10
    factor: float = 3


DEFAULT_SPIKE_RULE = SpikeRule()


def compute_weekday_seasonality(daily_gains: DataFrame) -> DataFrame:
    """Compute the mean view gain per label and weekday, and its ratio to the label's overall mean."""
    label_window = Window.partitionBy("label_id")
    weekday_mean = F.col("gain") / F.col("observations")
    overall_mean = F.sum("gain").over(label_window) / F.sum("observations").over(
        label_window
    )
    return (
        daily_gains.filter(all_not_null("label_id", "view_gain"))
        .groupBy("label_id", iso_weekday("snapshot_date").alias("iso_weekday"))
        .agg(F.count("*").alias("observations"), F.sum("view_gain").alias("gain"))
        .withColumns(
            {
                "mean_view_gain": weekday_mean,
                "seasonal_index": F.try_divide(weekday_mean, overall_mean),
            }
        )
        .drop("gain")
    )


def rolling_momentum(daily_gains: DataFrame) -> DataFrame:
    """Compute rolling mean gains over 7 and 28 calendar days, and their ratio, per pairing and day."""
    means, ratios, output_cols = {}, {}, []
    for measure in ("view", "comment"):
        gain_col = f"{measure}_gain"
        mean_7d_col = f"{gain_col}_7d"
        mean_28d_col = f"{gain_col}_28d"
        momentum_col = f"{measure}_momentum"
        means[mean_7d_col] = F.avg(gain_col).over(
            calendar_day_window(-6, 0, "pairing_id")
        )
        means[mean_28d_col] = F.avg(gain_col).over(
            calendar_day_window(-27, 0, "pairing_id")
        )
        ratios[momentum_col] = ratio_if_positive(
            mean_7d_col, mean_28d_col, above=_NEGLIGIBLE_GAIN
        )
        output_cols += [mean_7d_col, mean_28d_col, momentum_col]
    return (
        daily_gains.withColumns(means)
        .withColumns(ratios)
        .select("snapshot_date", "pairing_id", *output_cols)
    )


def comment_spikes(
    daily_gains: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """Return each pairing's comment spike days, with the ``baseline`` used to detect them."""
    return (
        _with_recent_comments(daily_gains, rule)
        .filter(_is_spike(rule))
        .select(
            "snapshot_date",
            "pairing_id",
            "label_id",
            "genre",
            "comment_gain",
            array_median("recent_comments").alias("baseline"),
            F.size("recent_comments").cast("bigint").alias("baseline_days"),
        )
    )


def spike_view_response(
    daily_gains: DataFrame,
    genre: str = FOCUS_GENRE,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
    window_days: int = 7,
) -> DataFrame:
    """Compute the median view lift per label and day after a comment spike.

    Lift is the day's view gain divided by the median view gain over the ``window_days`` before the spike.
    """
    series = _with_recent_comments(daily_gains, rule).withColumn(
        "recent_views",
        F.collect_list("view_gain").over(
            calendar_day_window(-window_days, -1, "pairing_id")
        ),
    )
    baseline = array_median("recent_views")
    is_eligible_spike = (
        (F.col("genre") == genre)
        & all_not_null("label_id")
        & _is_spike(rule)
        & (baseline > 0)
    )
    lifts = build_lagged_pairs(
        series, "pairing_id", is_eligible_spike, "view_gain", range(window_days + 1)
    ).select(
        "label_id",
        F.col("lag_days").alias("days_after"),
        F.try_divide("lagged_value", baseline).alias("lift"),
    )
    medians = exact_quantiles(
        lifts, ["label_id", "days_after"], "lift", {"median_lift": 0.5}
    )
    return medians.select(
        "label_id", "days_after", F.col("count").alias("spikes"), "median_lift"
    )


def _one_day_comment_gain() -> Column:
    """Return the comment gain for one-day intervals only, since averaging over a gap would smooth out spikes."""
    return F.when(F.col("gap_days") == 1, F.col("comment_gain"))


def _with_recent_comments(daily_gains: DataFrame, rule: SpikeRule) -> DataFrame:
    baseline_window = calendar_day_window(-rule.window_days, -1, "pairing_id")
    return daily_gains.withColumn(
        "recent_comments", F.collect_list(_one_day_comment_gain()).over(baseline_window)
    )


def _is_spike(rule: SpikeRule) -> Column:
    gain = _one_day_comment_gain()
    has_baseline = F.size("recent_comments") >= rule.min_days
    return (
        (gain >= rule.min_gain)
        & has_baseline
        & (gain > rule.factor * array_median("recent_comments"))
    )
