"""One-step-ahead forecast of each pairing's daily view gain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import array_median, clamp, log_gain, null_to_zero
from duetlens.operators.regression import fit_linear
from duetlens.operators.series import date_ordered_window
from duetlens.plans.learning.fitted import FitResult
from duetlens.sources.scratch import materialize

_COMMENT_LAGS = (1, 2, 3)

# Logarithm of the largest gain that a 64-bit counter allows.
_MAX_LOG_GAIN = 44.0


def backtest(daily_gains: DataFrame, test_days: int = 14) -> FitResult:
    """Train on all but the last ``test_days`` and predict each test day from the preceding rows.

    A single linear model across all pairings adjusts the median of each pairing's recent gains, on the log scale.
    The summary reports the log-scale RMSE of the model and of a naive baseline that repeats the previous gain.
    """
    features_df = materialize(
        _with_lag_features(daily_gains.filter(all_not_null("view_gain")))
    )
    latest_date = features_df.agg(F.max("snapshot_date")).first()[0]
    examples = features_df.filter(all_not_null("naive_gain"))
    is_test = F.datediff(F.lit(latest_date), "snapshot_date") < test_days

    actual = log_gain(F.col("view_gain"))
    naive = log_gain(F.col("naive_gain"))
    predicted = fit_linear(
        examples.filter(~is_test),
        _feature_columns(),
        actual,
        prior=F.col("recent_level"),
    )
    predictions = examples.filter(is_test).select(
        "snapshot_date",
        "pairing_id",
        "view_gain",
        "naive_gain",
        F.expm1(clamp(predicted, 0.0, _MAX_LOG_GAIN)).alias("predicted_gain"),
    )
    summary = predictions.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg((log_gain(F.col("predicted_gain")) - actual) ** 2)).alias(
            "model_error"
        ),
        F.sqrt(F.avg((naive - actual) ** 2)).alias("naive_error"),
    )
    return FitResult("view gain forecast", predictions, summary)


def _with_lag_features(gains: DataFrame) -> DataFrame:
    """Build lag and rolling features. Every window frame ends at the previous row to avoid target leakage."""
    window = date_ordered_window("pairing_id")
    views = log_gain(F.col("view_gain"))
    comments = log_gain(F.col("comment_gain"))
    lagged = gains.select(
        "snapshot_date",
        "pairing_id",
        "view_gain",
        F.lag("view_gain").over(window).alias("naive_gain"),
        F.avg(views).over(window.rowsBetween(-28, -1)).alias("long_level"),
        F.collect_list(F.when(views > 0, views))
        .over(window.rowsBetween(-5, -1))
        .alias("recent_level"),
        F.collect_list(comments)
        .over(window.rowsBetween(-7, -1))
        .alias("comment_level"),
        *(
            F.lag(comments, lag).over(window).alias(f"comments_{lag}")
            for lag in _COMMENT_LAGS
        ),
    )
    return lagged.withColumns(
        {
            name: null_to_zero(array_median(name))
            for name in ("recent_level", "comment_level")
        }
    )


def _feature_columns() -> list[Column]:
    previous_gain = F.col("naive_gain")
    return [
        log_gain(previous_gain),
        F.col("recent_level"),
        F.col("long_level"),
        # A negative gain usually means a video was missing from one poll, and is fully reversed by the next.
        log_gain(-previous_gain),
        F.when(previous_gain <= 0, F.col("recent_level")).otherwise(0.0),
        F.col("comment_level"),
        *(F.coalesce(f"comments_{lag}", "comment_level") for lag in _COMMENT_LAGS),
        *(F.weekday("snapshot_date") == weekday for weekday in range(6)),
    ]
