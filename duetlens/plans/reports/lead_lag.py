"""Lead-lag analysis of comments and search interest against views.

A positive lag means that the signal leads views. Missing days produce no pair and are never imputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import correlation, varies
from duetlens.operators.partitions import spread
from duetlens.operators.series import calendar_day_window, build_lagged_pairs
from duetlens.settings import FOCUS_GENRE

MAX_LAG_DAYS = 7


def correlate_comments_by_pairing(
    daily_gains: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate comment gain with view gain for each pairing and lag."""
    return _compute_lagged_correlations(
        daily_gains, "comment_gain", "pairing_id", max_lag
    )


def correlate_comments_by_label(
    daily_gains: DataFrame, genre: str | None = FOCUS_GENRE, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate comment gain with view gain for each label and lag, pooling the label's lagged pairs.

    Each pair takes its label and genre from the comment date. Pass ``genre=None`` to include all genres.
    """
    series = (
        daily_gains if genre is None else _mask_labels_outside_genre(daily_gains, genre)
    )
    return _compute_lagged_correlations(series, "comment_gain", "label_id", max_lag)


def correlate_comments_within_videos(
    video_gains: DataFrame,
    genre: str | None = FOCUS_GENRE,
    max_lag: int = MAX_LAG_DAYS,
    baseline_days: int = 7,
) -> DataFrame:
    """Compute the same correlations as :func:`correlate_comments_by_label` on detrended per-video gains.

    Adding or removing a video shifts both of a pairing's totals at once, and a few very large videos dominate a
    pooled correlation. To avoid both effects, each one-day gain is log-transformed and centred on the video's
    mean over the preceding ``baseline_days``. Negative gains and jumps from a hidden counter reappearing are
    excluded.
    """

    def log_residual(gain_col: str, count_col: str) -> Column:
        is_growth = (
            (F.col("gap_days") == 1)
            & (F.col(gain_col) >= 0)
            & (F.col(gain_col) < F.col(count_col))
        )
        log_gain = F.when(is_growth, F.log1p(gain_col))
        return log_gain - F.avg(log_gain).over(
            calendar_day_window(-baseline_days, -1, "video_id")
        )

    residuals = video_gains.withColumns(
        {
            "view_gain": log_residual("view_gain", "view_count"),
            "comment_gain": log_residual("comment_gain", "comment_count"),
        }
    )
    series = (
        residuals if genre is None else _mask_labels_outside_genre(residuals, genre)
    )
    return _compute_lagged_correlations(
        series, "comment_gain", "label_id", max_lag, along="video_id"
    )


def correlate_searches_by_pairing(
    daily_scores: DataFrame, daily_gains: DataFrame, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate search interest with view gain for each pairing and lag."""
    return _compute_lagged_correlations(
        _union_scores_and_gains(daily_scores, daily_gains),
        "interest_score",
        "pairing_id",
        max_lag,
    )


def select_best_lag(label_correlations: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Select the non-negative lag with the highest correlation for each label. Ties go to the shorter lag."""
    lag = F.col("lag_days")
    sort_key = F.struct(F.round("correlation", 6), -lag)
    return (
        label_correlations.filter(
            (lag >= 0) & (F.col("pairs") >= min_pairs) & all_not_null("correlation")
        )
        .groupBy("label_id")
        .agg(
            F.max_by(
                F.struct(lag.alias("best_lag_days"), "pairs", "correlation"), sort_key
            ).alias("best"),
            F.max(F.when(lag == 0, F.col("correlation"))).alias("same_day_correlation"),
        )
        .select("label_id", "best.*", "same_day_correlation")
    )


def estimate_search_elasticity(
    daily_scores: DataFrame,
    daily_gains: DataFrame,
    genre: str = FOCUS_GENRE,
    max_lag: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Estimate the percent change in view gain per 1% increase in search interest, by label and lag.

    Scores are not comparable across keywords, so the log-log regression has a fixed effect per pairing and
    keyword. The common slope is the ratio of the series' summed centred moments, which avoids dummy variables.
    """
    scores = daily_scores.filter(
        (F.col("interest_score") > 0)
        & (F.col("genre") == genre)
        & all_not_null("label_id")
    )
    combined = _union_scores_and_gains(
        scores, daily_gains.filter(F.col("view_gain") > 0)
    )
    x = F.log("interest_score")
    y = F.log("lagged_value")

    def centred_sum(moment: Column) -> Column:
        return F.when(varies("interest_score"), moment * F.count("*"))

    return (
        build_lagged_pairs(
            combined,
            "pairing_id",
            all_not_null("interest_score"),
            "view_gain",
            range(max_lag + 1),
        )
        .groupBy("label_id", "lag_days", "pairing_id", "keyword")
        .agg(
            F.count("*").alias("pairs"),
            centred_sum(F.covar_pop(x, y)).alias("sum_xy"),
            centred_sum(F.var_pop(x)).alias("sum_xx"),
        )
        .groupBy("label_id", "lag_days")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("series_count"),
            F.try_divide(F.sum("sum_xy"), F.sum("sum_xx")).alias("elasticity"),
        )
    )


def _mask_labels_outside_genre(series: DataFrame, genre: str) -> DataFrame:
    """Set ``label_id`` to null outside ``genre``, so those rows can supply a lagged value but not a signal."""
    return series.withColumn(
        "label_id", F.when(F.col("genre") == genre, F.col("label_id"))
    )


def _union_scores_and_gains(
    daily_scores: DataFrame, daily_gains: DataFrame
) -> DataFrame:
    view_gains = daily_gains.select("pairing_id", "snapshot_date", "view_gain")
    return spread(
        daily_scores.unionByName(view_gains, allowMissingColumns=True), "pairing_id"
    )


def _compute_lagged_correlations(
    series: DataFrame,
    signal_col: str,
    group_col: str,
    max_lag: int,
    along: str = "pairing_id",
) -> DataFrame:
    return (
        build_lagged_pairs(
            series,
            along,
            all_not_null(signal_col, group_col),
            "view_gain",
            range(-max_lag, max_lag + 1),
        )
        .groupBy(group_col, "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            correlation(signal_col, "lagged_value").alias("correlation"),
        )
    )
