"""Impute search interest for days on which the poll returned no score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import clamp, null_to_zero
from duetlens.operators.regression import fit_linear
from duetlens.operators.series import forward_fill_days, date_ordered_window
from duetlens.plans.learning.fitted import FitResult
from duetlens.sources.scratch import materialize

HELD_OUT_DAYS_OF_MONTH = (7, 14, 21, 28)

# Each feature is based on the mean of the training scores within this many days on either side.
_WINDOW_RADII_DAYS = (1, 2, 4, 7, 14)


def impute(
    daily_scores: DataFrame, held_out_days: Sequence[int] = HELD_OUT_DAYS_OF_MONTH
) -> FitResult:
    """Impute missing and held-out scores between each pairing's first and last score.

    The estimate combines the pairing's mean with centred rolling means of increasing width. The weights are fitted
    by predicting each training score from its neighbours. Scores on ``held_out_days`` of the month are excluded from
    features and training, and the summary reports mean absolute errors on them. Pass an empty sequence to use
    every score.
    """
    score = F.when(F.col("is_observed"), F.col("interest_score"))
    is_held_out = F.dayofmonth("snapshot_date").isin(list(held_out_days))
    dense_scores = forward_fill_days(
        daily_scores.select("snapshot_date", "pairing_id", "interest_score"),
        "pairing_id",
    ).select(
        "snapshot_date",
        "pairing_id",
        F.when(is_held_out, score).alias("held_out_score"),
        F.when(~is_held_out, score).alias("visible"),
    )
    examples = materialize(
        _with_window_features(dense_scores).filter(all_not_null("baseline_score"))
    )

    baseline = F.col("baseline_score")
    features = [F.col(f"within_{radius}") for radius in _WINDOW_RADII_DAYS]
    deviation = fit_linear(
        examples.filter(all_not_null("visible")),
        features,
        F.col("visible") - baseline,
        prior=F.col("within_2"),
    )
    imputed = examples.filter(F.col("visible").isNull()).select(
        "snapshot_date",
        "pairing_id",
        "held_out_score",
        "baseline_score",
        clamp(baseline + deviation, 0.0, 100.0).alias("estimated_score"),
    )
    summary = imputed.agg(
        F.count("held_out_score").alias("held_out"),
        F.avg(F.abs(F.col("estimated_score") - F.col("held_out_score"))).alias(
            "model_error"
        ),
        F.avg(F.abs(baseline - F.col("held_out_score"))).alias("baseline_error"),
    )
    return FitResult("interest imputation", imputed, summary)


def _with_window_features(dense_scores: DataFrame) -> DataFrame:
    """Add the pairing's mean score and each centred rolling mean's deviation from it.

    ``dense_scores`` has a row for every calendar day, so a rolling sum is the difference of two cumulative sums.
    """
    window = date_ordered_window("pairing_id")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_values = {
        "score": null_to_zero("visible"),
        "days": F.col("visible").isNotNull().cast("int"),
    }
    cumulative_sums = {
        f"{name}_so_far": F.sum(value).over(cumulative_window)
        for name, value in row_values.items()
    }
    totals = {
        f"{name}_in_all": F.sum(value).over(full_window)
        for name, value in row_values.items()
    }
    mean = F.try_divide("score_in_all", "days_in_all")

    def sum_neighbours(name: str, radius: int) -> Column:
        sum_through_end = F.coalesce(
            F.lead(f"{name}_so_far", radius).over(window), f"{name}_in_all"
        )
        return (
            sum_through_end
            - F.lag(f"{name}_so_far", radius + 1, 0).over(window)
            - row_values[name]
        )

    def compute_deviation(radius: int) -> Column:
        # Add one pseudo-observation at the pairing's mean to smooth sparse windows.
        return (sum_neighbours("score", radius) + mean) / (
            sum_neighbours("days", radius) + 1
        ) - mean

    features = {
        f"within_{radius}": compute_deviation(radius) for radius in _WINDOW_RADII_DAYS
    }
    with_sums = dense_scores.withColumns(cumulative_sums | totals)
    return with_sums.withColumns({"baseline_score": mean, **features}).drop(
        *cumulative_sums, *totals
    )
