"""Predict whether a new video will be a hit from its early engagement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.regression import fit_logistic
from duetlens.plans.learning.fitted import FitResult
from duetlens.sources.scratch import materialize

HIT_VIEWS = 250_000
HIT_AGE_DAYS = 14
EARLY_AGE_DAYS = 2


def predict(
    launch_days: DataFrame,
    today: date | None,
    recent_days: int = 42,
    hit_views: int = HIT_VIEWS,
) -> FitResult:
    """Predict the probability that each recent launch reaches ``hit_views`` after two weeks.

    Launches in the ``recent_days`` through ``today`` are scored by a logistic regression trained on earlier ones.
    ``is_hit`` is the actual outcome where known, and the summary evaluates the predictions against it.
    """
    launches = materialize(_build_early_features(launch_days, hit_views))
    is_recent = F.datediff(F.lit(today), "first_date") < recent_days

    log_views = F.log1p(null_to_zero("views"))
    features = [
        log_views,
        log_views - F.log1p(F.coalesce("opening_views", "views", F.lit(0))),
        F.log1p(null_to_zero("comments")),
        null_to_zero("read_at_age"),
    ]
    probability = fit_logistic(
        launches.filter(~is_recent & all_not_null("is_hit")), features, F.col("is_hit")
    )
    predictions = launches.filter(is_recent).select(
        "video_id", "first_date", "is_hit", probability.alias("hit_probability")
    )
    return FitResult("hit prediction", predictions, evaluate_predictions(predictions))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC over the rows with a known outcome.

    Probabilities are bucketed into at most 10,001 thresholds, so no task has to sort individual videos.
    """

    def accumulate_pairs(acc: Column, bucket: Column) -> Column:
        """Update the running counts of concordant hit/miss pairs (ties count as half) and of misses."""
        pairs, misses_below = acc[0], acc[1]
        return F.array(
            pairs + bucket["hits"] * (misses_below + bucket["misses"] / 2),
            misses_below + bucket["misses"],
        )

    error = F.col("hit_probability") - F.col("is_hit").cast("int")
    buckets = F.sort_array(F.collect_list(F.struct("threshold", "hits", "misses")))
    concordant_pairs = F.aggregate(buckets, F.lit([0.0, 0.0]), accumulate_pairs)[0]
    return (
        predictions.filter(all_not_null("is_hit"))
        .groupBy(F.round("hit_probability", 4).alias("threshold"))
        .agg(
            F.count_if("is_hit").alias("hits"),
            F.count_if(~F.col("is_hit")).alias("misses"),
            F.sum(error**2).alias("squared_error"),
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            F.try_divide(
                F.try_divide(concordant_pairs, F.sum("hits")), F.sum("misses")
            ).alias("roc_area"),
            F.try_divide(F.sum("squared_error"), F.sum("hits") + F.sum("misses")).alias(
                "brier_score"
            ),
        )
    )


def _build_early_features(launch_days: DataFrame, hit_views: int) -> DataFrame:
    """Build one feature row per launch. Early counters use the maximum because a hidden counter is stored as 0."""
    age = F.col("age_days")
    views = F.col("view_count")

    def max_up_to_age(counter: Column, max_age: int) -> Column:
        return F.max(F.when((age <= max_age) & (counter > 0), counter))

    outcome_views = F.min_by(
        views, F.when((age >= HIT_AGE_DAYS) & views.isNotNull(), age)
    )
    return launch_days.groupBy("video_id", "first_date").agg(
        (outcome_views >= hit_views).alias("is_hit"),
        max_up_to_age(views, 0).alias("opening_views"),
        max_up_to_age(views, EARLY_AGE_DAYS).alias("views"),
        max_up_to_age(F.col("comment_count"), EARLY_AGE_DAYS).alias("comments"),
        F.max(F.when((age <= EARLY_AGE_DAYS) & (views > 0), age)).alias("read_at_age"),
    )
