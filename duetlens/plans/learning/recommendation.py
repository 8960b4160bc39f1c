"""Recommend which pairings should release, and on which upcoming day.

Each pairing and candidate day gets a score with a baseline of 1, computed as the product of:

* ``buzz``: last week's comments, views and searches relative to the last four weeks'. It has full weight at the
  label's typical comment-to-view lag, and the weight decays with a one-week half-life on either side;
* ``weekday_index``: the label's view seasonality for that weekday;
* ``rival_factor``: below 1 on days with many announced releases in the genre, and on the weekdays that
  other labels favour, since not every release is announced.

Giving every pairing its top-scoring day would put all of a label's releases on one date. Instead, each day's capacity
is a share of the label's releases that grows steeply with its score, and is filled in descending order of momentum.

The score is a ranking heuristic, not a forecast of views.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.clock import iso_weekday
from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import clamp, null_to_zero
from duetlens.operators.joins import null_safe_join, lookup_join
from duetlens.operators.order_statistics import with_descending_rank
from duetlens.plans.catalog import entries
from duetlens.plans.reports import lead_lag, momentum
from duetlens.sources.scratch import materialize

# Daily and weekly ratios to the baseline are clamped to [1 / _MAX_RATIO, _MAX_RATIO].
_MAX_RATIO = 4.0
_BUZZ_HALF_LIFE_DAYS = 7
# Pseudo-count of competing releases added to every day, so that a few observed releases cannot dominate the score.
_PRIOR_RELEASES = 5
_WEEKDAYS = range(1, 8)
# A day's capacity is proportional to its score raised to this power: a 20% higher score roughly doubles it.
_CROWDING_POWER = 4


def recommend(
    daily_gains: DataFrame,
    video_gains: DataFrame,
    daily_scores: DataFrame,
    launches: DataFrame,
    calendar: DataFrame,
    pairings: DataFrame,
    horizon_days: int = 14,
) -> DataFrame:
    """Assign a release date and a rank within its label to each catalog pairing with gains in the last week.

    ``is_recommended`` flags pairings whose momentum and assigned day's score both exceed 1. Pairings that are not
    trending up are scheduled separately, so that they do not use up capacity on high-scoring days.
    """
    normalized_gains = materialize(_normalize_gains(daily_gains))
    today = normalized_gains.agg(F.max("snapshot_date")).first()[0]
    current_pairings = (
        entries.get_current_pairings(pairings)
        .filter(all_not_null("label_id"))
        .select("pairing_id", "label_id", "genre")
    )

    with_momentum = current_pairings.join(
        _compute_momentum_score(normalized_gains, daily_scores, today), "pairing_id"
    )
    # The hash is a deterministic tie-breaker for pairings with equal momentum.
    priority = F.col("heat") + F.pmod(F.xxhash64("pairing_id"), F.lit(10**6)) * 1e-12
    candidates = materialize(
        with_momentum.withColumns(
            {"is_heating": F.col("heat") > 1, "priority": priority}
        )
    )

    group_keys = ["label_id", "genre", "is_heating"]
    groups = candidates.groupBy(*group_keys).agg(
        F.count("*").alias("queued"), F.avg("heat").alias("heat")
    )
    release_counts = materialize(_count_releases_by_weekday(launches))
    for lookup_df, join_keys in (
        (_estimate_lead_days(video_gains), ["label_id"]),
        (_compute_weekday_seasonality(normalized_gains), ["label_id"]),
        (_count_announced_releases(calendar, today, horizon_days), ["genre"]),
        (
            _build_weekday_array(
                release_counts, ["genre"], "releases", "genre_releases"
            ),
            ["genre"],
        ),
        (
            _build_weekday_array(
                release_counts, ["genre", "label_id"], "releases", "own_releases"
            ),
            ["genre", "label_id"],
        ),
    ):
        groups = lookup_join(groups, lookup_df, join_keys)
    candidate_days = F.transform(
        F.sequence(F.lit(1), F.lit(horizon_days)),
        lambda days_ahead: _candidate_day_struct(today, days_ahead),
    )
    groups = (
        groups.fillna({"lead_days": 0})
        .withColumn("options", F.sort_array(candidate_days, asc=False))
        .drop("heat")
    )

    ranked = null_safe_join(
        with_descending_rank(candidates, group_keys, "priority", "place"),
        materialize(groups),
        group_keys,
    )
    scheduled = materialize(
        ranked.withColumn(
            "days_ahead", _assign_release_day((F.col("place") - 1) / F.col("queued"))
        )
        .withColumn("best", _candidate_day_struct(today, F.col("days_ahead")))
        .select(*current_pairings.columns, "heat", "lead_days", "best.*")
    )
    return with_descending_rank(scheduled, ["label_id"], "score", "label_rank").select(
        *current_pairings.columns,
        "release_date",
        ((F.col("heat") > 1) & (F.col("score") > 1)).alias("is_recommended"),
        "label_rank",
        "score",
        "buzz",
        "lead_days",
        "weekday_index",
        "rival_factor",
    )


def _assign_release_day(rank_fraction: Column) -> Column:
    """Return the offset from today of the best day in ``options`` with capacity left after higher-ranked pairings."""
    capacities = F.transform("options.score", lambda score: score**_CROWDING_POWER)

    def cumulative_capacity(num_days: Column) -> Column:
        return F.aggregate(
            F.slice(capacities, 1, num_days), F.lit(0.0), lambda acc, x: acc + x
        )

    used_capacity = rank_fraction * cumulative_capacity(F.size("options"))
    return -F.filter(
        "options", lambda _, index: cumulative_capacity(index + 1) > used_capacity
    )[0]["promptness"]


def _candidate_day_struct(today: date | None, days_ahead: Column) -> Column:
    """Build a struct for a candidate day that sorts by score, with the earlier day ranking higher on ties."""
    release_date = F.date_add(F.lit(today), days_ahead)

    def get_weekday_value(array_col: str) -> Column:
        return F.get(array_col, F.weekday(release_date))

    def array_mean(array_col: str) -> Column:
        return null_to_zero(
            F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + null_to_zero(x))
            / F.size(array_col)
        )

    def competition_factor(release_count: Column, mean_count: Column) -> Column:
        return F.sqrt(
            (mean_count + _PRIOR_RELEASES) / (release_count + _PRIOR_RELEASES)
        )

    competing_releases = null_to_zero(
        get_weekday_value("genre_releases")
    ) - null_to_zero(get_weekday_value("own_releases"))
    historical_factor = competition_factor(
        competing_releases, array_mean("genre_releases") - array_mean("own_releases")
    )
    announced_factor = competition_factor(
        null_to_zero(F.get("announced", days_ahead - 1)), array_mean("announced")
    )
    factors = {
        "buzz": F.col("heat")
        ** (0.5 ** (F.abs(days_ahead - F.col("lead_days")) / _BUZZ_HALF_LIFE_DAYS)),
        "weekday_index": F.coalesce(get_weekday_value("rhythm"), F.lit(1.0)),
        "rival_factor": F.sqrt(historical_factor * announced_factor),
    }
    return F.struct(
        (factors["buzz"] * factors["weekday_index"] * factors["rival_factor"]).alias(
            "score"
        ),
        (-days_ahead).alias("promptness"),
        release_date.alias("release_date"),
        *(factor.alias(name) for name, factor in factors.items()),
    )


def _normalize_gains(daily_gains: DataFrame) -> DataFrame:
    """Divide positive gains by the pairing's geometric mean and clamp, so that no outlier video dominates its label."""

    def normalize(gain_col: str) -> Column:
        log_gain = F.when(F.col(gain_col) > 0, F.log(gain_col))
        return _clamp_ratio(
            F.exp(log_gain - F.avg(log_gain).over(Window.partitionBy("pairing_id")))
        ).alias(gain_col)

    return daily_gains.select(
        "snapshot_date",
        "pairing_id",
        "label_id",
        *map(normalize, ["view_gain", "comment_gain"]),
    )


def _compute_momentum_score(
    normalized_gains: DataFrame, daily_scores: DataFrame, today: date | None
) -> DataFrame:
    """Compute the geometric mean of view, comment and search momentum. The latter two default to 1 if missing."""
    age = F.datediff(F.lit(today), "snapshot_date")

    def week_to_month_ratio(value_col: str) -> Column:
        return _clamp_ratio(
            F.try_divide(F.avg(F.when(age < 7, F.col(value_col))), F.avg(value_col))
        )

    search_momentum = (
        daily_scores.filter(age < 28)
        .groupBy("pairing_id", "keyword")
        .agg(
            F.min(age).alias("age"),
            week_to_month_ratio("interest_score").alias("searches"),
        )
        .groupBy("pairing_id")
        .agg(F.min_by("searches", "age").alias("searches"))
    )
    return (
        normalized_gains.filter(age < 28)
        .groupBy("pairing_id")
        .agg(
            week_to_month_ratio("view_gain").alias("views"),
            week_to_month_ratio("comment_gain").alias("comments"),
        )
        .filter(all_not_null("views"))
        .join(search_momentum, "pairing_id", "left")
        .fillna({"comments": 1.0, "searches": 1.0})
        .select(
            "pairing_id",
            F.cbrt(F.col("views") * F.col("comments") * F.col("searches")).alias(
                "heat"
            ),
        )
    )


def _count_announced_releases(
    calendar: DataFrame, today: date | None, horizon_days: int
) -> DataFrame:
    """Count announced releases per genre for each day in the horizon."""
    days_ahead = F.datediff("release_date", F.lit(today))
    counts = (F.count_if(days_ahead == offset) for offset in range(1, horizon_days + 1))
    return calendar.groupBy("genre").agg(F.array(*counts).alias("announced"))


def _estimate_lead_days(video_gains: DataFrame) -> DataFrame:
    best_lags = lead_lag.select_best_lag(
        lead_lag.correlate_comments_within_videos(video_gains, genre=None)
    )
    return best_lags.select("label_id", F.col("best_lag_days").alias("lead_days"))


def _compute_weekday_seasonality(normalized_gains: DataFrame) -> DataFrame:
    return _build_weekday_array(
        momentum.compute_weekday_seasonality(normalized_gains),
        ["label_id"],
        "seasonal_index",
        "rhythm",
    )


def _count_releases_by_weekday(launches: DataFrame) -> DataFrame:
    weekday = iso_weekday("first_date").alias("iso_weekday")
    return launches.groupBy("genre", "label_id", weekday).agg(
        F.count("*").alias("releases")
    )


def _build_weekday_array(
    by_weekday: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Sum ``value_col`` per key into an array ordered from Monday to Sunday."""
    sums = (
        F.sum(F.when(F.col("iso_weekday") == weekday, F.col(value_col)))
        for weekday in _WEEKDAYS
    )
    return by_weekday.groupBy(*keys).agg(F.array(*sums).alias(output_col))


def _clamp_ratio(ratio: Column) -> Column:
    return clamp(ratio, 1 / _MAX_RATIO, _MAX_RATIO)
