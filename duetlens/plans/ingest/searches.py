"""Process responses from the search-interest service.

The service can block pollers at any time, so ingestion is best effort: failed keywords are skipped and the rest
of the run is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from duetlens import tables
from duetlens.functions.clock import utc_date
from duetlens.functions.predicates import all_not_null
from duetlens.operators.joins import lookup_join
from duetlens.plans.catalog import entries
from duetlens.settings import DAILY_ATTEMPT_LIMIT, HOME_COUNTRY, MAX_ATTEMPTS

ATTEMPT_KEY = ["run_id", "keyword", "attempt"]


def unpivot_interest_points(
    wide_df: DataFrame, keywords: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the service's wide format, with one score column per keyword, into ``interest_points`` rows.

    Keywords missing from the response produce no rows. ``keywords`` defaults to all numeric non-key columns.
    """
    if keywords is None:
        keywords = [
            f.name
            for f in wide_df.schema
            if isinstance(f.dataType, NumericType) and f.name not in ATTEMPT_KEY
        ]
    keyword_cols = [
        keyword for keyword in dict.fromkeys(keywords) if keyword in wide_df.columns
    ]
    # Keywords are free text and could be misparsed as column references, so rename the columns by position.
    renamed = wide_df.toDF(
        *(
            f"score_{keyword_cols.index(c)}" if c in keyword_cols else c
            for c in wide_df.columns
        )
    )
    scores = [
        F.struct(F.lit(keyword), F.col(f"score_{i}").cast("bigint"))
        for i, keyword in enumerate(keyword_cols)
    ]
    score_array = F.array(*scores).cast("array<struct<keyword string, score bigint>>")
    return renamed.select("*", F.inline(score_array)).select(
        tables.INTEREST_POINTS.columns
    )


def get_first_successful_attempts(
    attempts: DataFrame, attempt_limit: int = DAILY_ATTEMPT_LIMIT
) -> DataFrame:
    """Return the first successful attempt within the limit per run and keyword, even if its response was empty."""
    return (
        attempts.filter(F.col("ok") & (F.col("attempt") <= attempt_limit))
        .groupBy("run_id", "keyword")
        .agg(
            F.min("attempt").alias("attempt"),
            F.min_by("snapshot_date", "attempt").alias("snapshot_date"),
            F.min_by("fetched_at", "attempt").alias("fetched_at"),
        )
    )


def given_up(
    attempts: DataFrame, attempt_limit: int = DAILY_ATTEMPT_LIMIT
) -> DataFrame:
    """Return the requests for which every attempt within the limit failed."""
    succeeded = F.bool_or(F.col("ok") & (F.col("attempt") <= attempt_limit))
    return (
        attempts.groupBy("run_id", "keyword")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"), succeeded.alias("succeeded")
        )
        .filter(~F.col("succeeded"))
        .drop("succeeded")
    )


def get_latest_scores(
    attempts: DataFrame,
    points: DataFrame,
    attempt_limit: int = DAILY_ATTEMPT_LIMIT,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the latest non-null score per successful request. Each series is aggregated before any shuffle."""
    latest_points = (
        _filter_scored_points(points, country)
        .groupBy(*ATTEMPT_KEY)
        .agg(F.max_by("score", "point_ts").alias("score"))
    )
    return get_first_successful_attempts(attempts, attempt_limit).join(
        latest_points, ATTEMPT_KEY
    )


def bronze_rows(
    attempts: DataFrame,
    points: DataFrame,
    pairings: DataFrame,
    attempt_limit: int = DAILY_ATTEMPT_LIMIT,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return :func:`get_latest_scores` for the catalog's keywords, each attributed to the pairing that owns it."""
    scores = get_latest_scores(
        attempts,
        points.filter(F.col("attempt") <= attempt_limit),
        attempt_limit,
        country,
    )
    return (
        lookup_join(
            scores, entries.get_keyword_owner_entries(pairings), ["keyword"], "inner"
        )
        .withColumnsRenamed({"score": "interest_score", "fetched_at": "ingested_at"})
        .withColumn("country", F.lit(country))
        .select(tables.BRONZE_SEARCH_INTEREST.columns)
    )


def get_trailing_month_scores(
    attempts: DataFrame,
    points: DataFrame,
    attempt_limit: int = MAX_ATTEMPTS,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return each successful request's scores over the calendar month ending on its UTC fetch date."""
    fetch_date = utc_date("fetched_at")
    scores = (
        _filter_scored_points(points, country)
        .select(*ATTEMPT_KEY, "point_ts", "score")
        .distinct()
    )
    return (
        get_first_successful_attempts(attempts, attempt_limit)
        .join(scores, ATTEMPT_KEY)
        .filter(
            F.col("point_ts")
            .cast("date")
            .between(F.add_months(fetch_date, -1), fetch_date)
        )
        .select(*ATTEMPT_KEY, "fetched_at", "point_ts", "score")
    )


def summarize_series_coverage(monthly_points: DataFrame) -> DataFrame:
    """Return the point count and latest point's staleness for each request in :func:`get_trailing_month_scores`."""
    return (
        monthly_points.groupBy(*ATTEMPT_KEY, "fetched_at")
        .agg(
            F.count("*").alias("point_count"), F.max("point_ts").alias("last_point_ts")
        )
        .withColumn(
            "days_short",
            F.datediff(utc_date("fetched_at"), F.col("last_point_ts").cast("date")),
        )
    )


def summarize_retry_outcomes(
    attempts: DataFrame,
    points: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count, per day and attempt limit, the requests that would return data, return an empty response or fail."""
    with_points = (
        _filter_scored_points(points, country)
        .select(*ATTEMPT_KEY, F.lit(True).alias("has_points"))
        .distinct()
    )
    success_count = F.count_if(F.col("attempt") <= F.col("attempt_limit"))
    non_empty_count = F.count_if(
        (F.col("attempt") <= F.col("attempt_limit")) & F.col("has_points")
    )
    return (
        attempts.groupBy("snapshot_date", "run_id", "keyword")
        .agg(F.min(F.when(F.col("ok"), F.col("attempt"))).alias("attempt"))
        .join(with_points, ATTEMPT_KEY, "left")
        .withColumn(
            "attempt_limit", F.explode(F.sequence(F.lit(1), F.lit(max_attempts)))
        )
        .groupBy("snapshot_date", "attempt_limit")
        .agg(
            F.count("*").alias("requests"),
            non_empty_count.alias("answered"),
            (success_count - non_empty_count).alias("empty_answers"),
            (F.count("*") - success_count).alias("failed"),
        )
    )


def _filter_scored_points(points: DataFrame, country: str) -> DataFrame:
    return points.filter((F.col("country") == country) & all_not_null("score"))
