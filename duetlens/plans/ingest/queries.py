"""Read-only queries over the landing data in an input directory. The jobs that load it are in ``duetlens.jobs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetlens.plans.ingest import quota, records, responses, searches
from duetlens.settings import MAX_ATTEMPTS
from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import materialize


def statistics_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video in each valid statistics response, with hidden counters defaulting to 0."""
    return responses.explode_response_items(
        responses.decode(Inputs(spark, data_dir).responses)
    )


def strict_response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid statistics responses that exclude their run from bronze, with the reason for each."""
    return responses.get_invalid_responses(
        responses.decode(Inputs(spark, data_dir).responses)
    )


def attribute_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze rows by attributing each video's latest counters per day to every pairing that lists it."""
    inputs = Inputs(spark, data_dir)
    return responses.build_pooled_bronze_rows(
        materialize(responses.decode(inputs.responses)), inputs.pairings
    )


def engagement_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each video run's responses, failures, duration and rows written."""
    inputs = Inputs(spark, data_dir)
    return responses.build_run_report(
        responses.decode(inputs.responses), inputs.pairings
    )


def unreturned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog videos that the statistics service silently omits from its responses."""
    inputs = Inputs(spark, data_dir)
    return responses.find_missing_videos(
        materialize(responses.decode(inputs.responses)), inputs.pairings
    )


def best_effort_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful attempt for each search request when all retries are allowed."""
    return searches.get_first_successful_attempts(
        Inputs(spark, data_dir).attempts, MAX_ATTEMPTS
    )


def latest_interest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest home-market score for each successful first attempt, including non-catalog keywords."""
    inputs = Inputs(spark, data_dir)
    return searches.get_latest_scores(inputs.attempts, inputs.points)


def interest_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full trailing month for each successful search. The daily job keeps only the latest point."""
    inputs = Inputs(spark, data_dir)
    return searches.get_trailing_month_scores(inputs.attempts, inputs.points)


def present_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches whose response contains their keyword, with how many days the series lags the fetch."""
    return searches.summarize_series_coverage(interest_series_scan(spark, data_dir))


def interest_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily search outcomes under a limit of one, two or three attempts."""
    inputs = Inputs(spark, data_dir)
    return searches.summarize_retry_outcomes(inputs.attempts, inputs.points)


def rejected_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid JSON lines that exclude their load from bronze, with the first error for each."""
    return records.get_invalid_lines(records.decode(Inputs(spark, data_dir).records))


def writer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the primary and backup writers' output by day, counting snapshots and mismatches."""
    lines = records.get_accepted_lines(
        materialize(records.decode(Inputs(spark, data_dir).records))
    )
    return records.reconcile_writers(lines)


def poll_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video run's daily quota usage and the requests that deduplicating shared videos would save."""
    inputs = Inputs(spark, data_dir)
    return quota.quota_usage(inputs.responses, inputs.pairings)
