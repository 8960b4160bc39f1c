"""Detect periods in which the search service blocked a poller."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.operators.sessions import with_session_start

FAILURE_SESSION_GAP = timedelta(minutes=5)


def get_failed_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.filter(~F.col("ok")).select(
        "run_id", "keyword", "attempt", "fetched_at"
    )


def sessionize_failures(
    failures: DataFrame, gap: timedelta = FAILURE_SESSION_GAP
) -> DataFrame:
    """Deduplicate each run's failures and return one row per session of consecutive failures within ``gap``."""
    deduplicated = failures.select(
        "run_id", "keyword", "attempt", "fetched_at"
    ).distinct()
    return (
        with_session_start(
            deduplicated, ["run_id"], "fetched_at", gap, "first_failure_at"
        )
        .groupBy("run_id", "first_failure_at")
        .agg(
            F.max("fetched_at").alias("last_failure_at"),
            F.count("*").alias("failures"),
            F.count_distinct("keyword").alias("keyword_count"),
        )
    )
