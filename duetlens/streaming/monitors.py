"""Streaming jobs that monitor poller output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from duetlens.operators.skipping import filter_by_keys
from duetlens.plans.ingest import blocking
from duetlens.plans.quality import monitoring
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.streaming.runner import consume
from duetlens.tables import (
    BLOCKED_SPELLS,
    BRONZE_ENGAGEMENT,
    FAILED_ATTEMPTS,
    INGEST_VOLUME,
    INTEREST_ATTEMPTS,
)


def count_ingest_volume(
    warehouse: Warehouse, max_files: int | None = None
) -> DataFrame:
    """Update and return the table of engagement row counts per ingestion hour and label.

    Uses complete output mode, since the state is only three counts per hour and label regardless of input size.
    """

    def overwrite_counts(counts_df: DataFrame, _: str) -> None:
        warehouse.replace(INGEST_VOLUME, counts_df)

    counts_df = monitoring.compute_hourly_volume(
        warehouse.stream(BRONZE_ENGAGEMENT, max_files)
    )
    consume(
        counts_df, warehouse, "ingest_volume", overwrite_counts, output_mode="complete"
    )
    return warehouse.read(INGEST_VOLUME)


def detect_blocked_spells(
    warehouse: Warehouse,
    landing: Inputs,
    max_files: int | None = None,
    gap: timedelta = blocking.FAILURE_SESSION_GAP,
) -> DataFrame:
    """Update and return the table of failure sessions during which a search poller was blocked.

    Failures are persisted and each run in a micro-batch is sessionized again, since a late failure may merge two
    sessions. Spark's session window would hold an entire run, including its keyword set, in a single task.
    """

    def update_sessions(failures_df: DataFrame, batch_id: str) -> None:
        warehouse.append(FAILED_ATTEMPTS, failures_df, batch_id)
        run_failures_df = filter_by_keys(
            warehouse.read(FAILED_ATTEMPTS),
            warehouse.read_append(FAILED_ATTEMPTS, batch_id),
            "run_id",
        )
        warehouse.merge(
            BLOCKED_SPELLS, blocking.sessionize_failures(run_failures_df, gap)
        )

    attempts_df = landing.stream(INTEREST_ATTEMPTS, max_files)
    consume(
        blocking.get_failed_attempts(attempts_df),
        warehouse,
        "blocked_spells",
        update_sessions,
    )
    return warehouse.read(BLOCKED_SPELLS)
