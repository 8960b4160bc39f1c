"""Streaming versions of the two daily ingestion jobs, which process responses as they land.

All rows of a run must land together. Each micro-batch reads all new files, because a size limit could split a
failed run across batches and ingest its valid part.

Each micro-batch is appended under its own ID, so bronze receives every run exactly once, even after replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duetlens import tables
from duetlens.jobs import ingest
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.streaming.runner import consume


def ingest_engagement(warehouse: Warehouse, landing: Inputs, static: Inputs) -> None:
    """Append landed statistics responses to bronze, reloading the catalog from ``static`` for each micro-batch.

    Failed runs are written to the ``rejections`` table, since raising would replay the batch indefinitely.
    """

    def append_batch(responses_df: DataFrame, batch_id: str) -> None:
        ingest.ingest_engagement(
            warehouse, responses_df, static.pairings, append_id=batch_id
        )

    consume(
        landing.stream(tables.STATISTICS_RESPONSES),
        warehouse,
        "ingest_engagement",
        append_batch,
    )


def ingest_search_interest(
    warehouse: Warehouse, landing: Inputs, static: Inputs
) -> None:
    """Append the scores of landed search attempts to bronze. A run's points must already be in ``static``."""

    def append_batch(attempts_df: DataFrame, batch_id: str) -> None:
        ingest.ingest_search_interest(
            warehouse,
            attempts_df,
            static.points,
            static.pairings,
            append_id=batch_id,
            report_catalog=False,
        )

    consume(
        landing.stream(tables.INTEREST_ATTEMPTS),
        warehouse,
        "ingest_search_interest",
        append_batch,
    )
