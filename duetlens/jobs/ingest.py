"""The three bronze ingestion jobs.

All are append-only. Rerunning a job appends duplicate rows, which are deduplicated in silver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.jobs import rejections
from duetlens.jobs.arguments import as_date
from duetlens.operators.skipping import filter_by_keys
from duetlens.plans.catalog import entries
from duetlens.plans.ingest import records, responses, searches
from duetlens.settings import DAILY_ATTEMPT_LIMIT
from duetlens.sources.scratch import staged
from duetlens.sources.warehouse import Warehouse, new_append_id
from duetlens.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The rows an ingest appended to bronze and to the ``rejections`` log. The DataFrames read the stored rows."""

    rows_appended: int
    appended: DataFrame
    rejection_count: int
    rejections: DataFrame


def ingest_engagement(
    warehouse: Warehouse,
    landed: DataFrame,
    pairings: DataFrame,
    snapshot_date: date | str | None = None,
    append_id: str | None = None,
) -> IngestReport:
    """Append the video counters from the ``landed`` statistics responses, optionally for one snapshot date.

    A run with an invalid response is rejected entirely and reported; other runs are unaffected.
    """
    if snapshot_date is not None:
        landed = responses.filter_runs_by_date(landed, as_date(snapshot_date))
    # Parse the response bodies once and reuse them to validate each run and build its rows.
    with staged(responses.decode(landed)) as decoded_df:
        bronze_df = responses.build_bronze_rows(decoded_df, pairings).filter(
            _matches_snapshot_date(snapshot_date)
        )
        request_key = F.concat_ws("#", "pairing_id", "batch_no")
        rejections_df = rejections.to_rejections(
            responses.get_invalid_responses(decoded_df),
            "run_id",
            request_key,
            F.col("fault"),
        )
        return _append_to_bronze(
            warehouse,
            "ingest_engagement",
            tables.BRONZE_ENGAGEMENT,
            bronze_df,
            rejections_df,
            append_id,
        )


def ingest_search_interest(
    warehouse: Warehouse,
    attempts: DataFrame,
    points: DataFrame,
    pairings: DataFrame,
    snapshot_date: date | str | None = None,
    attempt_limit: int = DAILY_ATTEMPT_LIMIT,
    append_id: str | None = None,
    report_catalog: bool = True,
) -> IngestReport:
    """Append the latest score for each successfully fetched keyword, optionally for one snapshot date.

    Only points from the selected runs are read. Keywords that exhausted their retries are logged as rejections
    without failing the job. With ``report_catalog``, catalog entries that have no keyword are logged too.
    """
    run_points_df = filter_by_keys(
        points, attempts.filter(_matches_snapshot_date(snapshot_date)), "run_id"
    )
    bronze_df = searches.bronze_rows(
        attempts, run_points_df, pairings, attempt_limit
    ).filter(_matches_snapshot_date(snapshot_date))
    exhausted_df = searches.given_up(attempts, attempt_limit).filter(
        _matches_snapshot_date(snapshot_date)
    )
    rejections_df = rejections.to_rejections(
        exhausted_df, "run_id", "keyword", F.lit("given_up")
    )
    if report_catalog:
        missing_keyword_df = entries.get_entry_keywords(pairings).filter(
            F.col("keyword").isNull()
        )
        rejections_df = rejections_df.union(
            rejections.to_rejections(
                missing_keyword_df,
                "catalog_position",
                "pairing_id",
                F.lit("no_keyword"),
            )
        )
    return _append_to_bronze(
        warehouse,
        "ingest_search_interest",
        tables.BRONZE_SEARCH_INTEREST,
        bronze_df,
        rejections_df,
        append_id,
    )


def load_records(
    warehouse: Warehouse, decoded_df: DataFrame, table: Table = tables.BRONZE_ENGAGEMENT
) -> IngestReport:
    """Append both writers' decoded JSON lines to ``table``. A load with any invalid line is rejected and reported.

    ``decoded_df`` is read several times and should be materialized.
    """
    rejections_df = rejections.to_rejections(
        records.get_invalid_lines(decoded_df), "load_id", "line_no", F.col("fault")
    )
    return _append_to_bronze(
        warehouse,
        "load_records",
        table,
        records.get_accepted_lines(decoded_df),
        rejections_df,
    )


def _matches_snapshot_date(snapshot_date: date | str | None) -> Column:
    return (
        F.lit(True)
        if snapshot_date is None
        else F.col("snapshot_date") == as_date(snapshot_date)
    )


def _append_to_bronze(
    warehouse: Warehouse,
    job_name: str,
    table: Table,
    df: DataFrame,
    rejections_df: DataFrame,
    append_id: str | None = None,
) -> IngestReport:
    append_id = append_id or new_append_id()
    rows_appended = warehouse.append(table, df, append_id)
    rejection_count = rejections.write_rejections(
        warehouse, job_name, rejections_df, append_id
    )
    log.info("%s: appended %d rows to %s", job_name, rows_appended, table.name)
    return IngestReport(
        rows_appended,
        warehouse.read_append(table, append_id),
        rejection_count,
        warehouse.read_append(tables.REJECTIONS, append_id),
    )
