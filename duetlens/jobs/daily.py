"""The end-to-end daily pipeline, from landed responses to validated gold."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from duetlens import tables
from duetlens.jobs import audit, build, ingest
from duetlens.plans.models import silver
from duetlens.plans.quality import checks
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Rows written per table, not-null check results, and the search-interest ingest error, if any."""

    rows_written: dict[str, int]
    tests: audit.AuditReport
    interest_error: str | None


def run_daily(
    warehouse: Warehouse, inputs: Inputs, snapshot_date: date | str | None = None
) -> DailyReport:
    """Ingest both sources, publish silver, rebuild gold and run the not-null checks.

    Safe to rerun after a failure at any step: bronze may then contain duplicates, but gold is the same. Search
    interest is supplementary, so a failure to ingest it is reported and the pipeline continues.
    """
    engagement_report = ingest.ingest_engagement(
        warehouse, inputs.responses, inputs.pairings, snapshot_date
    )
    interest_row_count, interest_error = 0, None
    try:
        interest_row_count = ingest.ingest_search_interest(
            warehouse, inputs.attempts, inputs.points, inputs.pairings, snapshot_date
        ).rows_appended
    except (PySparkException, Py4JJavaError) as error:
        log.exception("the search-interest ingest failed; going on without it")
        interest_error = str(error)

    build.publish_silver(warehouse, silver.INTEREST)
    gold_report = build.rebuild_gold(warehouse)
    rows_written = {
        tables.BRONZE_ENGAGEMENT.name: engagement_report.rows_appended,
        tables.BRONZE_SEARCH_INTEREST.name: interest_row_count,
        tables.FACT_CONTENT_ENGAGEMENT.name: gold_report.rows,
    }
    silver_counts = (gold_report.snapshots, gold_report.snapshots_without_video)
    audit_report = audit.run_suite(
        checks.build_not_null_suite(audit.read_stored_layers(warehouse), silver_counts)
    )
    return DailyReport(rows_written, audit_report, interest_error)
