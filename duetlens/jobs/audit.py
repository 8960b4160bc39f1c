"""Run data quality checks and report the results."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.plans.models import gold, interest, silver
from duetlens.plans.quality.checks import Layers, CheckSuite
from duetlens.sources.scratch import materialize
from duetlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditReport:
    """Results of a check suite: the number of ``failures`` per check, and the suite's ``findings``."""

    failures: dict[str, int]
    findings: DataFrame

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())


def run_suite(suite: CheckSuite) -> AuditReport:
    """Run every check in the suite and log its result. Failed checks do not raise."""
    findings_df = materialize(suite.findings)
    counts_by_check = dict(
        findings_df.groupBy(F.expr(suite.check_sql))
        .agg(F.sum(F.expr(suite.failures_sql)))
        .collect()
    )
    failures = {check: counts_by_check.get(check, 0) for check in suite.checks}
    for check, count in failures.items():
        if count:
            log.warning("check %s: failed %d times", check, count)
        else:
            log.info("check %s: passed", check)
    return AuditReport(failures, findings_df)


def derive_layers(
    engagement_df: DataFrame, interest_df: DataFrame, fact_df: DataFrame | None = None
) -> Layers:
    """Derive the layers from the two bronze tables, computing gold on the fly unless ``fact_df`` is given."""
    return Layers(
        engagement_df,
        interest_df,
        silver.ENGAGEMENT.rows(engagement_df),
        silver.INTEREST.rows(interest_df),
        gold.build_content_engagement(engagement_df) if fact_df is None else fact_df,
    )


def read_stored_layers(warehouse: Warehouse) -> Layers:
    """Read bronze and gold from the warehouse, and derive silver from bronze."""
    stored_tables = (
        tables.BRONZE_ENGAGEMENT,
        tables.BRONZE_SEARCH_INTEREST,
        tables.FACT_CONTENT_ENGAGEMENT,
    )
    return derive_layers(*map(warehouse.read, stored_tables))


def spot_check_interest(bronze_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest bronze search-interest rows and log how many were found."""
    latest_df = materialize(interest.get_latest_rows(bronze_df, limit))
    log.info("found %d search-interest rows", latest_df.count())
    return latest_df
