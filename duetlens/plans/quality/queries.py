"""Monitoring queries for the bronze tables in an input directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duetlens.plans.quality import monitoring
from duetlens.sources.inputs import Inputs
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges where a pairing has no snapshot, including gaps that are still open."""
    return _monitor_bronze_tables(monitoring.snapshot_gaps, Inputs(spark, data_dir))


def ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, ingest times and late-arriving row counts per source and day."""
    return _monitor_bronze_tables(monitoring.ingest_lateness, Inputs(spark, data_dir))


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drops in cumulative counters, which cause negative deltas in gold."""
    return monitoring.counter_drops(Inputs(spark, data_dir).engagement)


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score coverage per keyword, flagging keywords that always score 0 and should be replaced."""
    return monitoring.compute_keyword_coverage(Inputs(spark, data_dir).interest)


def _monitor_bronze_tables(
    monitor: Callable[[str, DataFrame], DataFrame], inputs: Inputs
) -> DataFrame:
    engagement, interest = (
        monitor(t.name, inputs.read(t))
        for t in (BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST)
    )
    return engagement.unionByName(interest)
