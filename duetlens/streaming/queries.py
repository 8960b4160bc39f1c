"""Run each streaming job over an input directory in a temporary warehouse and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetlens import tables
from duetlens.sources.inputs import Inputs
from duetlens.sources.warehouse import Warehouse
from duetlens.streaming import facts, ingest, monitors
from duetlens.tables import BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST


def stream_ingest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all statistics responses into the bronze engagement table and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_engagement(warehouse, inputs, inputs)
    return warehouse.read(BRONZE_ENGAGEMENT)


def stream_ingest_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all search attempts into the bronze search interest table and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_search_interest(warehouse, inputs, inputs)
    return warehouse.read(BRONZE_SEARCH_INTEREST)


def stream_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the gold engagement fact table from bronze and return it."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    facts.refresh_gold(warehouse)
    return warehouse.read(tables.FACT_CONTENT_ENGAGEMENT)


def stream_current_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current counters for each pairing and video."""
    return facts.track_current_counters(_create_warehouse_with_history(spark, data_dir))


def stream_engagement_with_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join bronze engagement and search interest into one row per pairing and day."""
    return facts.combine_signals(_create_warehouse_with_history(spark, data_dir))


def stream_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze engagement rows per hour and label, along with reruns and rows that fail null checks."""
    return monitors.count_ingest_volume(_create_warehouse_with_history(spark, data_dir))


def stream_blocked_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure sessions during which a search poller was blocked."""
    return monitors.detect_blocked_spells(
        Warehouse.temporary(spark), Inputs(spark, data_dir)
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.temporary(spark, history=Inputs(spark, data_dir))
