"""Entry points that run each job on an input directory in a temporary warehouse and return the result.

The input directory is never modified. To persist a job's output, call the job directly with your own warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.jobs import (
    audit,
    build,
    catalog,
    compaction,
    daily,
    dashboard,
    ingest,
    refresh,
)
from duetlens.plans.ingest import records
from duetlens.plans.models import silver
from duetlens.plans.quality import checks
from duetlens.plans.reports import estimates
from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import materialize, create_scratch_folder
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import Table


def ingest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily video job on all landed responses and return the rows appended to bronze."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return ingest.ingest_engagement(
        warehouse, inputs.responses, inputs.pairings
    ).appended


def ingest_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily search job on all landed attempts and return the rows appended to bronze."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return ingest.ingest_search_interest(
        warehouse, inputs.attempts, inputs.points, inputs.pairings
    ).appended


def load_engagement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines into bronze and return the accepted, typed records with their load, line number and writer."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    decoded_df = materialize(records.decode(inputs.records))
    ingest.load_records(warehouse, decoded_df)
    return records.get_accepted_lines(decoded_df)


def multi_writer_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after both writers' loads: the history plus all accepted records, including duplicates."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    ingest.load_records(warehouse, materialize(records.decode(inputs.records)))
    return warehouse.read(tables.BRONZE_ENGAGEMENT)


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable catalog files and return the stored pairing entries with their list positions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    catalog.load_catalog(warehouse, inputs.catalog_documents)
    return warehouse.read(tables.CATALOG_FILE_PAIRINGS)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog files into the pairing table and return it with inserted and updated rows flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    catalog.merge_catalog(warehouse, inputs.pairings, inputs.catalog_documents)
    return warehouse.read(tables.MERGED_PAIRINGS)


def silver_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver engagement view: the latest snapshot per day, video and pairing, in Bangkok time."""
    _, warehouse = _create_temp_warehouse(spark, data_dir)
    return spark.table(build.publish_silver(warehouse, silver.ENGAGEMENT))


def silver_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver search interest view: the latest score per day, pairing, keyword and country."""
    _, warehouse = _create_temp_warehouse(spark, data_dir)
    return spark.table(build.publish_silver(warehouse, silver.INTEREST))


def fact_content_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold engagement fact: daily totals per pairing, with view and comment deltas from the previous row."""
    _, warehouse = _create_temp_warehouse(spark, data_dir)
    build.rebuild_gold(warehouse)
    return warehouse.read(tables.FACT_CONTENT_ENGAGEMENT)


def fact_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search interest fact: one home-market score per pairing and day, with its delta."""
    return _build_and_read_table(spark, data_dir, tables.FACT_SEARCH_INTEREST)


def dim_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label dimension, with each label's mascot flag and roster size."""
    return _build_and_read_table(spark, data_dir, tables.DIM_LABEL)


def dim_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pairing dimension, with current attributes, search keyword and video count."""
    return _build_and_read_table(spark, data_dir, tables.DIM_PAIRING)


def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video dimension, with actual release dates, lag to the first poll and first-week views."""
    return _build_and_read_table(spark, data_dir, tables.DIM_VIDEO)


def bridge_pairing_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pairing-video bridge table, with allocation weights to avoid double-counting shared videos."""
    return _build_and_read_table(spark, data_dir, tables.BRIDGE_PAIRING_VIDEO)


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension for the tracked period, flagging the days on which each source has data."""
    return _build_and_read_table(spark, data_dir, tables.DIM_CALENDAR)


def pairing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pairing's label and genre history from its snapshots."""
    return _build_and_read_table(spark, data_dir, tables.PAIRING_HISTORY)


def approx_tracked_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracked videos per label, weekly and overall, from stored daily sketches."""
    return estimates.estimate_distinct_videos(
        _build_and_read_table(spark, data_dir, tables.VIDEO_SKETCHES)
    )


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the five required columns of bronze, silver and gold."""
    return audit.run_suite(
        checks.build_not_null_suite(_derive_layers(Inputs(spark, data_dir)))
    ).findings


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate values of keys that should be unique."""
    inputs = Inputs(spark, data_dir)
    return audit.run_suite(
        checks.build_unique_suite(
            _derive_layers(inputs), inputs.labels, inputs.pairings
        )
    ).findings


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations: referenced labels, pairings and videos missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    suite = checks.build_relationship_suite(
        _derive_layers(inputs), inputs.labels, inputs.pairings
    )
    return audit.run_suite(suite).findings


def latest_ingested_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested raw search interest rows as a freshness check on the poller."""
    return audit.spot_check_interest(Inputs(spark, data_dir).interest)


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline to add all landed responses to the history, and return the gold table."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    daily.run_daily(warehouse, inputs)
    return warehouse.read(tables.FACT_CONTENT_ENGAGEMENT)


def backfill_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earliest landed date and return its silver rows, flagging those added or replaced."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    earliest_date = inputs.responses.agg(F.min("snapshot_date")).first()[0]
    return refresh.backfill(
        warehouse, inputs.responses, inputs.pairings, earliest_date or date.max
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both writers' loads into the silver table and return it with added and replaced rows flagged."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    changes_df = refresh.upsert_silver(warehouse, _get_accepted_records(inputs))
    return silver.with_merge_outcome(
        warehouse.read(tables.STORED_SILVER_ENGAGEMENT), changes_df
    )


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both writers' loads, including late-arriving data, to bronze and return the gold rows that change."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    build.rebuild_gold(warehouse)
    accepted_df = _get_accepted_records(inputs)
    warehouse.append(tables.BRONZE_ENGAGEMENT, accepted_df)
    return refresh.refresh_gold(warehouse, accepted_df)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the bronze engagement log, and report what was removed per day."""
    output_dir = create_scratch_folder(spark, "compacted")
    return compaction.compact_bronze(
        Inputs(spark, data_dir).engagement, output_dir.path
    )


def interest_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the bronze search interest log, and report what was removed per day."""
    output_dir = create_scratch_folder(spark, "compacted")
    return compaction.compact_bronze(
        Inputs(spark, data_dir).interest, output_dir.path, silver.INTEREST
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full reporting pipeline and summarise each table of the star schema and the six dashboard pages."""
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    return dashboard.refresh(warehouse, inputs)


def _create_temp_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    return inputs, Warehouse.temporary(spark, history=inputs)


def _build_and_read_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    inputs, warehouse = _create_temp_warehouse(spark, data_dir)
    build.rebuild(warehouse, inputs, [table])
    return warehouse.read(table)


def _derive_layers(inputs: Inputs) -> checks.Layers:
    return audit.derive_layers(inputs.engagement, inputs.interest)


def _get_accepted_records(inputs: Inputs) -> DataFrame:
    return records.get_accepted_lines(materialize(records.decode(inputs.records)))
