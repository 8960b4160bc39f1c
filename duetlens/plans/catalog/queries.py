"""Queries over the catalog in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetlens.plans.catalog import documents, entries, releases, sharing, validation
from duetlens.sources.inputs import Inputs


def catalog_label_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in each valid catalog file, with their array indexes."""
    return documents.extract_label_entries(
        documents.decode(Inputs(spark, data_dir).catalog_documents)
    )


def explode_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element of each entry's video array, with its index."""
    return entries.explode_video_ids(Inputs(spark, data_dir).pairings)


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily statistics requests: each entry's video ids in batches of at most 50."""
    return entries.request_batches(Inputs(spark, data_dir).pairings)


def keyword_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's search keyword and whether it fell back to the artists' names."""
    return entries.get_entry_keywords(Inputs(spark, data_dir).pairings)


def keyword_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily search requests: each keyword, the pairing that owns its score, and any displaced pairings."""
    return entries.build_search_plan(Inputs(spark, data_dir).pairings)


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation issues for each catalog entry."""
    inputs = Inputs(spark, data_dir)
    return validation.find_catalog_issues(inputs.pairings, inputs.labels)


def pairing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairings that share videos, with their shared video counts."""
    return sharing.compute_pairing_overlaps(Inputs(spark, data_dir).pairings)


def ensemble_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pairings connected by shared videos, so reach can be summed across groups without double counting."""
    return sharing.find_pairing_components(Inputs(spark, data_dir).pairings)


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active releases, with each one's date shift and number of same-day competing releases."""
    return releases.build_release_calendar(Inputs(spark, data_dir).announcements)
