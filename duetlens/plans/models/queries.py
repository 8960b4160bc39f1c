"""Queries that run the models on the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duetlens.plans.models import gains, gold, silver, timelines
from duetlens.sources.inputs import Inputs


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw engagement row per day, video and pairing, keeping the ingest time in UTC."""
    return silver.ENGAGEMENT.latest(Inputs(spark, data_dir).engagement)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views, likes and comments across videos by day, pairing, label and genre."""
    return gold.compute_daily_totals(Inputs(spark, data_dir).engagement)


def fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table as of 30 days before the latest ingest, flagging rows restated since then."""
    return gold.build_as_of(Inputs(spark, data_dir).engagement)


def daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view and comment gains per pairing, adjusted for missing days."""
    return gains.daily_gains(daily_totals(spark, data_dir))


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's age and gains per day, counting shared videos once."""
    return gains.compute_video_gains(Inputs(spark, data_dir).engagement)


def gap_aware_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per pairing for charts, flagging the observed days."""
    inputs = Inputs(spark, data_dir)
    return timelines.build_gap_aware_series(inputs.engagement, inputs.interest)


def engagement_interest_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row with the latest search score as of its date and that score's age."""
    inputs = Inputs(spark, data_dir)
    return timelines.join_engagement_interest_asof(inputs.engagement, inputs.interest)
