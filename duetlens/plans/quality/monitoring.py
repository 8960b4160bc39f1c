"""Completeness, timeliness and validity metrics for the engagement and search interest feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.clock import utc_date
from duetlens.functions.predicates import all_not_null
from duetlens.operators.series import date_ordered_window
from duetlens.plans.models import silver
from duetlens.settings import HOME_COUNTRY


def snapshot_gaps(table_name: str, bronze: DataFrame) -> DataFrame:
    """Find missing date ranges per pairing. A gap is open if it extends to the table's latest date."""
    observed_days = bronze.filter(all_not_null("snapshot_date", "pairing_id")).select(
        "pairing_id", "snapshot_date"
    )
    latest_date = observed_days.select(F.max("snapshot_date")).scalar()
    return (
        observed_days.distinct()
        .withColumn(
            "resumed", F.lead("snapshot_date").over(date_ordered_window("pairing_id"))
        )
        .withColumn("gap_end", F.coalesce(F.date_sub("resumed", 1), latest_date))
        .select(
            F.lit(table_name).alias("table_name"),
            "pairing_id",
            F.date_add("snapshot_date", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "snapshot_date").alias("missing_days"),
            F.col("resumed").isNull().alias("is_open"),
        )
        .filter(F.col("missing_days") > 0)
    )


def ingest_lateness(table_name: str, bronze: DataFrame) -> DataFrame:
    """Summarize ingest volume and delay per snapshot date. A row is late if ingested on a later UTC date."""
    return bronze.groupBy(F.lit(table_name).alias("table_name"), "snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("pairing_id").alias("pairing_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(_ingest_delay_days() > 0).alias("late_rows"),
        F.max(_ingest_delay_days()).alias("max_delay_days"),
    )


def compute_hourly_volume(bronze: DataFrame) -> DataFrame:
    """Count total, late and null-key rows per UTC ingest hour and label. Supports streaming."""
    return (
        bronze.groupBy(F.window("ingested_at", "1 hour"), "label_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(_ingest_delay_days() > 0).alias("late_rows"),
            F.count_if(~all_not_null("snapshot_date", "video_id")).alias(
                "null_key_rows"
            ),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def counter_drops(bronze: DataFrame) -> DataFrame:
    """Find each drop in a cumulative counter and the first date it recovered to its previous value.

    Daily readings are collected into one array per pairing and video, and recoveries are looked up in that
    array. A self-join to later readings would grow quadratically for a counter that keeps decreasing.
    """
    readings = F.sort_array(F.collect_list(F.struct("snapshot_date", *silver.COUNTERS)))
    snapshots = silver.ENGAGEMENT.latest(
        bronze.filter(all_not_null(*silver.ENGAGEMENT.key))
    )
    return (
        snapshots.repartition("video_id", "pairing_id")
        .groupBy("video_id", "pairing_id")
        .agg(readings.alias("readings"))
        .withColumns(
            {counter: _non_null_readings(counter) for counter in silver.COUNTERS}
        )
        .select(
            "pairing_id",
            "video_id",
            F.inline(F.concat(*map(_extract_drops, silver.COUNTERS))),
        )
        .select(
            "snapshot_date",
            "pairing_id",
            "video_id",
            "counter_name",
            "counter_value",
            "previous_date",
            "previous_value",
            (F.col("counter_value") == 0).alias("to_zero"),
            "recovered_on",
        )
    )


def compute_keyword_coverage(
    bronze: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Compute the fraction of days with a score per pairing and keyword, flagging those that always score 0."""
    is_eligible = (F.col("country") == country) & all_not_null(
        "snapshot_date", "pairing_id", "keyword", "interest_score"
    )
    return (
        silver.INTEREST.latest(bronze)
        .filter(is_eligible)
        .groupBy("pairing_id", "keyword")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("days_scored"),
            F.count_if(F.col("interest_score") == 0).alias("zero_days"),
        )
        .withColumn(
            "coverage",
            F.col("days_scored") / (F.datediff("last_date", "first_date") + 1),
        )
        .withColumn("always_zero", F.col("zero_days") == F.col("days_scored"))
    )


def _ingest_delay_days() -> Column:
    return F.datediff(utc_date("ingested_at"), "snapshot_date")


def _non_null_readings(counter: str) -> Column:
    return F.filter("readings", lambda reading: reading[counter].isNotNull())


def _extract_drops(counter: str) -> Column:
    """Extract the drops from the array column ``counter``, which holds its non-null readings in date order."""
    readings = F.col(counter)

    def detect_drop(current: Column, index: Column) -> Column:
        previous = F.get(readings, index - 1)
        recoveries = F.filter(
            readings,
            lambda reading, i: (i > index) & (reading[counter] >= previous[counter]),
        )
        drop_record = F.struct(
            current["snapshot_date"].alias("snapshot_date"),
            F.lit(counter).alias("counter_name"),
            current[counter].alias("counter_value"),
            previous["snapshot_date"].alias("previous_date"),
            previous[counter].alias("previous_value"),
            F.get(recoveries, 0)["snapshot_date"].alias("recovered_on"),
        )
        return F.when(current[counter] < previous[counter], drop_record)

    return F.array_compact(F.transform(readings, detect_drop))
