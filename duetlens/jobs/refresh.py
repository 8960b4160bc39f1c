"""Incremental refresh of the silver and gold tables. Rows may arrive arbitrarily late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.jobs import build, ingest
from duetlens.jobs.arguments import as_date
from duetlens.operators.joins import null_safe_join
from duetlens.plans.models import gold, silver
from duetlens.sources.scratch import materialize, staged
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import (
    BRONZE_ENGAGEMENT,
    FACT_CONTENT_ENGAGEMENT,
    STORED_SILVER_ENGAGEMENT,
)

# Initial search window, in days either side of a recomputed row, for a pairing's previous and next rows.
_NEIGHBOUR_WINDOW_DAYS = 3


def refresh_gold(warehouse: Warehouse, appended_df: DataFrame) -> DataFrame:
    """Recompute gold for only the (date, pairing) keys in ``appended_df``, which is already in bronze. Idempotent.

    Only the affected date partitions are read from bronze. The neighbouring rows needed for deltas are read from
    gold, and only changed rows are written. Falls back to a full build if gold has not been built yet. Returns the
    changed rows with their ``outcome``.
    """
    if not warehouse.is_built(FACT_CONTENT_ENGAGEMENT):
        build.rebuild_gold(warehouse)
        return warehouse.read(FACT_CONTENT_ENGAGEMENT).withColumn(
            "outcome", F.lit("added")
        )

    with staged(
        appended_df.select("snapshot_date", "pairing_id").distinct(), warehouse.spark
    ) as affected_keys_df:
        bronze_df = warehouse.read_partitions_of(BRONZE_ENGAGEMENT, affected_keys_df)
        new_totals_df = gold.compute_daily_totals(
            null_safe_join(
                bronze_df, affected_keys_df, affected_keys_df.columns, "left_semi"
            )
        )
        changes_df = materialize(
            gold.compute_changed_rows(
                _read_neighbouring_gold_rows(warehouse, affected_keys_df), new_totals_df
            )
        )
    warehouse.merge(
        FACT_CONTENT_ENGAGEMENT,
        changes_df.filter(F.col("outcome") != "removed"),
        changes_df,
    )
    return changes_df


def upsert_silver(warehouse: Warehouse, new_bronze_df: DataFrame) -> DataFrame:
    """Upsert rows into the silver table and return those that were added or replaced. Idempotent.

    An older row never overwrites a newer one, and only changed rows are written.
    """
    if not warehouse.is_built(STORED_SILVER_ENGAGEMENT):
        warehouse.replace(
            STORED_SILVER_ENGAGEMENT,
            silver.ENGAGEMENT.rows(warehouse.read(BRONZE_ENGAGEMENT)),
        )
    existing_df = warehouse.read_partitions_of(STORED_SILVER_ENGAGEMENT, new_bronze_df)
    changes_df = materialize(
        silver.compute_engagement_upserts(existing_df, new_bronze_df)
    )
    warehouse.merge(STORED_SILVER_ENGAGEMENT, changes_df)
    return changes_df


def backfill(
    warehouse: Warehouse,
    responses_df: DataFrame,
    pairings_df: DataFrame,
    snapshot_date: date | str,
) -> DataFrame:
    """Rerun the video job for one date, refresh gold, and return that day's silver rows with their ``outcome``.

    The snapshot date is only a logical date: counters fetched long after it are stored without adjustment.
    """
    backfill_date = as_date(snapshot_date)
    date_df = warehouse.spark.range(1).select(
        F.lit(backfill_date).alias("snapshot_date")
    )

    def compute_silver_partition() -> DataFrame:
        return silver.ENGAGEMENT.rows(
            warehouse.read_partitions_of(BRONZE_ENGAGEMENT, date_df)
        )

    before_df = compute_silver_partition()
    appended_df = ingest.ingest_engagement(
        warehouse, responses_df, pairings_df, backfill_date
    ).appended
    refresh_gold(warehouse, appended_df)
    return silver.with_merge_outcome(
        compute_silver_partition(),
        silver.compute_engagement_upserts(before_df, appended_df),
    )


def _read_neighbouring_gold_rows(
    warehouse: Warehouse, affected_keys_df: DataFrame
) -> DataFrame:
    """Read gold rows for the affected pairings, covering at least each affected date and its previous and next rows.

    Dates outside the initial window are read only for pairings with a missing neighbour, and only in that direction.
    """
    date_col = F.col("snapshot_date")
    window_date = F.explode_outer(
        F.sequence(
            F.date_sub(date_col, _NEIGHBOUR_WINDOW_DAYS),
            F.date_add(date_col, _NEIGHBOUR_WINDOW_DAYS),
        )
    )
    window_dates_df = (
        affected_keys_df.select(date_col)
        .distinct()
        .select(window_date.alias("snapshot_date"))
        .distinct()
    )
    in_window_df = warehouse.read_partitions_of(
        FACT_CONTENT_ENGAGEMENT, window_dates_df
    )
    in_window_df = materialize(
        null_safe_join(
            in_window_df,
            affected_keys_df.select("pairing_id").distinct(),
            ["pairing_id"],
            "left_semi",
        )
    )

    gaps_df = materialize(
        gold.find_missing_neighbours(
            in_window_df, affected_keys_df, _NEIGHBOUR_WINDOW_DAYS
        )
    )
    seek_before, seek_after = gaps_df.agg(
        F.max("seek_before"), F.min("seek_after")
    ).first()
    if seek_before is None and seek_after is None:
        return in_window_df
    in_search_range = (gold.day_number() < F.lit(seek_before)) | (
        gold.day_number() > F.lit(seek_after)
    )
    fallback_df = null_safe_join(
        warehouse.read(FACT_CONTENT_ENGAGEMENT).filter(in_search_range),
        gaps_df,
        ["pairing_id"],
        "left_semi",
    )
    return in_window_df.union(
        null_safe_join(fallback_df, window_dates_df, ["snapshot_date"], "left_anti")
    )
