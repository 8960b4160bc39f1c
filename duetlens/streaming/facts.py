"""Tables maintained incrementally from the bronze tables, whichever job or external writer appends to them.

A late snapshot retracts the one it supersedes, which chained streaming aggregations cannot express. For the
daily facts, a micro-batch therefore only identifies which pairings and days to recompute. Bronze itself serves
as their state, so no data is duplicated and late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from duetlens.functions.predicates import all_not_null
from duetlens.jobs import refresh
from duetlens.plans.models import silver, timelines
from duetlens.plans.models.timelines import PAIRING_DAY_KEY
from duetlens.sources.scratch import staged
from duetlens.sources.warehouse import Warehouse
from duetlens.streaming.runner import consume
from duetlens.tables import (
    BRONZE_ENGAGEMENT,
    BRONZE_SEARCH_INTEREST,
    CURRENT_COUNTERS,
    ENGAGEMENT_WITH_INTEREST,
)

_BRONZE_TABLES = (BRONZE_ENGAGEMENT, BRONZE_SEARCH_INTEREST)


def refresh_gold(warehouse: Warehouse, max_files: int | None = None) -> None:
    """Refresh the materialized gold layer after each micro-batch of new bronze files."""

    def refresh_batch(batch_df: DataFrame, _: str) -> None:
        refresh.refresh_gold(warehouse, batch_df)

    consume(
        warehouse.stream(BRONZE_ENGAGEMENT, max_files).select(*PAIRING_DAY_KEY),
        warehouse,
        "refresh_gold",
        refresh_batch,
    )


def track_current_counters(
    warehouse: Warehouse, max_files: int | None = None
) -> DataFrame:
    """Update and return the table of counters per pairing and video as of the latest snapshot date.

    The state store holds one row per pairing and video. Only updated rows are emitted and written.
    """

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        warehouse.merge(CURRENT_COUNTERS, updates_df)

    counters_df = silver.get_current_counters(
        warehouse.stream(BRONZE_ENGAGEMENT, max_files)
    )
    consume(
        counters_df, warehouse, "current_counters", upsert_batch, output_mode="update"
    )
    return warehouse.read(CURRENT_COUNTERS)


def combine_signals(warehouse: Warehouse, max_files: int | None = None) -> DataFrame:
    """Update and return the table that joins engagement and search interest per pairing and day.

    Uses a union instead of a stream-stream join, so neither source has to wait for the other.
    """

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with staged(batch_df.distinct(), warehouse.spark) as keys_df:
            bronze_dfs = (
                warehouse.read_partitions_of(table, keys_df).join(
                    keys_df, keys_df.columns, "left_semi"
                )
                for table in _BRONZE_TABLES
            )
            with staged(
                timelines.outer_join_engagement_interest(*bronze_dfs)
            ) as joined_df:
                warehouse.merge(ENGAGEMENT_WITH_INTEREST, joined_df, keys_df)

    engagement_df, interest_df = (
        warehouse.stream(table, max_files).select(*PAIRING_DAY_KEY)
        for table in _BRONZE_TABLES
    )
    consume(
        engagement_df.union(interest_df).filter(all_not_null(*PAIRING_DAY_KEY)),
        warehouse,
        "combine_signals",
        upsert_batch,
    )
    return warehouse.read(ENGAGEMENT_WITH_INTEREST)
