"""Materialize the star schema and the dashboard tables so that the dashboard never queries bronze."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.predicates import all_not_null
from duetlens.operators.partitions import spread
from duetlens.operators.skipping import prefilter
from duetlens.plans.catalog import dimensions, releases
from duetlens.plans.learning import recommendation
from duetlens.plans.models import gains, gold, interest, silver, timelines
from duetlens.plans.reports import comparison, lead_lag, rankings
from duetlens.settings import HOME_COUNTRY
from duetlens.sources.inputs import Inputs
from duetlens.sources.scratch import materialize, staged_in_buckets
from duetlens.sources.warehouse import Warehouse
from duetlens.tables import (
    BRONZE_ENGAGEMENT,
    BRONZE_SEARCH_INTEREST,
    FACT_CONTENT_ENGAGEMENT,
    Table,
)

# A single task easily handles this many raw rows per key. Affects performance only, not results.
_HOT_KEY_ROW_THRESHOLD = 100_000


def refresh(warehouse: Warehouse, catalog: Inputs) -> DataFrame:
    """Rebuild the seven star schema tables and the six dashboard tables, and return a summary of each.

    All input files are listed before the first write, so the tables are consistent despite concurrent appends. Each
    bronze table is deduplicated once and reused for all outputs. Safe to rerun after a failure.

    Snapshots are shuffled once by video, and scores and totals once by pairing. They are staged as bucketed tables,
    so the downstream rankings and window functions need no further shuffle.
    """
    engagement_df = warehouse.read(BRONZE_ENGAGEMENT)
    interest_df = warehouse.read(BRONZE_SEARCH_INTEREST)
    labels_df = catalog.labels
    pairings_df = catalog.pairings
    publications_df = catalog.publications
    active_releases_df = releases.get_active_releases(catalog.announcements)
    with ExitStack() as stack:

        def stage_bucketed(df: DataFrame, bucket_key: str) -> DataFrame:
            return stack.enter_context(
                staged_in_buckets(df, bucket_key, warehouse.database)
            )

        has_video = all_not_null("video_id")
        by_video_df = _repartition_with_skew_handling(
            engagement_df.filter(has_video), silver.ENGAGEMENT, "video_id"
        )
        snapshots_df = stage_bucketed(silver.ENGAGEMENT.latest(by_video_df), "video_id")
        # Rows with a null video ID only count toward the totals, and would all hash to the same bucket.
        totals_df = gold.aggregate_snapshots(
            snapshots_df.unionByName(
                silver.ENGAGEMENT.latest(engagement_df.filter(~has_video))
            )
        )
        totals_df = stage_bucketed(spread(totals_df, "pairing_id"), "pairing_id")
        by_pairing_df = _repartition_with_skew_handling(
            interest_df, silver.INTEREST, "pairing_id"
        )
        scores_df = stage_bucketed(
            interest.get_country_scores(by_pairing_df), "pairing_id"
        )

        warehouse.replace(FACT_CONTENT_ENGAGEMENT, gold.with_deltas(totals_df))
        home_scores_df = scores_df.filter(F.col("country") == HOME_COUNTRY)
        daily_gains_df = gains.daily_gains(totals_df)
        video_gains_df = gains.compute_video_gains(snapshots_df)
        star_schema_dfs = {
            tables.FACT_SEARCH_INTEREST: interest.with_delta(home_scores_df),
            tables.DIM_LABEL: dimensions.build_label_dimension(labels_df, pairings_df),
            tables.DIM_PAIRING: dimensions.build_pairing_dimension(
                pairings_df, labels_df
            ),
            tables.DIM_VIDEO: releases.build_video_dimension(
                publications_df, pairings_df, video_gains_df
            ),
            tables.DIM_CALENDAR: timelines.build_calendar(engagement_df, interest_df),
            tables.BRIDGE_PAIRING_VIDEO: dimensions.build_video_bridge(pairings_df),
        }
        dashboard_dfs = {
            "overview_rollup": rankings.build_overview(
                gains.get_latest_pairing_days(totals_df)
            ),
            "lead_lag_by_label": lead_lag.correlate_comments_by_label(daily_gains_df),
            "label_comparison": comparison.compare_by_label(snapshots_df),
            "country_reach": comparison.compute_country_reach(scores_df),
            "mascot_comparison": comparison.compare_by_mascot_program(
                snapshots_df, labels_df
            ),
            "release_recommendation": recommendation.recommend(
                daily_gains_df,
                video_gains_df,
                home_scores_df,
                gains.find_launches(snapshots_df),
                active_releases_df,
                pairings_df,
            ),
        }
        output_dfs = star_schema_dfs | {
            _infer_table_definition(name, df): df for name, df in dashboard_dfs.items()
        }
        for table, df in output_dfs.items():
            warehouse.replace(table, df)
    summary_dfs = (
        _summarize_table(table, warehouse.read(table))
        for table in (FACT_CONTENT_ENGAGEMENT, *output_dfs)
    )
    return reduce(lambda acc, summary_df: acc.union(summary_df), summary_dfs)


def _repartition_with_skew_handling(
    bronze_df: DataFrame, model: silver.SilverModel, key: str
) -> DataFrame:
    """Repartition bronze by ``key``, deduplicating hot keys first to avoid skewed partitions."""
    hot_keys_df = materialize(
        bronze_df.groupBy(key)
        .count()
        .filter(F.col("count") > _HOT_KEY_ROW_THRESHOLD)
        .select(key)
    )
    return spread(
        model.latest(prefilter(bronze_df, hot_keys_df)).union(
            prefilter(bronze_df, hot_keys_df, "left_anti")
        ),
        key,
    )


def _infer_table_definition(name: str, df: DataFrame) -> Table:
    return Table(
        name, ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
    )


def _summarize_table(table: Table, df: DataFrame) -> DataFrame:
    def metric_or_null(required_column: str, metric: Column, data_type: str) -> Column:
        return (
            metric if required_column in table.columns else F.lit(None).cast(data_type)
        )

    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        metric_or_null("pairing_id", F.count_distinct("pairing_id"), "bigint").alias(
            "pairing_count"
        ),
        metric_or_null("label_id", F.count_distinct("label_id"), "bigint").alias(
            "label_count"
        ),
        metric_or_null("snapshot_date", F.max("snapshot_date"), "date").alias(
            "latest_date"
        ),
    )
