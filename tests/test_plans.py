"""Test the physical plans for large inputs and the handling of skewed keys."""

from __future__ import annotations

import re

import pytest

from duetlens.jobs import build
from duetlens.operators.joins import lookup_join
from duetlens.plans.models import gold, silver
from duetlens.registry import QUERIES
from duetlens.sources.inputs import Inputs
from duetlens.tables import BRONZE_ENGAGEMENT
from tests.support import make_df, session_settings, make_snapshot

MANY_SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
}


def get_physical_plan(df, run: bool = False) -> str:
    """Return the physical plan. If `run` is true, execute the query first to get the final adaptive plan."""
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def test_gold_reduces_rows_before_every_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        gold.build_content_engagement(Inputs(spark, odd_dir).engagement)
    )
    plan_nodes = re.findall(r"Exchange|1, Partial|\[partial_sum", plan)
    assert plan_nodes[::-1] == [
        "1, Partial",
        "Exchange",
        "[partial_sum",
        "Exchange",
        "Exchange",
    ]


def test_silver_view_pushes_down_key_filters(spark, warehouse):
    warehouse.append(
        BRONZE_ENGAGEMENT,
        make_df(spark, BRONZE_ENGAGEMENT, [make_snapshot(1, "p", "v", 1)]),
    )
    silver_df = spark.table(build.publish_silver(warehouse, silver.ENGAGEMENT))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            silver_df.where(
                "snapshot_date = '2026-07-01' AND pairing_id = 'p' AND genre = 'GL'"
            )
        )
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_date#\d+ = 2026-07-01", plan)
    assert "EqualTo(pairing_id,p)" in plan
    # Filtering on genre before deduplication could return a superseded row.
    assert "EqualTo(genre,GL)" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "label_comparison",
        "mascot_comparison",
        "shared_video_attribution",
        "spike_view_response",
        "weekly_leaderboard",
    ],
)
def test_branching_plans_read_bronze_once(spark, odd_dir, as_if_large, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir), run=True)
    assert len(re.findall(r"FileScan parquet \[[^]]*view_count", plan)) == 1
    assert not re.search(
        "CartesianProduct|Broadcast|Python|Pandas|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["daily_gains", "rolling_momentum", "comment_spikes", "lead_lag_by_pairing"]
)
def test_time_series_reports_add_no_shuffles_beyond_gold(
    spark, odd_dir, as_if_large, name
):
    assert get_physical_plan(QUERIES[name](spark, odd_dir)).count("Exchange") == 3


def test_interest_lead_lag_partitions_are_not_coalesced(spark, odd_dir):
    with session_settings(spark, MANY_SMALL_PARTITIONS):
        assert QUERIES["interest_lead_lag"](spark, odd_dir).rdd.getNumPartitions() == 16


def test_spike_detection_partitions_are_not_coalesced(spark, odd_dir):
    with session_settings(spark, MANY_SMALL_PARTITIONS):
        assert QUERIES["comment_spikes"](spark, odd_dir).rdd.getNumPartitions() == 16
        plan = get_physical_plan(QUERIES["spike_view_response"](spark, odd_dir))
    assert re.search(
        r"hashpartitioning\(pairing_id#\d+, 16\), REPARTITION_BY_NUM", plan
    )


def test_monitoring_prunes_unused_columns(spark, odd_dir):
    assert "view_count" not in get_physical_plan(
        QUERIES["ingest_lateness"](spark, odd_dir)
    )


def test_lookup_join_with_own_aggregate_splits_skewed_partition(spark, as_if_large):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id < 20000, 'hot', string(id)) AS key", "sha(hex(id))"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        assert "skew=true" in get_physical_plan(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]), run=True
        )
