"""Measure the video runs' usage of the statistics service's daily quota."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.clock import utc_date
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.joins import lookup_join
from duetlens.plans.catalog import entries
from duetlens.settings import DAILY_QUOTA, REQUEST_SIZE
from duetlens.sources.scratch import materialize


def quota_usage(
    responses: DataFrame, pairings: DataFrame, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Compute quota usage and the potential savings from pooling shared videos, per run and UTC request date.

    Failed requests also consume quota. Savings compare batching per entry with requesting each distinct video
    of the run's pairings once, in batches that may span pairings.
    """
    run_keys = ["run_id", "quota_date"]
    request_counts = materialize(
        responses.groupBy(
            "run_id", utc_date("fetched_at").alias("quota_date"), "pairing_id"
        ).agg(F.count_distinct(F.struct("batch_no", "fetched_at")).alias("requests"))
    )
    id_count = null_to_zero(F.array_size(F.array_compact("video_ids")))
    planned_requests = F.sum(_request_count(id_count)).alias("planned")
    planned_counts = pairings.groupBy("pairing_id").agg(
        planned_requests, F.sum(id_count).alias("ids")
    )
    run_totals = (
        lookup_join(request_counts, planned_counts, ["pairing_id"])
        .groupBy(*run_keys)
        .agg(
            F.sum("requests").alias("requests"),
            null_to_zero(F.sum("planned")).alias("planned_requests"),
            null_to_zero(F.sum("ids")).alias("listed_ids"),
        )
    )
    videos_by_run = lookup_join(
        request_counts, entries.get_video_links(pairings), ["pairing_id"]
    ).groupBy(*run_keys)
    daily_totals = request_counts.groupBy("quota_date").agg(
        F.sum("requests").alias("day_requests")
    )
    run_stats = run_totals.join(
        videos_by_run.agg(F.count_distinct("video_id").alias("distinct_ids")), run_keys
    )
    pooled_requests = _request_count(F.col("distinct_ids"))
    return lookup_join(run_stats, daily_totals, ["quota_date"]).select(
        *run_keys,
        "requests",
        "day_requests",
        (F.col("day_requests") / quota).alias("quota_share"),
        (F.col("day_requests") > quota).alias("over_quota"),
        "planned_requests",
        "listed_ids",
        "distinct_ids",
        pooled_requests.alias("pooled_requests"),
        (F.col("planned_requests") - pooled_requests).alias("saved_requests"),
    )


def _request_count(id_count: Column) -> Column:
    return F.ceil(id_count / REQUEST_SIZE)
