"""Parse and validate responses from the video statistics service.

Each run is accepted or rejected atomically. A partial run would look like deleted videos and show up in gold as a
large drop in views.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.functions.strict_json import integer_or_null, parse_object
from duetlens.operators.joins import null_safe_join, lookup_join
from duetlens.operators.latest import latest_per_key
from duetlens.operators.skipping import filter_by_keys
from duetlens.plans.catalog import entries
from duetlens.sources.scratch import materialize

# Maps each counter column to the service's field name.
_COUNTER_FIELDS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
}

# Read counters as strings: the service quotes them, and a typed field would turn invalid values into nulls.
_BODY_SCHEMA = "items array<struct<id string, statistics struct<{}>>>".format(
    ", ".join(f"{field} string" for field in _COUNTER_FIELDS.values())
)

FAILED_REQUEST = "failed_request"


def decode(responses: DataFrame) -> DataFrame:
    """Replace each response body with typed ``items`` and a ``fault`` column, which is null for valid responses.

    The service omits counters that the uploader has hidden; these default to 0.
    """

    def has_invalid_counter(item: Column) -> Column:
        counters = F.array(
            *(item["statistics"][field] for field in _COUNTER_FIELDS.values())
        )
        return F.exists(
            counters, lambda raw: raw.isNotNull() & integer_or_null(raw).isNull()
        )

    def cast_item(item: Column) -> Column:
        counters = (
            null_to_zero(item["statistics"][field].try_cast("bigint")).alias(name)
            for name, field in _COUNTER_FIELDS.items()
        )
        return F.struct(item["id"].alias("video_id"), *counters)

    fault = (
        F.when(F.col("status").isNull() | (F.col("status") >= 400), FAILED_REQUEST)
        .when(F.col("body").isNull(), "unreadable_body")
        .when(
            F.exists("body.items", lambda item: item["id"].isNull()), "item_without_id"
        )
        .when(F.exists("body.items", has_invalid_counter), "bad_counter")
    )
    return (
        responses.withColumn("body", parse_object("body", _BODY_SCHEMA))
        .withColumns({"items": F.transform("body.items", cast_item), "fault": fault})
        .drop("body")
    )


def filter_runs_by_date(responses: DataFrame, snapshot_date: date) -> DataFrame:
    """Return all responses from runs with any response for the date, since runs are validated as a whole."""
    return filter_by_keys(
        responses, responses.filter(F.col("snapshot_date") == snapshot_date), "run_id"
    )


def get_invalid_responses(decoded: DataFrame) -> DataFrame:
    """Return the invalid responses that exclude their run from bronze."""
    return decoded.filter(all_not_null("fault")).drop("items")


def get_accepted_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses from fully valid runs. ``decoded`` is read twice and should be materialized."""
    # Materialize so that Spark knows how small this side is before it plans the join.
    failed_runs = materialize(
        get_invalid_responses(decoded).select("run_id").distinct()
    )
    return null_safe_join(decoded, failed_runs, ["run_id"], "left_anti")


def explode_response_items(decoded: DataFrame) -> DataFrame:
    """Return one row per video in each valid response, including videos that are not in the catalog."""
    items = F.inline(F.when(F.col("fault").isNull(), F.col("items")))
    return decoded.select(
        "run_id", "snapshot_date", "pairing_id", "batch_no", items, "fetched_at"
    )


def build_bronze_rows(decoded: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return the accepted runs' counters, once per label and genre under which the pairing lists the video."""
    return _attribute_to_pairings(
        explode_response_items(get_accepted_responses(decoded)),
        pairings,
        ["pairing_id", "video_id"],
    )


def build_pooled_bronze_rows(decoded: DataFrame, pairings: DataFrame) -> DataFrame:
    """Attribute each video's latest counters per day to every pairing that lists it, whichever one requested it.

    This lets a poller request a shared video only once and keeps its counters consistent across pairings.
    """
    items = explode_response_items(get_accepted_responses(decoded)).drop("pairing_id")
    latest_per_day = latest_per_key(
        items, ["snapshot_date", "video_id"], ["fetched_at", *_COUNTER_FIELDS]
    )
    return _attribute_to_pairings(latest_per_day, pairings, ["video_id"])


def build_run_report(decoded: DataFrame, pairings: DataFrame) -> DataFrame:
    """Summarize each run's responses, failures, start and end times, and bronze row count in a single pass."""
    link_counts = (
        entries.get_video_links(pairings, "label_id", "genre")
        .groupBy("pairing_id", "video_id")
        .count()
    )
    items = decoded.select(
        "*", F.posexplode_outer("items.video_id").alias("place", "video_id")
    ).drop("items")
    is_first_item = null_to_zero("place") == 0
    is_accepted = F.count("fault") == 0
    return (
        lookup_join(items, link_counts, ["pairing_id", "video_id"])
        .groupBy("run_id")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.count_if(is_first_item).alias("responses"),
            F.count_if(is_first_item & (F.col("fault") == FAILED_REQUEST)).alias(
                "failed_requests"
            ),
            F.count_if(is_first_item & (F.col("fault") != FAILED_REQUEST)).alias(
                "bad_bodies"
            ),
            is_accepted.alias("accepted"),
            null_to_zero(F.when(is_accepted, F.sum("count"))).alias("rows_written"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )


def find_missing_videos(decoded: DataFrame, pairings: DataFrame) -> DataFrame:
    """Find catalog videos that accepted runs requested but did not receive (private, deleted or mistyped)."""
    accepted = get_accepted_responses(decoded)
    requested_counts = accepted.groupBy("pairing_id").agg(
        F.count_distinct("run_id").alias("runs_asked")
    )
    returned_counts = (
        explode_response_items(accepted)
        .groupBy("pairing_id", "video_id")
        .agg(
            F.count_distinct("run_id").alias("runs_returned"),
            F.max("fetched_at").alias("last_returned_at"),
        )
    )
    links = entries.get_video_links(pairings).join(
        returned_counts, ["pairing_id", "video_id"], "left"
    )
    return (
        lookup_join(links, requested_counts, ["pairing_id"], "inner")
        .withColumn("runs_missing", F.col("runs_asked") - null_to_zero("runs_returned"))
        .filter(F.col("runs_missing") > 0)
        .select(
            "pairing_id", "video_id", "runs_asked", "runs_missing", "last_returned_at"
        )
    )


def _attribute_to_pairings(
    items: DataFrame, pairings: DataFrame, join_keys: list[str]
) -> DataFrame:
    attributed = items.join(
        entries.get_video_links(pairings, "label_id", "genre"), join_keys
    )
    return attributed.withColumnRenamed("fetched_at", "ingested_at").select(
        tables.BRONZE_ENGAGEMENT.columns
    )
