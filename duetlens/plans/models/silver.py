"""Silver layer: bronze deduplicated to the latest row per key.

Two writers and any number of reruns append to bronze without checking for existing rows. Deduplication
happens here and uses a total ordering, so the result is deterministic regardless of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.clock import wall_clock_sql
from duetlens.functions.predicates import classify_change, all_not_null
from duetlens.operators.joins import null_safe_join
from duetlens.operators.latest import latest_per_key, precedence_rank_sql
from duetlens.operators.skipping import prefilter
from duetlens.settings import HOME_TIME_ZONE
from duetlens.tables import Table

COUNTERS = ("view_count", "like_count", "comment_count")


@dataclass(frozen=True)
class SilverModel:
    """Deduplication rules for a bronze table: keep the latest ingest per key, then the greatest ``tie_break``."""

    name: str
    source: Table
    key: tuple[str, ...]
    tie_break: tuple[str, ...]

    @property
    def precedence(self) -> tuple[str, ...]:
        return ("ingested_at", *self.tie_break)

    def latest(self, bronze: DataFrame) -> DataFrame:
        """Return the latest row per key, preserving the bronze schema."""
        return latest_per_key(bronze, self.key, self.precedence)

    def rows(self, bronze: DataFrame) -> DataFrame:
        """Return deduplicated rows in the published schema, with the ingest time in the home time zone."""
        return self.latest(bronze).selectExpr(*self._published_columns())

    def view_sql(self, bronze_name: str) -> str:
        """Return the SQL for a view equivalent to :meth:`rows` over the named bronze table."""
        ranked_sql = f"SELECT *, {precedence_rank_sql(self.key, self.precedence)} AS place FROM {bronze_name}"
        return f"SELECT {', '.join(self._published_columns())} FROM ({ranked_sql}) WHERE place = 1"

    def _published_columns(self) -> list[str]:
        local_time_sql = (
            f"{wall_clock_sql('ingested_at', HOME_TIME_ZONE)} AS ingested_at_ict"
        )
        return [
            local_time_sql if column == "ingested_at" else column
            for column in self.source.columns
        ]


# The key includes pairing_id because pairings can share a video, and each keeps its own row for it.
ENGAGEMENT = SilverModel(
    "silver_engagement",
    tables.BRONZE_ENGAGEMENT,
    key=("snapshot_date", "video_id", "pairing_id"),
    tie_break=("label_id", "genre", *COUNTERS),
)
INTEREST = SilverModel(
    "silver_search_interest",
    tables.BRONZE_SEARCH_INTEREST,
    key=("snapshot_date", "pairing_id", "keyword", "country"),
    tie_break=("label_id", "genre", "interest_score"),
)


def get_view_snapshots(bronze: DataFrame) -> DataFrame:
    """Return the latest view count per day, pairing and video, dropping rows where any of the four is null."""
    columns = (*ENGAGEMENT.key, "view_count")
    return ENGAGEMENT.latest(bronze).filter(all_not_null(*columns)).select(*columns)


def get_current_counters(bronze: DataFrame) -> DataFrame:
    """Return the latest row, first snapshot date and raw row count per pairing and video. Supports streaming.

    Snapshot date takes precedence over ingest time, so a backfill cannot revert the counters to older values.
    """
    return (
        bronze.filter(all_not_null(*ENGAGEMENT.key))
        .groupBy("video_id", "pairing_id")
        .agg(
            F.max(F.struct("snapshot_date", *ENGAGEMENT.precedence)).alias("current"),
            F.min("snapshot_date").alias("first_date"),
            F.count("*").alias("rows_seen"),
        )
        .select("*", "current.*")
        .select(*ENGAGEMENT.source.columns, "first_date", "rows_seen")
    )


def compute_engagement_upserts(stored: DataFrame, new_bronze: DataFrame) -> DataFrame:
    """Return the silver rows from ``new_bronze`` to insert or update in ``stored``, with an ``outcome`` column."""
    precedence = F.struct("ingested_at_ict", *ENGAGEMENT.tie_break)
    existing = prefilter(stored, _cast_keys_to_stored_types(stored, new_bronze)).select(
        *ENGAGEMENT.key, precedence.alias("holder")
    )
    return (
        null_safe_join(ENGAGEMENT.rows(new_bronze), existing, ENGAGEMENT.key, "left")
        .filter(F.col("holder").isNull() | (precedence > F.col("holder")))
        .withColumn("outcome", classify_change(F.col("holder"), precedence))
        .drop("holder")
    )


def with_merge_outcome(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each silver row's ``outcome`` from ``changes``, defaulting to ``kept``."""
    changed_keys = _cast_keys_to_stored_types(merged, changes)
    with_outcome = null_safe_join(
        prefilter(merged, changed_keys),
        changes.select(*ENGAGEMENT.key, "outcome"),
        ENGAGEMENT.key,
        "left",
    )
    unchanged = prefilter(merged, changed_keys, "left_anti")
    return with_outcome.unionByName(unchanged, allowMissingColumns=True).fillna(
        {"outcome": "kept"}
    )


def build_compaction_report(bronze: DataFrame, compacted: DataFrame) -> DataFrame:
    """Count the bronze rows per day that were exact duplicates, superseded, or retained in ``compacted``."""
    counts_before = (
        bronze.groupBy(*bronze.columns)
        .count()
        .groupBy("snapshot_date")
        .agg(F.sum("count").alias("rows_before"), F.count("*").alias("distinct_rows"))
    )
    counts_after = compacted.groupBy("snapshot_date").agg(
        F.count("*").alias("rows_kept")
    )
    return (
        null_safe_join(counts_before, counts_after, ["snapshot_date"], "left")
        .fillna({"rows_kept": 0})
        .select(
            "snapshot_date",
            "rows_before",
            (F.col("rows_before") - F.col("distinct_rows")).alias("exact_repeats"),
            (F.col("distinct_rows") - F.col("rows_kept")).alias("superseded"),
            "rows_kept",
        )
    )


def _cast_keys_to_stored_types(stored: DataFrame, df: DataFrame) -> DataFrame:
    """Select the key columns of ``df``, cast to the types in ``stored`` so that equal keys have equal hashes."""
    return df.select(
        *(F.col(name).cast(stored.schema[name].dataType) for name in ENGAGEMENT.key)
    )
