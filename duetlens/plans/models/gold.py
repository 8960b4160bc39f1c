"""Gold layer: daily engagement totals per pairing, and their deltas between consecutive snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.predicates import classify_change
from duetlens.operators.joins import null_safe_join
from duetlens.operators.series import diff_from_previous
from duetlens.plans.models import silver
from duetlens.sources.scratch import materialize

KEY = ("snapshot_date", "pairing_id", "label_id", "genre")
TOTALS = {
    "total_views": "view_count",
    "total_likes": "like_count",
    "total_comments": "comment_count",
}
DELTAS = {"views_delta_1d": "total_views", "comments_delta_1d": "total_comments"}

# A pairing may have two labels or genres on one day, so ordering by date alone is not deterministic.
_SERIES_ORDER = ("snapshot_date", "label_id", "genre")


def compute_daily_totals(bronze: DataFrame) -> DataFrame:
    """Sum silver snapshots over each pairing's videos. A shared video counts in full toward each pairing."""
    return aggregate_snapshots(silver.ENGAGEMENT.latest(bronze))


def aggregate_snapshots(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate already deduplicated rows as in :func:`compute_daily_totals`, adding any ``extra_aggs``."""
    return snapshots.groupBy(*KEY).agg(
        *(F.sum(counter).alias(total) for total, counter in TOTALS.items()), *extra_aggs
    )


def compute_latest_totals(bronze: DataFrame) -> DataFrame:
    """Return :func:`compute_daily_totals` for each pairing's latest date, found first with a two-column scan."""
    latest_dates = materialize(
        bronze.groupBy("pairing_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return compute_daily_totals(
        null_safe_join(bronze, latest_dates, latest_dates.columns, "left_semi")
    )


def with_deltas(totals: DataFrame) -> DataFrame:
    """Add deltas from the pairing's previous row, regardless of the gap in days.

    A video that appears or disappears shifts a delta by its full count. Deltas are not clamped.
    """
    return totals.withColumns(_delta_columns("pairing_id"))


def build_content_engagement(bronze: DataFrame) -> DataFrame:
    """Build the engagement fact table directly from bronze.

    Data is reduced before each of the three shuffles, and only the last is keyed by pairing alone. By then each
    pairing has about one row per day, so high-volume pairings do not cause skew.
    """
    return with_deltas(compute_daily_totals(bronze))


def compute_changed_rows(stored: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compute the changes to ``stored`` gold when ``new_totals`` restate whole days for some pairings.

    ``stored`` only needs those days and each pairing's nearest days on either side. Besides the restated days,
    the result includes subsequent rows whose deltas change. ``outcome`` is 'added', 'replaced' or 'removed'; a removed
    row carries its old values.
    """
    measures = F.struct(*TOTALS, *DELTAS)
    existing = stored.select(
        *KEY, *TOTALS, measures.alias("old"), F.lit(False).alias("is_fresh")
    )
    combined = existing.unionByName(
        new_totals.withColumn("is_fresh", F.lit(True)), allowMissingColumns=True
    )

    is_day_restated = F.max("is_fresh").over(
        Window.partitionBy("pairing_id", "snapshot_date")
    )
    follows_new_row = F.lag("is_fresh").over(
        Window.partitionBy("pairing_id", "survives").orderBy(*_SERIES_ORDER)
    )
    # Every window and aggregation is keyed by pairing, so they share one shuffle.
    return (
        combined.repartition("pairing_id")
        .withColumn("survives", F.col("is_fresh") | ~is_day_restated)
        .withColumns(
            {
                **_delta_columns("pairing_id", "survives"),
                "may_move": F.col("is_fresh") | follows_new_row,
            }
        )
        .filter(F.col("may_move") | ~F.col("survives"))
        .groupBy("pairing_id", *_SERIES_ORDER)
        .agg(
            F.max("old").alias("old"),
            F.max(F.when(F.col("survives"), measures)).alias("new"),
        )
        .withColumns(
            {
                "outcome": classify_change(F.col("old"), F.col("new")),
                "shown": F.coalesce("new", "old"),
            }
        )
        .filter(F.col("outcome") != "kept")
        .select(*KEY, "shown.*", "outcome")
    )


def day_number() -> Column:
    """Return the snapshot date as epoch days. Null maps to a large negative sentinel to match nulls-first ordering."""
    return F.coalesce(F.unix_date("snapshot_date").cast("long"), F.lit(-(1 << 40)))


def find_missing_neighbours(
    stored: DataFrame, target_days: DataFrame, radius_days: int
) -> DataFrame:
    """Find pairings where any of ``target_days`` lacks a ``stored`` row within ``radius_days`` on at least one side.

    ``seek_before`` is the :func:`day_number` of the last day with no earlier row in range, and ``seek_after`` is that
    of the first day with no later row in range.
    """
    window = Window.partitionBy("pairing_id").orderBy("day")

    def tag_source(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            "pairing_id", day_number().alias("day"), F.lit(is_stored).alias("is_stored")
        )

    def day_if_no_neighbour(start: int, end: int) -> Column:
        has_no_neighbour = (
            F.count_if("is_stored").over(window.rangeBetween(start, end)) == 0
        )
        return F.when(~F.col("is_stored") & has_no_neighbour, F.col("day"))

    return (
        tag_source(stored, True)
        .union(tag_source(target_days, False))
        .withColumns(
            {
                "seek_before": day_if_no_neighbour(-radius_days, -1),
                "seek_after": day_if_no_neighbour(1, radius_days),
            }
        )
        .groupBy("pairing_id")
        .agg(
            F.max("seek_before").alias("seek_before"),
            F.min("seek_after").alias("seek_after"),
        )
        .dropna(how="all", subset=["seek_before", "seek_after"])
    )


def build_as_of(
    bronze: DataFrame, as_of: datetime | None = None, hours_back: int = 720
) -> DataFrame:
    """Build point-in-time gold at ``as_of``, which defaults to ``hours_back`` hours before the latest ingestion.

    ``restated`` flags rows whose totals differ in, or are missing from, gold built from the full log.
    """
    cutoff = (
        _before_latest_ingest(bronze, hours_back) if as_of is None else F.lit(as_of)
    )
    historical = build_content_engagement(bronze.filter(F.col("ingested_at") <= cutoff))
    current = compute_daily_totals(bronze).select(*KEY, F.struct(*TOTALS).alias("now"))
    is_restated = ~F.struct(*TOTALS).eqNullSafe(F.col("now"))
    return null_safe_join(historical, current, KEY, "left").select(
        *historical.columns, is_restated.alias("restated")
    )


def _delta_columns(*partition_keys: str) -> dict[str, Column]:
    window = Window.partitionBy(*partition_keys).orderBy(*_SERIES_ORDER)
    return {delta: diff_from_previous(total, window) for delta, total in DELTAS.items()}


def _before_latest_ingest(bronze: DataFrame, hours: int) -> Column:
    latest_micros = F.unix_micros(F.max("ingested_at"))
    return bronze.select(
        F.timestamp_micros(latest_micros - hours * 3_600_000_000)
    ).scalar()
