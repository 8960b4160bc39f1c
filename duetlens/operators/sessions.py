"""Sessionize event streams without sorting all of a key's events in one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join


def with_session_start(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the timestamp of the first event in each event's session.

    An event continues a session if it occurs at most ``gap`` after the key's previous event. Events are grouped
    into time buckets of width ``gap``. A session boundary cannot fall between events in the same bucket, so only
    each bucket's first and last timestamps are sorted, regardless of its event count.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("the gap must be positive")
    event_micros = F.unix_micros(time_col)
    bucketed = events.withColumn(
        "_slot", event_micros - F.pmod(event_micros, F.lit(gap_micros))
    )

    bucket_window = Window.partitionBy(*keys).orderBy("_slot")
    idle_micros = F.unix_micros("_first") - F.unix_micros(
        F.lag("_last").over(bucket_window)
    )
    session_starts = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn(
            "_opening",
            F.when(idle_micros.isNull() | (idle_micros > gap_micros), F.col("_first")),
        )
        .select(*keys, "_slot", F.max("_opening").over(bucket_window).alias(output_col))
    )
    return null_safe_join(bucketed, session_starts, [*keys, "_slot"]).drop("_slot")
