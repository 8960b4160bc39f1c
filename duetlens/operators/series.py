"""Daily time series in long format: one row per key and ``snapshot_date``, possibly with missing days.

Series length is bounded by the tracking period regardless of the raw row count, so window partitions
stay small even for skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DATE_COLUMN = "snapshot_date"


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(DATE_COLUMN)


def calendar_day_window(start: int, end: int, *keys: str) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days after the current row; negative means before."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(DATE_COLUMN))
        .rangeBetween(start, end)
    )


def diff_from_previous(column: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, or null on the first row or if either value is null."""
    return F.col(column) - F.lag(column).over(window)


def collect_window_values(column: str, start: int, end: int, *keys: str) -> Column:
    """Collect the non-null values within :func:`calendar_day_window` into an array of ``(day, value)`` structs."""
    point = F.when(
        F.col(column).isNotNull(),
        F.struct(F.col(DATE_COLUMN).alias("day"), F.col(column).alias("value")),
    )
    return F.collect_list(point).over(calendar_day_window(start, end, *keys))


def build_lagged_pairs(
    series: DataFrame, key: str, condition: Column, value_col: str, lags: range
) -> DataFrame:
    """Pair each row matching ``condition`` with its series' non-null ``value_col`` at each lag.

    Adds ``lag_days`` and ``lagged_value``. The condition and value may come from different rows of the same day,
    so two sources can be unioned instead of joined. Each row yields at most one pair per lag, and the only
    shuffle is by ``key``.
    """
    return (
        series.withColumn(
            "_nearby", collect_window_values(value_col, lags[0], lags[-1], key)
        )
        .filter(condition)
        .select(*series.columns, F.explode("_nearby").alias("_point"))
        .withColumns(
            {
                "lag_days": F.datediff("_point.day", DATE_COLUMN),
                "lagged_value": F.col("_point.value"),
            }
        )
        .drop("_point")
    )


def forward_fill_days(series: DataFrame, key: str) -> DataFrame:
    """Forward-fill missing days between observations, adding ``is_observed`` to flag the original rows."""
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(DATE_COLUMN).over(date_ordered_window(key)), 1), DATE_COLUMN
    )
    return (
        series.withColumn("_last", fill_end_date)
        .withColumn(
            "_day",
            F.explode(F.sequence(F.unix_date(DATE_COLUMN), F.unix_date("_last"))),
        )
        .withColumns(
            {
                "is_observed": F.col("_day") == F.unix_date(DATE_COLUMN),
                DATE_COLUMN: F.date_from_unix_date("_day"),
            }
        )
        .drop("_last", "_day")
    )
