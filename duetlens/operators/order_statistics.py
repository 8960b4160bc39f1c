"""Exact ranks and quantiles within groups that are too large for one task.

``rank()`` and ``percentile`` both process a whole group in one task, and two labels account for half of all rows.
These operators count rows per distinct value, then bin the values into narrow logarithmic buckets. Only the bucket
counts (fewer than 100,000 for any 64-bit values) go to a single task per group; each bucket is sorted independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join

# The width of a bucket (band) is about 0.1% of the magnitude of its values.
_BANDS_PER_E_FOLD = 1000


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 plus the number of rows in the group with a greater value, or null for a null value."""
    rank = (F.col("_size") - F.col("_through") + 1).cast("int")
    ranks = _cumulative_counts(df, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )
    return null_safe_join(df, ranks, [*keys, value_col], "left")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``mean`` and one column per quantile level over each group's non-null values.

    Level q lies at the zero-based position q * (count - 1) of the sorted values, interpolated linearly.
    """
    value = F.col(value_col).cast("double")
    tie_count = F.col("_ties")
    cumulative_count = F.col("_through")

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (cumulative_count - tie_count <= position)
                & (position < cumulative_count),
                value,
            )
        )

    def quantile(level: float) -> Column:
        position = (F.col("_size") - 1) * level
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return (
        _cumulative_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(tie_count).alias("count"),
            (F.sum(value * tie_count) / F.sum(tie_count)).alias("mean"),
            *(quantile(level).alias(name) for name, level in levels.items()),
        )
    )


def _cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count (``_ties``), cumulative count (``_through``) and group size (``_size``) per group and value."""
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count(value_col).alias("_ties"))
        .withColumn("_band", bucket)
    )

    # Start each bucket with a null-valued offset row that holds the total count of all lower buckets.
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    lower_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_ties").alias("_ties"))
        .withColumns(
            {
                "_ties": F.sum("_ties").over(lower_buckets),
                "_size": F.sum("_ties").over(all_buckets),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "_through": F.sum("_ties").over(running_window),
                "_size": F.max("_size").over(running_window),
            }
        )
        .filter(F.col(value_col).isNotNull())
    )
