"""Skew-tolerant joins. No broadcast hints are used, so Spark broadcasts a side only if it considers it small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    A null-safe join also gives each side its own shuffle, which adaptive query execution (AQE) needs to split a
    skewed key across tasks. AQE skips this optimization if the other side reuses an aggregate's partitioning.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`null_safe_join`, except that keys containing a null never match."""
    return null_safe_join(df, lookup.filter(all_not_null(*keys)), keys, how)


def asof_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before its ``time_col``.

    ``history`` must have at most one row per key and time. Both sides are unioned and sorted per key, which
    avoids a range join. The rows per key should be bounded, as they are in a daily series.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, time_col)
    ]
    versions = history.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, F.struct(*value_cols).alias("_known")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, F.col("_known").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(versions, allowMissingColumns=True)
        .withColumn("_match", F.last("_known", ignorenulls=True).over(running_window))
        .filter(F.col("_known").isNull())
        .select(*df.columns, "_match.*")
    )
