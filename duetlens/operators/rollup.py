"""Hierarchical subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column], depth_col: str
) -> DataFrame:
    """Roll up by ``keys``, storing each row's number of grouping keys in ``depth_col``.

    Spark's ``rollup`` omits the grand total for empty input. An all-null placeholder row is added to force it and
    is excluded from the other levels, so ``measures`` must ignore nulls: count a column, not ``*``.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_is_real")
    )
    padded = df.withColumn("_is_real", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    return (
        padded.rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias(depth_col),
            F.max("_is_real").alias("_is_real"),
            *measures,
        )
        .filter(F.col("_is_real") | (F.col(depth_col) == 0))
        .drop("_is_real")
    )
