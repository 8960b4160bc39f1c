"""Repartitioning helpers that preserve the session's configured shuffle partition count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent adaptive coalescing.

    Spark coalesces by compressed size, which underestimates steps that explode rows or hold many copies in memory.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
