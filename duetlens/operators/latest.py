"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def precedence_rank_sql(keys: Sequence[str], precedence_cols: Sequence[str]) -> str:
    """Build a SQL expression that numbers each key's rows by ``precedence_cols`` descending, nulls last.

    The key hash is the first partition column. This leaves the groups unchanged, but lets the sort resolve most
    comparisons on its fixed-width prefix instead of comparing tied dates and long string ids.
    """
    key_list = ", ".join(keys)
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in precedence_cols)
    return f"row_number() OVER (PARTITION BY hash({key_list}), {key_list} ORDER BY {order_by})"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence_cols`` for each key. Null is treated as a regular key value.

    Spark plans this as a top-1 before and after the shuffle, so a heavily duplicated key shuffles only one
    row per input split.
    """
    ranked = df.withColumn("_rank", F.expr(precedence_rank_sql(keys, precedence_cols)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")
