"""DataFrame transformations shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join
from duetlens.operators.skipping import prefilter
from duetlens.sources.scratch import materialize


def valid_text(name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long").alias("doc_id"), valid_text())


def split_by_duplicate_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``doc_id`` may be duplicated and the rest. Only the ids are shuffled."""
    duplicate_ids_df = df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    return prefilter(df, duplicate_ids_df), prefilter(df, duplicate_ids_df, "left_anti")


def get_unresolved_buckets(
    members_df: DataFrame, components_df: DataFrame, load_per_block: int
) -> DataFrame:
    """Return the ``(bucket, node, load, ...)`` rows of buckets that still span multiple connected components.

    Each row gets its ``component`` from the ``(node, component)`` mapping and is flagged as an ``outsider`` unless
    that component has the highest load in the bucket. Only pairs containing an outsider can merge two components,
    so a large cluster of duplicates generates no internal candidate pairs. ``outer_blocks`` and ``inner_blocks``
    count the blocks of ``load_per_block`` needed for a bucket's outsiders and its other members, respectively. Loads
    are integers so that block counts are deterministic across task retries.
    """
    assigned_df = null_safe_join(
        members_df, components_df, ["node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    assigned_df = materialize(assigned_df)
    component_loads_df = assigned_df.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    unresolved_df = (
        component_loads_df.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            F.ceil((F.sum("load") - F.max("load")) / load_per_block).alias(
                "outer_blocks"
            ),
            F.ceil(F.max("load") / load_per_block).alias("inner_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    flagged_df = null_safe_join(assigned_df, unresolved_df, ["bucket"]).withColumn(
        "outsider", F.col("component") != F.col("largest")
    )
    return flagged_df.drop("largest")


def assign_block(n_blocks: Column) -> Column:
    """Hash a row's ``node`` to a block id in ``[0, n_blocks)``."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)
