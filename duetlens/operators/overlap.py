"""Pairwise set intersection sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.operators.joins import null_safe_join


def set_overlaps(
    memberships: DataFrame, set_col: str, member_col: str, block_size: int = 256
) -> DataFrame:
    """Return one row ``(a, b, shared, size_a, size_b)`` for each pair of sets, ``a < b``, that share a member.

    ``memberships`` must contain distinct, non-null ``(set_col, member_col)`` rows. Only overlapping pairs are
    generated. The sets containing a frequent member are hashed into blocks of about ``block_size``, and each pair
    of blocks is processed as a separate tile. This distributes skewed members across the cluster without a cap.
    """
    sizes = memberships.groupBy(set_col).agg(F.count("*").alias("size"))
    n_blocks = F.ceil(F.col("owners") / block_size)
    tiled = (
        null_safe_join(
            null_safe_join(
                memberships,
                _group_shared_members(memberships, set_col, member_col),
                [member_col],
            ),
            sizes,
            [set_col],
        )
        .withColumn("block", F.pmod(F.xxhash64(set_col), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
    )

    def collect_block_sets(axis: str) -> Column:
        return F.collect_list(
            F.when(
                F.col("block") == F.col(axis),
                F.struct(F.col(set_col).alias("id"), "size"),
            )
        )

    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each tile expands a few rows into many pairs, so its partition must not be coalesced by input size.
    pairs = (
        tiled.repartition(n_partitions, member_col, "row", "column")
        .groupBy(member_col, "row", "column", "weight")
        .agg(
            collect_block_sets("row").alias("down"),
            collect_block_sets("column").alias("across"),
        )
        .withColumn("x", F.explode("down"))
        .withColumn("y", F.explode("across"))
        .filter((F.col("row") != F.col("column")) | (F.col("x.id") < F.col("y.id")))
        .select(
            F.least("x", "y").alias("first"),
            F.greatest("x", "y").alias("second"),
            "weight",
        )
    )
    return (
        pairs.selectExpr(
            "first.id AS a",
            "second.id AS b",
            "first.size AS size_a",
            "second.size AS size_b",
            "*",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum("weight").alias("shared"))
        .select("a", "b", "shared", "size_a", "size_b")
    )


def _group_shared_members(
    memberships: DataFrame, set_col: str, member_col: str
) -> DataFrame:
    """Collapse members of the same two or more sets into one representative, with their count as ``weight``.

    For example, a cast that shares a thousand videos is paired only once. The sets containing each member are
    compared by a 128-bit fingerprint, which avoids collecting their ids.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), set_col)).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    return (
        memberships.groupBy(member_col)
        .agg(F.count("*").alias("owners"), *fingerprint)
        .filter(F.col("owners") > 1)
        .groupBy("owners", "half_0", "half_1")
        .agg(F.min(member_col).alias(member_col), F.count("*").alias("weight"))
        .select(member_col, "owners", "weight")
    )
