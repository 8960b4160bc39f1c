"""Reader for the engagement records that writers deliver as JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.operators.joins import null_safe_join
from duetlens.sources.scratch import materialize


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<writer>/*`` as an ``engagement_records`` table, skipping blank lines.

    Each file is one load, whose ``load_id`` is the hash of its path. Large files are read in splits: lines are
    numbered within each split, then offset by the cumulative line count of the file's earlier splits.
    """
    split_keys = ["load_id", "split_start"]
    # Materialize the generated IDs immediately, since a retry with different splits would assign different ones.
    lines = materialize(
        spark.read.text(f"{folder}/*/*").select(
            F.xxhash64("_metadata.file_path").alias("load_id"),
            F.element_at(F.split("_metadata.file_path", "/"), -2).alias("writer"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("running_id"),
            F.col("value").alias("payload"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("load_id").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("running_id").alias("last_id"))
        .select(*split_keys, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return (
        null_safe_join(lines.filter(F.trim("payload") != ""), split_offsets, split_keys)
        .withColumn("line_no", (F.col("running_id") + F.col("shift")).cast("int"))
        .select(tables.ENGAGEMENT_RECORDS.columns)
    )
