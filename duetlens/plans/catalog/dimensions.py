"""Dimension tables of the star schema, and the bridge table between pairings and videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.operators.joins import lookup_join
from duetlens.plans.catalog import entries


def build_label_dimension(labels: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return one row per catalog label, with its current pairing count."""
    pairing_counts = (
        entries.get_current_pairings(pairings)
        .groupBy("label_id")
        .agg(
            F.count("*").alias("pairing_count"),
            F.count_if(F.col("genre") == "GL").alias("gl_pairing_count"),
        )
    )
    return (
        entries.get_current_labels(labels)
        .join(pairing_counts, "label_id", "left")
        .fillna({"pairing_count": 0, "gl_pairing_count": 0})
        .select(tables.DIM_LABEL.columns)
    )


def build_pairing_dimension(pairings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest entry for each pairing, with its label and its video count across all entries."""
    video_counts = (
        entries.get_video_links(pairings)
        .groupBy("pairing_id")
        .agg(F.count("*").alias("video_count"))
    )
    with_counts = (
        entries.get_current_pairings(pairings)
        .join(video_counts, "pairing_id", "left")
        .fillna({"video_count": 0})
    )
    return (
        lookup_join(with_counts, entries.get_current_labels(labels), ["label_id"])
        .withColumn("keyword", entries.search_keyword())
        .select(tables.DIM_PAIRING.columns)
    )


def build_video_bridge(pairings: DataFrame) -> DataFrame:
    """Return one row per pairing and video, weighted so that each video's weights sum to 1."""
    links = entries.get_video_links(pairings)
    share_counts = links.groupBy("video_id").agg(F.count("*").alias("share_count"))
    return lookup_join(links, share_counts, ["video_id"]).withColumn(
        "weight", 1 / F.col("share_count")
    )
