"""Pairings that share videos, and whose engagement metrics are therefore not independent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.components import connected_components
from duetlens.operators.joins import null_safe_join
from duetlens.operators.overlap import set_overlaps
from duetlens.plans.catalog import entries


def compute_pairing_overlaps(pairings: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the video sets of any two pairings that share a video."""
    return set_overlaps(
        _get_valid_video_links(pairings), "pairing_id", "video_id"
    ).select(
        F.col("a").alias("pairing_a"),
        F.col("b").alias("pairing_b"),
        F.col("shared").alias("shared_videos"),
        F.col("size_a").alias("videos_a"),
        F.col("size_b").alias("videos_b"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def find_pairing_components(pairings: DataFrame) -> DataFrame:
    """Assign each pairing to its connected component in the shared-video graph, keyed by the minimum pairing id.

    Each of a video's pairings gets an edge to that video's minimum pairing id (its anchor). This yields the same
    components as connecting them pairwise, with only one edge per link.
    """
    links = _get_valid_video_links(pairings)
    anchors = links.groupBy("video_id").agg(F.min("pairing_id").alias("anchor"))
    components = connected_components(
        null_safe_join(links, anchors, ["video_id"]).select("pairing_id", "anchor")
    )

    # Count each video only at its anchor, so summing over a group's members gives its distinct video count.
    anchor_counts = anchors.groupBy(F.col("anchor").alias("pairing_id")).agg(
        F.count("*").alias("anchored")
    )
    members = (
        pairings.filter(all_not_null("pairing_id"))
        .select("pairing_id")
        .distinct()
        .join(components.withColumnRenamed("node", "pairing_id"), "pairing_id", "left")
        .select("pairing_id", F.coalesce("component", "pairing_id").alias("group_id"))
    )
    group_counts = (
        members.join(anchor_counts, "pairing_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_pairings"),
            null_to_zero(F.sum("anchored")).alias("group_videos"),
        )
    )
    return null_safe_join(members, group_counts, ["group_id"])


def _get_valid_video_links(pairings: DataFrame) -> DataFrame:
    """Return the links with a non-empty video id. Empty ids are data entry errors, not shared videos."""
    return entries.get_video_links(pairings).filter(F.col("video_id") != "")
