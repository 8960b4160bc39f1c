"""Derive the pollers' video requests and search keywords from the catalog.

A pairing or label may be listed more than once. Where deduplication is needed, the latest entry is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.operators.latest import latest_per_key
from duetlens.settings import REQUEST_SIZE


def get_current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest entry for each label."""
    return latest_per_key(
        labels.filter(all_not_null("label_id")), ["label_id"], ["label_position"]
    )


def get_current_pairings(pairings: DataFrame) -> DataFrame:
    """Return the latest entry for each pairing."""
    return latest_per_key(
        pairings.filter(all_not_null("pairing_id")),
        ["pairing_id"],
        ["catalog_position"],
    )


def explode_video_ids(pairings: DataFrame) -> DataFrame:
    """Explode each entry's video ids into rows without cleaning them. A null or empty array produces no rows."""
    videos = F.posexplode("video_ids").alias("video_position", "video_id")
    return pairings.select(
        "catalog_position", "pairing_id", "label_id", "genre", videos
    )


def get_video_links(pairings: DataFrame, *attributes: str) -> DataFrame:
    """Return the distinct ``(pairing_id, video_id)`` links, one row per combination of ``attributes`` values."""
    links = explode_video_ids(pairings).filter(all_not_null("pairing_id", "video_id"))
    return links.select("pairing_id", "video_id", *attributes).distinct()


def request_batches(pairings: DataFrame, batch_size: int = REQUEST_SIZE) -> DataFrame:
    """Split each entry's non-null video ids, in order, into comma-separated batches of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError("a request holds at least one id")
    batch_starts = F.sequence(F.lit(1), F.size("ids"), F.lit(batch_size))
    batches = F.transform(batch_starts, lambda start: F.slice("ids", start, batch_size))
    return (
        pairings.withColumn("ids", F.array_compact("video_ids"))
        .filter(F.size("ids") > 0)
        .select(
            "catalog_position",
            "pairing_id",
            F.posexplode(batches).alias("batch_no", "batch"),
        )
        .withColumns(
            {"id_count": F.size("batch"), "id_list": F.array_join("batch", ",")}
        )
        .drop("batch")
    )


def search_keyword() -> Column:
    """Return an entry's ``trend_keyword``, even if empty, falling back to both artists' names if it is null."""
    return F.coalesce("trend_keyword", F.concat("artist_1", F.lit(" "), "artist_2"))


def get_entry_keywords(pairings: DataFrame) -> DataFrame:
    """Return every entry with its search keyword, which is null if ``trend_keyword`` and either artist are null."""
    return pairings.select(
        "catalog_position",
        "pairing_id",
        "label_id",
        "genre",
        search_keyword().alias("keyword"),
        F.col("trend_keyword").isNull().alias("is_fallback"),
    )


def get_keyword_owner_entries(pairings: DataFrame) -> DataFrame:
    """Return the entry that each distinct keyword's score is attributed to."""
    return latest_per_key(
        get_entry_keywords(pairings).filter(all_not_null("keyword")),
        ["keyword"],
        ["catalog_position"],
    )


def build_search_plan(pairings: DataFrame) -> DataFrame:
    """Return each keyword with its owner, its queue position and the pairings displaced by the owner.

    ``displaced`` collects all of those pairings into one array for the catalog's editors. The ingest jobs use
    :func:`get_keyword_owner_entries`, which does not build this array.
    """
    owner = F.max_by(
        F.struct("pairing_id", "label_id", "genre", "is_fallback"), "catalog_position"
    )
    displaced = F.filter(
        "claimants",
        lambda pairing_id: ~pairing_id.eqNullSafe(F.col("owner.pairing_id")),
    )
    return (
        get_entry_keywords(pairings)
        .filter(all_not_null("keyword"))
        .groupBy("keyword")
        .agg(
            owner.alias("owner"),
            F.count("*").alias("entries"),
            F.min("catalog_position").alias("first_position"),
            F.collect_set("pairing_id").alias("claimants"),
        )
        .select(
            "keyword",
            "owner.*",
            "entries",
            "first_position",
            F.sort_array(displaced).alias("displaced"),
        )
    )
