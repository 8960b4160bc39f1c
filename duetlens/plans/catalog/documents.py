"""Parse catalog files into typed rows and upsert them into the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import classify_change, all_not_null
from duetlens.functions.strict_json import is_text, parse_object
from duetlens.operators.latest import latest_per_key
from duetlens.plans.catalog import entries

_TEXT_FIELDS = (
    "pairing_id",
    "label_id",
    "genre",
    "artist_1",
    "artist_2",
    "trend_keyword",
    "series",
)
_ATTRIBUTES = (*_TEXT_FIELDS[1:], "video_ids")

_PAIRING_LIST_SCHEMA = "pairings array<struct<{}, video_ids array<variant>>>".format(
    ", ".join(f"{field} variant" for field in _TEXT_FIELDS)
)
_LABEL_LIST_SCHEMA = "labels array<struct<label_id string, label_name string, has_mascot_program boolean, mascot_note string>>"


def decode(documents: DataFrame) -> DataFrame:
    """Parse each document into one row with typed ``labels`` and ``pairings`` arrays.

    ``pairings`` is null if the document is malformed: it is not a JSON object, lacks the array, or has an entry that
    violates the schema. The arrays are parsed separately so that a malformed label does not invalidate the pairings.
    """

    def matches_schema(entry: Column) -> Column:
        values = F.concat(
            F.array(*(entry[f] for f in _TEXT_FIELDS)),
            F.coalesce(entry["video_ids"], F.array()),
        )
        return entry.isNotNull() & F.forall(values, is_text)

    def cast_entry(entry: Column) -> Column:
        string_cols = (
            entry[field].cast("string").alias(field) for field in _TEXT_FIELDS
        )
        return F.struct(
            *string_cols, entry["video_ids"].cast("array<string>").alias("video_ids")
        )

    parsed = documents.select(
        "document_id",
        "saved_at",
        parse_object("body", _LABEL_LIST_SCHEMA)["labels"].alias("labels"),
        parse_object("body", _PAIRING_LIST_SCHEMA)["pairings"].alias("pairings"),
    )
    return parsed.withColumn(
        "pairings",
        F.when(
            F.forall("pairings", matches_schema), F.transform("pairings", cast_entry)
        ),
    )


def extract_pairing_entries(decoded: DataFrame) -> DataFrame:
    """Return one row per pairing entry in each valid document, with its zero-based array index."""
    exploded = F.posexplode("pairings").alias("entry_position", "entry")
    return decoded.select("*", exploded).select(
        "document_id", "entry_position", "entry.*", "saved_at"
    )


def extract_label_entries(decoded: DataFrame) -> DataFrame:
    """Return one row per label entry in each valid document, with its zero-based array index."""
    exploded = F.posexplode("labels").alias("label_position", "entry")
    return (
        decoded.filter(all_not_null("pairings"))
        .select("*", exploded)
        .select("document_id", "label_position", "entry.*")
    )


def apply_edits(pairings: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert the documents' entries into the stored pairings, returning one row per pairing with its ``outcome``.

    The most recently saved edit overwrites the entire record, even with nulls. Pairings are never deleted.
    """
    entry = F.struct(*_ATTRIBUTES)
    stored = entries.get_current_pairings(pairings).select(
        "pairing_id", entry.alias("stored")
    )
    latest_edits = latest_per_key(
        extract_pairing_entries(decoded).filter(all_not_null("pairing_id")),
        ["pairing_id"],
        ["saved_at", "document_id", "entry_position"],
    ).select("pairing_id", "document_id", entry.alias("edited"))
    outcome = classify_change(F.col("stored"), F.col("merged"))
    return (
        stored.join(latest_edits, "pairing_id", "full")
        .withColumn("merged", F.coalesce("edited", "stored"))
        .select("pairing_id", "merged.*", "document_id", outcome.alias("outcome"))
    )
