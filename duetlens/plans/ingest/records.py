"""Parse, validate and reconcile the JSON lines that the primary and backup writers produce for the bronze load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions import strict_json
from duetlens.functions.predicates import all_not_null
from duetlens.operators.joins import null_safe_join
from duetlens.plans.models import silver
from duetlens.sources.scratch import materialize
from duetlens.tables import Table

# Parsers for the types that arrive as text. All other fields must be JSON strings and pass through unchanged.
_PARSERS_BY_TYPE = {
    "date": strict_json.date_or_null,
    "bigint": strict_json.integer_or_null,
    "timestamp": strict_json.instant_or_null,
}


def decode(records: DataFrame, table: Table = tables.BRONZE_ENGAGEMENT) -> DataFrame:
    """Parse each line into the table's schema and add ``fault``, null for valid lines. Missing fields become null."""
    parsers = {
        field: _PARSERS_BY_TYPE[dtype]
        for field, dtype in table.types.items()
        if dtype in _PARSERS_BY_TYPE
    }
    payload_schema = ", ".join(
        f"{field} {'string' if field in parsers else 'variant'}"
        for field in table.columns
    )

    def parse_field(field: str) -> Column:
        raw = F.col("payload")[field]
        return parsers[field](raw) if field in parsers else raw.cast("string")

    def is_invalid(field: str) -> Column:
        raw = F.col("payload")[field]
        return (
            raw.isNotNull() & F.col(field).isNull()
            if field in parsers
            else ~strict_json.is_text(raw)
        )

    fault = F.coalesce(
        F.when(F.col("payload").isNull(), "unreadable_line"),
        *(F.when(is_invalid(field), f"bad_{field}") for field in table.columns),
    )
    return (
        records.withColumn(
            "payload", strict_json.parse_object("payload", payload_schema)
        )
        .withColumns({field: parse_field(field) for field in table.columns})
        .withColumn("fault", fault)
        .drop("payload")
    )


def get_invalid_lines(decoded: DataFrame) -> DataFrame:
    """Return the invalid lines that cause a load to be rejected."""
    return decoded.filter(all_not_null("fault")).select(
        "load_id", "line_no", "writer", "fault"
    )


def get_accepted_lines(decoded: DataFrame) -> DataFrame:
    """Return all lines, including duplicates, from loads with no invalid lines."""
    # Materialize so that Spark knows how small this side is before it plans the join.
    rejected_loads = materialize(
        get_invalid_lines(decoded).select("load_id").distinct()
    )
    return null_safe_join(decoded, rejected_loads, ["load_id"], "left_anti").drop(
        "fault"
    )


def reconcile_writers(lines: DataFrame) -> DataFrame:
    """Count, per day, the snapshots delivered by only one writer and those whose counters differ between writers."""

    def get_latest_record(writer: str) -> Column:
        return F.max(
            F.when(F.col("writer") == writer, F.struct(*silver.ENGAGEMENT.precedence))
        ).alias(writer)

    def get_counters(writer: str) -> Column:
        return F.array(*(F.col(writer)[counter] for counter in silver.COUNTERS))

    in_both = all_not_null("primary", "backup")
    return (
        lines.filter(F.col("writer").isin("primary", "backup"))
        .groupBy(*silver.ENGAGEMENT.key)
        .agg(
            F.count("*").alias("rows"),
            get_latest_record("primary"),
            get_latest_record("backup"),
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.count_if(F.col("backup").isNull()).alias("primary_only"),
            F.count_if(F.col("primary").isNull()).alias("backup_only"),
            F.count_if(in_both).alias("in_both"),
            F.count_if(
                in_both & (get_counters("primary") != get_counters("backup"))
            ).alias("differing"),
        )
    )
