"""Not-null, uniqueness and referential integrity checks, and the suites that the warehouse runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.plans.catalog import entries
from duetlens.settings import HOME_COUNTRY


@dataclass(frozen=True)
class Layers:
    """The tables under test."""

    bronze_engagement: DataFrame
    bronze_interest: DataFrame
    silver_engagement: DataFrame
    silver_interest: DataFrame
    gold: DataFrame


@dataclass(frozen=True)
class CheckSuite:
    """Checks that run as a single query plan, so that a failing check never blocks the others.

    ``findings`` holds the suite's results. ``check_sql`` is the SQL expression for a finding's check name,
    and ``failures_sql`` is the expression for its failure count.
    """

    checks: Sequence[str]
    findings: DataFrame
    check_sql: str = "concat_ws('.', table_name, column_name)"
    failures_sql: str = "1"


def count_nulls(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, using a single table scan."""
    null_counts = (
        F.count_if(F.col(column).isNull()).alias(column) for column in columns
    )
    return _unpivot_null_counts(
        table_name, df.agg(F.count("*").alias("row_count"), *null_counts)
    )


def find_duplicate_keys(
    check_name: str, df: DataFrame, column: str, per_day: bool = False
) -> DataFrame:
    """Find duplicate values of ``column``, overall or per day. Rows with a null in the key are ignored."""
    day = F.col("snapshot_date") if per_day else F.lit(None).cast("date")
    return (
        df.filter(
            all_not_null(column, "snapshot_date") if per_day else all_not_null(column)
        )
        .groupBy(
            F.lit(check_name).alias("check_name"),
            day.alias("snapshot_date"),
            F.col(column).alias("key_value"),
        )
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def find_orphan_keys(
    table_name: str, children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Find non-null values of ``column`` missing from ``parents``. Child rows are aggregated before the join."""
    return (
        children.filter(all_not_null(column))
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("child_rows"))
        .join(
            parents.select(F.col(column).alias("key_value")).distinct(),
            "key_value",
            "left_anti",
        )
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
    )


def build_not_null_suite(
    layers: Layers, silver_counts: tuple[int, int] | None = None
) -> CheckSuite:
    """Build the not-null checks for required key columns.

    ``silver_counts`` is silver's (row count, null ``video_id`` count). Passing it avoids deduplicating bronze again.
    """
    required = {
        "bronze_engagement": (layers.bronze_engagement, ["snapshot_date", "video_id"]),
        "bronze_search_interest": (layers.bronze_interest, ["snapshot_date"]),
        "silver_engagement": (layers.silver_engagement, ["video_id"]),
        "fact_content_engagement": (layers.gold, ["pairing_id"]),
    }
    findings = {table: count_nulls(table, *check) for table, check in required.items()}
    if silver_counts:
        precomputed = layers.gold.sparkSession.range(1).select(
            *(F.lit(count).cast("long") for count in silver_counts)
        )
        findings["silver_engagement"] = _unpivot_null_counts(
            "silver_engagement", precomputed.toDF("row_count", "video_id")
        )
    check_names = [
        f"{table}.{column}"
        for table, (_, columns) in required.items()
        for column in columns
    ]
    return CheckSuite(
        check_names, _union_findings(findings.values()), failures_sql="failures"
    )


def build_unique_suite(
    layers: Layers, labels: DataFrame, pairings: DataFrame
) -> CheckSuite:
    """Build the checks for keys that downstream consumers expect to be unique."""
    checks = [
        ("label_id", labels, "label_id", False),
        ("pairing_id", pairings, "pairing_id", False),
        ("trend_keyword", pairings, "trend_keyword", False),
        ("gold_day", layers.gold, "pairing_id", True),
        (
            "interest_day",
            layers.silver_interest.filter(F.col("country") == HOME_COUNTRY),
            "pairing_id",
            True,
        ),
    ]
    return CheckSuite(
        [check[0] for check in checks],
        _union_findings(find_duplicate_keys(*check) for check in checks),
        check_sql="check_name",
    )


def build_relationship_suite(
    layers: Layers, labels: DataFrame, pairings: DataFrame
) -> CheckSuite:
    """Build the checks that referenced labels, pairings and videos exist in the catalog."""
    checks = [
        ("pairings", pairings, labels, "label_id"),
        ("bronze_engagement", layers.bronze_engagement, labels, "label_id"),
        ("bronze_engagement", layers.bronze_engagement, pairings, "pairing_id"),
        ("bronze_search_interest", layers.bronze_interest, pairings, "pairing_id"),
        (
            "bronze_engagement",
            layers.bronze_engagement,
            entries.explode_video_ids(pairings),
            "video_id",
        ),
    ]
    return CheckSuite(
        [f"{table}.{column}" for table, _, _, column in checks],
        _union_findings(find_orphan_keys(*check) for check in checks),
    )


def _unpivot_null_counts(table_name: str, counts: DataFrame) -> DataFrame:
    """Unpivot a single row of ``row_count`` and per-column null counts into one finding per column."""
    return counts.unpivot("row_count", None, "column_name", "failures").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def _union_findings(findings: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), findings)
