"""Search interest fact table.

Each score is normalized to the peak of its own request, so scores for different keywords or countries are
never added, averaged or subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens import tables
from duetlens.functions.predicates import all_not_null
from duetlens.operators.latest import latest_per_key
from duetlens.operators.series import diff_from_previous, date_ordered_window
from duetlens.plans.models import silver
from duetlens.settings import HOME_COUNTRY


def get_country_scores(bronze: DataFrame) -> DataFrame:
    """Return one score per pairing, day and country, using the most recently ingested keyword."""
    key_columns = ("snapshot_date", "pairing_id", "country")
    valid_scores = silver.INTEREST.latest(bronze).filter(
        all_not_null(*key_columns, "interest_score")
    )
    return latest_per_key(valid_scores, key_columns, ["ingested_at", "keyword"])


def get_daily_scores(bronze: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return one score per pairing and day for ``country``. Days without a score are omitted."""
    return get_country_scores(bronze.filter(F.col("country") == country)).drop(
        "country", "ingested_at"
    )


def build_search_interest(bronze: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Build the search interest fact table directly from bronze."""
    return with_delta(get_daily_scores(bronze, country))


def with_delta(scores: DataFrame) -> DataFrame:
    """Add the delta from the previous score to :func:`get_daily_scores` output, or null if the keyword changed."""
    pairing_window = date_ordered_window("pairing_id")
    is_same_keyword = F.col("keyword") == F.lag("keyword").over(pairing_window)
    delta = F.when(
        is_same_keyword, diff_from_previous("interest_score", pairing_window)
    )
    return scores.withColumn("interest_delta", delta)


def get_latest_rows(bronze: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently ingested raw rows, including duplicates. Each task keeps only its top ``limit``."""
    tie_breakers = [
        column
        for column in tables.BRONZE_SEARCH_INTEREST.columns
        if column != "ingested_at"
    ]
    return bronze.orderBy(
        *map(F.desc_nulls_last, ["ingested_at", *tie_breakers])
    ).limit(limit)
