"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def wall_clock_sql(timestamp_col: str, time_zone: str) -> str:
    """Return a SQL expression that converts ``timestamp_col`` to wall-clock time in ``time_zone``.

    A cast to ``timestamp_ntz`` would use the session time zone and be ambiguous during the repeated
    daylight saving hour, so the UTC value is computed as an offset from the epoch instead.
    """
    utc_sql = f"timestampadd(MICROSECOND, unix_micros({timestamp_col}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{time_zone}', {utc_sql})"


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the calendar year of that week's Thursday."""
    return F.year(F.date_add(week_start(date_col), 3))
