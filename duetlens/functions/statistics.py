"""Aggregates and ratios that return null on degenerate input instead of raising or producing NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column | str) -> Column:
    """Return true if the group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates introduces floating-point error on a constant series.
    """
    return F.min(value) < F.max(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of the group's non-null pairs, or null if either column is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clamp(coefficient, -1.0, 1.0))


def ratio_if_positive(numerator: str, denominator: str, above: float = 0.0) -> Column:
    """Return the ratio if the denominator exceeds ``above``, otherwise null."""
    return F.when(F.col(denominator) > above, F.try_divide(numerator, denominator))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the value over the rows that match the condition, returning 0 if there are none."""
    return null_to_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def log_gain(gain: Column) -> Column:
    """Return ln(1 + gain) with negative gains clamped to 0, for modelling heavy-tailed gains."""
    return F.log1p(F.when(gain < 0, 0.0).otherwise(gain))


def array_median(values: Column | str) -> Column:
    """Return the exact median of a short array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
