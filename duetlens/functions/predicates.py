"""Predicates with explicit null handling."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def any_blank(*columns: str) -> Column:
    """Return true if any column is null, empty or only spaces."""
    return reduce(
        operator.or_,
        (F.coalesce(F.trim(column), F.lit("")) == "" for column in columns),
    )


def classify_change(before: Column, after: Column) -> Column:
    """Return a row's change type from its before and after structs. A null struct means the row is absent."""
    return (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before.eqNullSafe(after), "kept")
        .otherwise("replaced")
    )
