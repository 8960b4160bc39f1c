"""Test whether lagged comment gains predict view gains beyond the previous day's view gain."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import varies
from duetlens.operators.series import date_ordered_window
from duetlens.settings import FOCUS_GENRE

_RESULT_SCHEMA = "label_id string, observations bigint, r2_views double, r2_with_comments double, strongest_lag_days int"


def compare_models(
    daily_gains: DataFrame,
    genre: str = FOCUS_GENRE,
    lags: int = 7,
    min_observations: int = 30,
) -> DataFrame:
    """Compare, per label, the R squared of a lag-1 view gain model without and with ``lags`` days of comment gains.

    All gains are transformed to ln(1 + gain). Spark aggregates each label to one row of sufficient statistics
    (sums and cross products), regardless of its row count, and both regressions are solved from that row.
    """
    variables = _regression_variables(lags)
    columns = [F.col(name) for name in variables]
    is_consecutive = (
        F.datediff(
            "snapshot_date",
            F.lag("snapshot_date", lags).over(date_ordered_window("pairing_id")),
        )
        == lags
    )
    moments = (
        daily_gains.withColumns({**variables, "is_unbroken": is_consecutive})
        .where(
            F.col("is_unbroken")
            & (F.col("genre") == genre)
            & all_not_null("label_id", *variables)
        )
        .groupBy("label_id")
        .agg(
            F.count("*").alias("observations"),
            F.array(*map(varies, columns)).alias("varying"),
            F.array(*map(F.sum, columns)).alias("sums"),
            F.array(
                *(F.sum(a * b) for a, b in combinations_with_replacement(columns, 2))
            ).alias("products"),
        )
    )
    return _fit_from_moments(moments.where(F.col("observations") >= min_observations))


def _regression_variables(lags: int) -> dict[str, Column]:
    """Return the target, previous view gain and lagged comment gains, in that order. Negative gains become null."""
    window = date_ordered_window("pairing_id")
    views, comments = (
        F.when(F.col(gain) >= 0, F.log1p(gain))
        for gain in ("view_gain", "comment_gain")
    )
    lagged_comments = {
        f"comments_{lag}": F.lag(comments, lag).over(window)
        for lag in range(1, lags + 1)
    }
    return {"target": views, "views_1": F.lag(views).over(window), **lagged_comments}


def _fit_from_moments(moments: DataFrame) -> DataFrame:
    def fit_label(row: tuple) -> tuple:
        has_variance = row.varying.astype(bool)
        products = np.zeros((len(has_variance), len(has_variance)))
        products[np.triu_indices(len(has_variance))] = row.products
        scatter = (
            products
            + np.triu(products, 1).T
            - np.outer(row.sums, row.sums) / row.observations
        )
        scatter *= np.outer(has_variance, has_variance)

        def fit_ols(predictors: slice) -> tuple[np.ndarray, float]:
            weights = np.linalg.lstsq(
                scatter[predictors, predictors], scatter[predictors, 0], rcond=1e-11
            )[0]
            r2 = (
                weights @ scatter[predictors, 0] / scatter[0, 0]
                if has_variance[0]
                else np.nan
            )
            return weights, np.clip(r2, 0, 1)

        _, r2_views = fit_ols(slice(1, 2))
        weights, r2_all = fit_ols(slice(1, None))
        return (
            row.label_id,
            row.observations,
            r2_views,
            max(r2_views, r2_all),
            1 + weights[1:].argmax(),
        )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([fit_label(row) for row in batch.itertuples()])

    return moments.mapInPandas(fit_batches, _RESULT_SCHEMA)
