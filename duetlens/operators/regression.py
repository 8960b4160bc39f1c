"""Linear models returned as column expressions, so scoring runs as plain SQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    prior: Column,
    l2_penalty: float = 25.0,
) -> Column:
    """Predict ``target`` as the untrained baseline ``prior`` plus a ridge regression fitted to its residuals.

    The penalty is fixed, so the correction is 0 for empty input and approaches least squares as the data grows.
    Each task accumulates the normal equations for its own partition. Features must not be null.
    """
    inputs = [F.lit(1), *features, target - prior]
    n_cols = len(inputs)

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (np.column_stack(batch.columns) for batch in batches)
        partial_gram = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((n_cols, n_cols))
        )
        yield pa.record_batch(
            {"cell": np.arange(n_cols * n_cols), "product": partial_gram.reshape(-1)}
        )

    numeric_df = train_df.select(
        *(value.cast("double").alias(f"x{i}") for i, value in enumerate(inputs))
    )
    sums = (
        numeric_df.mapInArrow(compute_gram_matrix, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.zeros((n_cols, n_cols))
    for cell, total in sums.collect():
        gram.flat[cell] = total
    intercept, *weights = np.linalg.solve(
        gram[:-1, :-1] + l2_penalty * np.eye(n_cols - 1), gram[:-1, -1]
    )
    return prior + _weighted_sum(features, weights, float(intercept))


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Predict the probability of the boolean ``label``, or its smoothed base rate if only one class is present."""
    n_rows, n_positive = train_df.agg(F.count("*"), F.count_if(label)).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    # Regularization acts as a fixed prior on the weights, so its effect shrinks as the row count grows.
    estimator = LogisticRegression(regParam=1 / n_rows, tol=1e-4)
    model = estimator.fit(_to_training_df(train_df, features, label))
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _to_training_df(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(intercept))
