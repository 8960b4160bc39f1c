"""Logistic regression on sparse term features and a few dense features, for a sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from duetlens.llm.batches import RaggedArray

# Feature selection thresholds: a term's minimum odds ratio for the positive class and minimum G statistic
# (p = 0.0001). Significance alone would select every word of a language in which the class is more common.
_MIN_ODDS_RATIO = 8.0
_MIN_EVIDENCE = 15.0
_L2_PENALTY = 0.1
_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 50


@dataclass(frozen=True)
class LogisticModel:
    term_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def predict(self, terms: RaggedArray, dense_features: np.ndarray) -> np.ndarray:
        rows, term_ids = _find_term_occurrences(terms, self.term_weights != 0)
        term_scores = np.bincount(
            rows, self.term_weights[term_ids], len(dense_features)
        )
        return _sigmoid(
            term_scores + dense_features @ self.input_weights + self.intercept
        )


def fit_logistic(
    terms: RaggedArray,
    n_terms: int,
    dense_features: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> LogisticModel:
    """Fit an L2-regularized model on the training rows. Only terms that predict the positive class get a weight.

    Weights on common words would accumulate over a long text, causing a false positive or masking its few bad words.
    """
    term_weights = np.zeros(n_terms)
    n_dense = dense_features.shape[1] + 1
    if len(np.unique(is_positive[train_mask])) < 2:
        return LogisticModel(
            term_weights,
            np.zeros(n_dense - 1),
            np.inf if is_positive[train_mask].any() else -np.inf,
        )
    is_selected = _select_predictive_terms(terms, n_terms, is_positive, train_mask)
    rows, term_ids = _find_term_occurrences(terms, is_selected)
    columns = (np.cumsum(is_selected) - 1)[term_ids]
    n_columns = int(is_selected.sum())
    dense_matrix = np.column_stack([dense_features, np.ones(len(dense_features))])

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, weights[columns], len(dense_matrix))
            + dense_matrix @ weights[n_columns:]
        )

    def multiply_by_transpose(row_values: np.ndarray) -> np.ndarray:
        row_values = row_values * train_mask
        return np.append(
            np.bincount(columns, row_values[rows], n_columns), row_values @ dense_matrix
        )

    def compute_loss(weights: np.ndarray) -> float:
        row_losses = np.logaddexp(
            0, np.where(is_positive, -1, 1) * compute_logits(weights)
        )
        return row_losses @ train_mask + _L2_PENALTY / 2 * weights @ weights

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = _sigmoid(compute_logits(weights))
        gradient = multiply_by_transpose(probs - is_positive) + _L2_PENALTY * weights
        curvature = probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda vector: multiply_by_transpose(curvature * compute_logits(vector))
            + _L2_PENALTY * vector,
            -gradient,
        )

    weights = np.zeros(n_columns + n_dense)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    term_weights[is_selected] = weights[:n_columns]
    return LogisticModel(term_weights, weights[n_columns:-1], weights[-1])


def _find_term_occurrences(
    terms: RaggedArray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of each occurrence of the selected terms, a small fraction of all terms."""
    positions = np.flatnonzero(is_selected[terms.values])
    return (
        np.searchsorted(terms.bounds, positions, side="right") - 1,
        terms.values[positions],
    )


def _select_predictive_terms(
    terms: RaggedArray, n_terms: int, is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    def count_terms(row_mask: np.ndarray) -> np.ndarray:
        # Count in chunks, because ``bincount`` upcasts its entire input to 64 bits.
        chunks = np.array_split(terms.values[np.repeat(row_mask, terms.sizes)], 32)
        return sum(np.bincount(chunk, minlength=n_terms) for chunk in chunks)

    positive_counts = count_terms(train_mask & is_positive)
    negative_counts = count_terms(train_mask & ~is_positive)
    base_rate = is_positive[train_mask].mean()
    rate = np.clip(
        positive_counts / np.maximum(positive_counts + negative_counts, 1),
        1e-9,
        1 - 1e-9,
    )
    g_statistic = 2 * (
        positive_counts * np.log(rate / base_rate)
        + negative_counts * np.log((1 - rate) / (1 - base_rate))
    )
    odds_ratio = rate / (1 - rate) * (1 - base_rate) / base_rate
    return (odds_ratio >= _MIN_ODDS_RATIO) & (g_statistic >= _MIN_EVIDENCE)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, given only the matrix-vector product ``matvec``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= 1e-6 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
