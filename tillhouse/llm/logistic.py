"""Logistic regression on a bounded sample of sparse rows, calibrated with Platt scaling."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 40


class SparseRows(NamedTuple):
    """A sparse matrix with entries stored in row-major order. Every row must have at least one entry."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def subset(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.columns[entry_mask], self.values[entry_mask]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights.astype(self.values.dtype)[self.columns] * self.values
        return np.add.reduceat(
            products, np.cumsum(self.sizes) - self.sizes, dtype=np.float64
        )

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        products = (
            np.repeat(row_weights.astype(self.values.dtype), self.sizes) * self.values
        )
        return np.bincount(self.columns, products, num_columns)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, num_features: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise mean log loss plus an L2 penalty on the weights."""

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features.dot(weights) + params[-1]
        errors = (sigmoid(margins) - targets) / len(targets)
        loss = (
            np.mean(np.logaddexp(0, margins) - targets * margins)
            + l2_penalty * (weights @ weights) / 2
        )
        return loss, np.append(
            features.column_sums(errors, num_features) + l2_penalty * weights,
            errors.sum(),
        )

    fitted_params = _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(num_features + 1)
    )
    return fitted_params[:-1], float(fitted_params[-1])


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities (Platt, 1999)."""
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = SparseRows(
        np.ones(len(margins), int), np.zeros(len(margins), int), margins
    )
    (slope,), intercept = fit_logistic(features, targets, 1, 0.0)
    return float(slope), intercept


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
            if np.abs(step).max() < 1e-9:
                return params
        if step @ (trial[1] - gradient) <= 1e-12:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        direction = direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction
