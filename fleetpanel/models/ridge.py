"""Ridge regression from Gram matrices.

A Gram matrix here is ``Z'Z``, where ``Z = [1, features, target]``. Gram matrices are additive over
disjoint sets of rows, so one pass over the data is enough to compute each fold's training
statistics and standardization, the fit for every penalty, and each fit's validation error.
"""

from collections.abc import Sequence

import numpy as np

PENALTIES = (1e-6, 1e-4, 1e-3, 1e-2, 0.1, 1.0, 10.0)
DEFAULT_PENALTY = 1e-2


def gram_matrix(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(target)), features, target])
    return augmented.T @ augmented


def fit(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Fit on standardized features and return the intercept and weights in the original units."""
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    variance = np.diag(covariance)[:-1]
    active_idx = np.flatnonzero(variance > 1e-10 * np.diag(second_moments)[:-1])
    scale = np.sqrt(variance[active_idx])
    correlation = covariance[np.ix_(active_idx, active_idx)] / np.outer(scale, scale)
    regularized = correlation + penalty * np.eye(len(active_idx))
    weights = np.zeros(len(variance))
    weights[active_idx] = (
        np.linalg.solve(regularized, covariance[active_idx, -1] / scale) / scale
    )
    return np.r_[means[-1] - weights @ means[:-1], weights]


def squared_error(weights: np.ndarray, gram: np.ndarray) -> float:
    residual_coefs = np.r_[weights, -1.0]
    return float(residual_coefs @ gram @ residual_coefs)


def select_and_fit(
    train_gram: np.ndarray, val_gram: np.ndarray, penalties: Sequence[float] = PENALTIES
) -> np.ndarray | None:
    """Select the penalty with the lowest validation error, then refit on all rows.

    Returns None if the training and validation sets are both empty.
    """
    if not train_gram[0, 0] and not val_gram[0, 0]:
        return None
    penalty = DEFAULT_PENALTY
    if train_gram[0, 0] and val_gram[0, 0]:
        penalty = min(
            penalties,
            key=lambda candidate: squared_error(fit(train_gram, candidate), val_gram),
        )
    return fit(train_gram + val_gram, penalty)
