"""Shared training utilities for the small classifiers: bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int, keys: list[str]) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``keys``, so the result is independent of partitioning.

    Rows are prefiltered to slightly more than the limit to keep the final sort small.
    """
    hash_score = F.pmod(F.xxhash64(*keys), F.lit(1 << 53)) / (1 << 53)
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_score < fraction).orderBy(hash_score, *df.columns).limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and intercept.

    The penalty applies to standardized features. Uses Newton's method, halving each step until the
    loss decreases. Empty input returns all zeros.
    """
    if not len(y):
        return np.zeros(x.shape[1]), 0.0
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    design = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    penalties = np.append(np.full(x.shape[1], penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - y * logits).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, design.T @ (probs - y) + penalties * weights)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))
