"""Linear quantile regression, which MLlib does not provide.

The pinball loss is smoothed with a logistic kernel so that Newton's method applies (He, Pan, Tan
and Zhou, 2023). Each iteration is one Spark pass that aggregates the gradients and Hessians for all
quantiles, along with the validation loss. Training converges in a few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import dot, double_array_literal
from fleetpanel.models.design import DesignMatrix, plain_rows
from fleetpanel.operators.moments import sum_over_batches

# Stop after this many consecutive iterations whose relative improvement in validation loss is
# below MIN_IMPROVEMENT.
EARLY_STOPPING_PATIENCE = 2
MIN_IMPROVEMENT = 1e-4

# L2 penalty on the standardized weights, plus a prior equivalent to _PRIOR_ROWS zero-effect
# pseudo-observations per feature. The prior only matters for small training sets.
_L2_PENALTY = 1e-4
_PRIOR_ROWS = 4

# Rows with large residuals contribute no curvature, so undamped Newton steps overshoot. This is
# the initial extra curvature per row, which decays while the steps keep reducing the loss.
_DAMPING = 0.1


@dataclass(frozen=True)
class Checkpoint:
    """Weights after an iteration. Each quantile has an intercept followed by one weight per feature."""

    iteration: int
    validation_loss: float
    weights: list[list[float]]


@dataclass(frozen=True)
class QuantileModel:
    """A fitted model with its three best checkpoints (best first) and its last checkpoint."""

    bands: dict[str, float]
    means: list[float]
    inverse_scales: list[float]
    best: list[Checkpoint]
    last: Checkpoint

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> QuantileModel:
        best = [Checkpoint(**checkpoint) for checkpoint in data["best"]]
        return cls(**{**data, "best": best, "last": Checkpoint(**data["last"])})

    def weights(self, quantile_name: str) -> list[float]:
        return self.best[0].weights[list(self.bands).index(quantile_name)]

    def standardize(self, features: Column) -> Column:
        """Standardize features using the training statistics, imputing nulls with the mean."""
        centred = F.zip_with(
            features,
            double_array_literal(self.means),
            lambda x, mean: F.coalesce(x - mean, F.lit(0.0)),
        )
        return F.zip_with(
            centred,
            double_array_literal(self.inverse_scales),
            lambda x, factor: x * factor,
        )

    def predict(self, standardized: Column) -> Column:
        """Predict all quantiles as an array, sorted to prevent quantile crossing."""
        predictions = [
            w[0] + dot(standardized, double_array_literal(w[1:]))
            for w in self.best[0].weights
        ]
        return F.sort_array(F.array(*predictions))

    def standardize_lines(self, features: np.ndarray) -> np.ndarray:
        """NumPy equivalent of `standardize` for an ``(n_features, n_examples)`` batch; NaN means missing."""
        centred = np.where(np.isnan(features), 0.0, features - np.c_[self.means])
        return centred * np.c_[self.inverse_scales]

    def predict_lines(self, standardized: np.ndarray) -> np.ndarray:
        """NumPy equivalent of `predict` for `standardize_lines` output. Returns one row per example.

        Terms are summed in a fixed order. A matrix product would round identical examples
        differently depending on their position in the batch.
        """
        intercepts, *weights = np.transpose(self.best[0].weights)[..., None]
        return np.sort((intercepts + sum(map(np.multiply, weights, standardized))).T)


BatchReader = Callable[[pa.RecordBatch], Iterator[DesignMatrix]]


def _sum_log_probabilities(probs: np.ndarray) -> np.ndarray:
    """Sum log probabilities per quantile. All are at least 1/2, so products of 512 cannot underflow."""
    flattened = probs.reshape(len(probs), probs[0].size)
    return np.log(
        np.multiply.reduceat(flattened, np.arange(0, flattened.shape[1], 512), axis=1)
    ).sum(1)


class _QuantileObjective:
    """Distributed aggregations over the examples that are needed to fit the model."""

    def __init__(
        self,
        examples_df: DataFrame,
        read: BatchReader,
        n_features: int,
        quantiles: Sequence[float],
    ) -> None:
        self._examples, self._read = examples_df, read
        self.quantiles = np.array(quantiles)
        self.width = n_features + 1

        def compute_moments(design: DesignMatrix) -> np.ndarray:
            filled = design.mapped(lambda x: np.where(np.isnan(x), 0.0, x))
            powers = (design.mapped(np.isfinite), filled, filled.mapped(np.square))
            sums = [power.weighted_sum(design.shares) for power in powers]
            return np.column_stack([np.full(3, design.shares.sum()), sums])

        counts, sums, sum_squares = self._summed(compute_moments, (3, self.width))
        self.n_rows = max(counts[0], 1.0)
        self.means, mean_squares = (
            (total / counts.clip(1))[1:] for total in (sums, sum_squares)
        )
        variance = mean_squares - self.means**2
        has_variance = variance > 1e-10 * mean_squares
        self.inverse_scales = has_variance / np.sqrt(
            np.where(has_variance, variance, 1.0)
        )
        l2_strength = _L2_PENALTY + _PRIOR_ROWS * n_features / self.n_rows
        self.penalty = np.r_[1e-12, np.full(n_features, l2_strength)]

    def _summed(
        self, statistic: Callable[[DesignMatrix], np.ndarray], shape: tuple
    ) -> np.ndarray:
        read = self._read
        return sum_over_batches(
            self._examples, lambda batch: sum(map(statistic, read(batch))), shape
        )

    def _mean(
        self, statistic: Callable[[DesignMatrix], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum a statistic over the standardized examples and divide by the training label count."""
        scaling = self.means, self.inverse_scales
        total = self._summed(
            lambda design: statistic(design.standardized(*scaling)), shape
        )
        return total / self.n_rows

    def least_squares(self) -> tuple[np.ndarray, float, np.ndarray]:
        """Return the ridge weights, residual standard deviation and feature second-moment matrix."""

        def compute_gram(design: DesignMatrix) -> np.ndarray:
            weighted_y = design.shares * design.labels[:, None]
            xty = design.weighted_sum(weighted_y)
            yty = design.labels @ weighted_y.sum(axis=1)
            xtx = design.weighted_gram(design.shares)
            return np.block([[xtx, xty[:, None]], [xty, yty]])

        moments = self._mean(compute_gram, (self.width + 1,) * 2)
        weights = np.linalg.solve(
            moments[:-1, :-1] + np.diag(self.penalty), moments[:-1, -1]
        )
        residual_coefs = np.r_[weights, -1.0]
        return (
            weights,
            math.sqrt(max(residual_coefs @ moments @ residual_coefs, 1e-12)),
            moments[:-1, :-1],
        )

    def validation_loss(self, weights: np.ndarray) -> float:
        """Compute only the validation loss of `evaluate`, or NaN if there are no validation rows."""
        quantiles = self.quantiles[:, None, None]
        scaling = (self.means, self.inverse_scales)

        def compute_partial_sums(design: DesignMatrix) -> np.ndarray:
            if not design.is_validation:
                return np.zeros(2)
            errors = design.standardized(*scaling).errors(weights)
            label_losses = (np.abs(errors) / 2 + (quantiles - 0.5) * errors).mean(
                (0, 2)
            )
            return np.array([label_losses.sum(), len(label_losses)])

        total, n_labels = self._summed(compute_partial_sums, (2,))
        return float(total / n_labels) if n_labels else math.nan

    def evaluate(self, weights: np.ndarray, bandwidth: float) -> tuple:
        """Return the mean smoothed loss, gradient and Hessian per quantile, and the validation loss.

        Falls back to the training pinball loss if there are no validation rows.
        """
        quantiles, width = self.quantiles, self.width
        shape = (len(quantiles), 4 + width + width * width)

        def compute_partial_sums(design: DesignMatrix) -> np.ndarray:
            sums = np.zeros(shape)
            errors = design.errors(weights)
            abs_errors = np.abs(errors)
            pinball = abs_errors.sum((1, 2)) / 2 + (quantiles - 0.5) * errors.sum(
                (1, 2)
            )
            if design.is_validation:
                sums[:, 2], sums[:, 3] = pinball / errors.shape[2], errors.shape[1]
                return sums
            # Smoothed probability of the residual's observed sign: sigmoid(|error| / bandwidth).
            probs = np.exp(
                np.multiply(abs_errors, -1 / bandwidth, out=abs_errors), out=abs_errors
            )
            np.divide(1, np.add(probs, 1, out=probs), out=probs)
            sums[:, 0], sums[:, 1] = (
                pinball - bandwidth * _sum_log_probabilities(probs),
                pinball,
            )
            derivative = np.copysign(probs - 0.5, errors, out=errors)
            derivative += (quantiles - 0.5)[:, None, None]
            sums[:, 4 : 4 + width] = -design.weighted_sum(derivative)
            curvature = np.multiply(probs, 1 - probs, out=probs)
            sums[:, 4 + width :] = (
                design.weighted_gram(curvature).reshape(len(sums), -1) / bandwidth
            )
            return design.share * sums

        means = self._mean(compute_partial_sums, shape)
        smoothed_loss, train_pinball, val_pinball, val_ratio = means[:, :4].T
        val_loss = (val_pinball / val_ratio if val_ratio[0] else train_pinball).mean()
        hessian = means[:, 4 + width :].reshape(-1, width, width)
        return smoothed_loss, means[:, 4 : 4 + width], hessian, float(val_loss)


def fit_quantiles(
    examples_df: DataFrame,
    n_features: int,
    quantiles: Mapping[str, float],
    max_iterations: int = 1000,
    read: BatchReader = plain_rows,
) -> QuantileModel:
    """Fit a linear model per quantile to ``label`` from the ``features`` array, which may contain nulls.

    Rows flagged ``is_validation`` are used only for early stopping and checkpoint selection.
    ``examples_df`` is scanned once per iteration, so it should be materialized. With no training
    rows, every quantile predicts 0. Pass a custom ``read`` function for other example formats.
    """
    if max_iterations < 1:
        raise ValueError("Training needs at least one iteration")
    if read is plain_rows:
        examples_df = examples_df.select("features", "label", "is_validation")
    objective = _QuantileObjective(
        examples_df, read, n_features, list(quantiles.values())
    )
    initial_weights, residual_std, moments = objective.least_squares()
    weights = np.tile(initial_weights, (len(quantiles), 1))
    weights[:, 0] += [
        residual_std * NormalDist().inv_cdf(q) for q in quantiles.values()
    ]
    bandwidth = residual_std * np.clip(
        0.5 * (objective.width / objective.n_rows) ** 0.4, 0.05, 0.5
    )
    penalty = objective.penalty / residual_std

    accepted_weights = weights.copy()
    best_loss = np.full(len(quantiles), np.inf)
    damping = np.full(len(quantiles), _DAMPING / residual_std)
    checkpoints = []
    threshold = math.inf
    n_stalled = 0
    while len(checkpoints) < max_iterations and n_stalled < EARLY_STOPPING_PATIENCE:
        # An iteration that triggers early stopping takes no step, so skip computing derivatives.
        if (
            n_stalled + 1 == EARLY_STOPPING_PATIENCE
            and (final_loss := objective.validation_loss(weights)) >= threshold
        ):
            checkpoints.append(
                Checkpoint(len(checkpoints) + 1, final_loss, weights.tolist())
            )
            break
        loss, gradient, hessian, val_loss = objective.evaluate(weights, bandwidth)
        checkpoints.append(Checkpoint(len(checkpoints) + 1, val_loss, weights.tolist()))
        n_stalled = 0 if val_loss < threshold else n_stalled + 1
        threshold = min(threshold, val_loss * (1 - MIN_IMPROVEMENT))

        # Backtrack halfway for quantiles whose loss increased; take a new Newton step for the rest.
        loss = loss + 0.5 * (penalty * weights**2).sum(1)
        improved = loss <= best_loss
        accepted_weights[improved], best_loss[improved] = (
            weights[improved],
            loss[improved],
        )
        damped_hessian = hessian + damping[:, None, None] * moments + np.diag(penalty)
        damping *= np.where(improved, 0.5, 4.0)
        step = np.linalg.solve(
            damped_hessian, (gradient + penalty * weights)[..., None]
        )[..., 0]
        weights = np.where(
            improved[:, None], weights - step, (weights + accepted_weights) / 2
        )

    best = sorted(checkpoints, key=lambda checkpoint: checkpoint.validation_loss)[:3]
    scaling = objective.means.tolist(), objective.inverse_scales.tolist()
    return QuantileModel(dict(quantiles), *scaling, best, checkpoints[-1])
