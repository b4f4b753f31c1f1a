"""A changepoint trend with weekly, yearly and holiday effects (Taylor and Letham, 2018).

The model is ``y = trend * (1 + weekly + yearly + holiday)``, fitted by least squares. The trend is
continuous and piecewise linear. Changepoints are added, moved and removed stepwise, and each must
reduce the squared error by more than noise would, so most candidates get exactly zero weight.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from fleetpanel.functions.dates import DAYS_PER_YEAR

YEARLY_HARMONICS = 10

# Maximum number of candidate changepoints, evenly spaced over this leading fraction of the rows.
MAX_BENDS, BEND_RANGE = 25, 0.8

# Short histories get one candidate per this many rows, after reserving rows for seasonal terms.
_ROWS_PER_BEND, _SEASON_ROWS = 4, 60

# Prior scales for seasonal effects and for slope changes (in mean levels per history length).
# They break ties between fits that the data cannot distinguish.
_LARGE_EFFECT, _LARGE_BEND = 0.5, 3.0

# Minimum noise as a fraction of the level. Without it, a very smooth history would get so many
# changepoints that its trend could absorb the yearly seasonality.
_NOISE_FLOOR = 0.005


class Decomposition(NamedTuple):
    """Daily model components. ``slope_change`` is the change in the trend's daily slope that day."""

    trend: np.ndarray
    slope_change: np.ndarray
    weekly: np.ndarray
    yearly: np.ndarray
    holiday: np.ndarray


def yearly_fourier_terms(day: np.ndarray) -> np.ndarray:
    angles = np.outer(day, np.arange(1, YEARLY_HARMONICS + 1)) * (
        2 * math.pi / DAYS_PER_YEAR
    )
    return np.hstack([np.sin(angles), np.cos(angles)])


class _ModelState:
    """The model evaluated at given weights. The first ``n_lines`` of ``terms`` form the trend."""

    def __init__(
        self,
        y: np.ndarray,
        terms: np.ndarray,
        n_lines: int,
        ridge: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self._terms = terms
        self._n_lines = n_lines
        self._ridge = ridge
        self.weights = weights
        self.trend = weights[:n_lines] @ terms[:n_lines]
        self.factor = 1 + weights[n_lines:] @ terms[n_lines:]
        self.errors = y - self.trend * self.factor
        self.loss = self.errors @ self.errors + ridge @ np.square(weights)

    def linearized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gauss-Newton Hessian and the negative gradient of the loss, both halved."""
        jacobian = np.empty_like(self._terms)
        n_lines = self._n_lines
        np.multiply(self._terms[:n_lines], self.factor, out=jacobian[:n_lines])
        np.multiply(self._terms[n_lines:], self.trend, out=jacobian[n_lines:])
        hessian = jacobian @ jacobian.T
        hessian.flat[:: len(jacobian) + 1] += self._ridge + 1e-9
        return hessian, jacobian @ self.errors - self._ridge * self.weights


class _MultiplicativeModel:
    """Least squares for ``y = (lines @ a) * (1 + seasons @ b)``, with a small ridge penalty."""

    def __init__(self, y: np.ndarray, lines: np.ndarray, seasons: np.ndarray) -> None:
        self.y = y
        self.seasons = seasons
        self.n_lines = lines.shape[1]
        self._terms = np.ascontiguousarray(np.hstack([lines, seasons]).T)
        self.level = np.eye(len(self._terms))[0]
        additive = np.hstack([lines[:, :2], seasons])
        weights, _, rank, _ = np.linalg.lstsq(additive, y)
        self.expect(
            (np.square(y - additive @ weights).sum() + y.var()) / (len(y) - rank + 1)
        )

    def expect(self, noise_variance: float) -> None:
        """Set the ridge penalty for the given noise variance and clear the cached fits."""
        prior_scales = np.full(len(self.level), np.inf)
        prior_scales[2 : self.n_lines], prior_scales[self.n_lines :] = (
            _LARGE_BEND,
            _LARGE_EFFECT,
        )
        self.ridge, self._fits = (
            noise_variance + _NOISE_FLOOR**2
        ) / prior_scales**2, {}

    def at(self, weights: np.ndarray) -> _ModelState:
        return _ModelState(self.y, self._terms, self.n_lines, self.ridge, weights)

    def fitted(self, initial_weights: np.ndarray, is_used: np.ndarray) -> np.ndarray:
        """Fit the weights of the used terms. Cached, as the changepoint search repeats many fits."""
        cache_key = initial_weights.tobytes(), is_used.tobytes()
        if cache_key not in self._fits:
            self._fits[cache_key] = np.zeros(len(initial_weights))
            self._fits[cache_key][is_used] = self._descend(initial_weights, is_used)
        return self._fits[cache_key]

    def _descend(self, initial_weights: np.ndarray, is_used: np.ndarray) -> np.ndarray:
        state_args = (
            self.y,
            self._terms[is_used],
            is_used[: self.n_lines].sum(),
            self.ridge[is_used],
        )
        state = _ModelState(*state_args, initial_weights[is_used])
        for _ in range(50):
            step = np.linalg.solve(*state.linearized())
            step_size = np.abs(step).max()
            candidate = _ModelState(*state_args, state.weights + step)
            while step_size > 1e-8 and candidate.loss > state.loss:
                step_size, step = step_size / 2, step / 2
                candidate = _ModelState(*state_args, state.weights + step)
            state = candidate
            if step_size < 1e-7:
                break
        return state.weights

    def worths(
        self, weights: np.ndarray, is_used: np.ndarray, term_sets: np.ndarray
    ) -> np.ndarray:
        """Estimate the loss reduction from adding each set of unused terms and refitting."""
        hessian, neg_gradient = self.at(weights).linearized()
        used_rows = hessian[is_used]
        schur_complement = hessian - used_rows.T @ np.linalg.solve(
            used_rows[:, is_used], used_rows
        )
        steps = np.linalg.solve(
            schur_complement[term_sets[..., None], term_sets[:, None]],
            neg_gradient[term_sets, None],
        )
        return (steps[..., 0] * neg_gradient[term_sets]).sum(axis=1)


class _FitResult(NamedTuple):
    cost: float
    weights: np.ndarray
    is_used: np.ndarray


def _neighboring_term_sets(
    model: _MultiplicativeModel,
    weights: np.ndarray,
    is_used: np.ndarray,
    is_changepoint: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield term masks with one changepoint removed, moved or added, sparsest first."""
    terms = np.arange(len(weights))

    def add_changepoint(mask: np.ndarray, n_candidates: int) -> Iterator[np.ndarray]:
        unused = terms[is_changepoint & ~mask]
        gains = model.worths(model.fitted(weights, mask), mask, unused[:, None])
        return (
            mask | (terms == term) for term in unused[np.argsort(-gains)[:n_candidates]]
        )

    yield from (
        reduced := [
            is_used & (terms != term) for term in terms[is_used & is_changepoint]
        ]
    )
    for mask in reduced:
        yield from add_changepoint(mask, 3)
    yield from add_changepoint(is_used, 1)


@cache
def _subsets(n: int, size: int) -> np.ndarray:
    return np.array([*combinations(range(n), size)])


def _initial_term_sets(
    model: _MultiplicativeModel, is_changepoint: np.ndarray, penalty: float
) -> Iterator[np.ndarray]:
    """Yield masks with no changepoints, then the best two or three if their gain exceeds the penalty."""
    yield ~is_changepoint
    linear_weights = model.fitted(model.level, ~is_changepoint)
    terms = np.arange(len(is_changepoint))
    for size in range(2, min(3, is_changepoint.sum()) + 1):
        term_sets = terms[is_changepoint][_subsets(is_changepoint.sum(), size)]
        gains = model.worths(linear_weights, ~is_changepoint, term_sets)
        if gains.max() > size * penalty:
            yield ~is_changepoint | np.isin(terms, term_sets[gains.argmax()])


def _fit_with_changepoint_selection(model: _MultiplicativeModel) -> np.ndarray:
    """Fit the trend and seasonal weights, selecting changepoints by penalized loss.

    The penalty per changepoint is ``2 * log(n_rows)`` times the full model's residual variance.
    Autocorrelated residuals mimic changepoints, so they increase the penalty.
    """
    terms = np.arange(len(model.level))
    is_changepoint = (terms >= 2) & (terms < model.n_lines)
    full_weights = model.fitted(model.level, terms >= 0)
    if not is_changepoint.any():
        return full_weights
    residuals = model.at(full_weights).errors
    autocorr = np.clip(
        residuals[1:] @ residuals[:-1] / (residuals @ residuals + 1e-12), 0, 0.9
    )
    noise_variance = residuals @ residuals / (len(residuals) - len(terms))
    penalty = (
        2
        * math.log(len(residuals))
        * (noise_variance * (1 + autocorr) / (1 - autocorr) + _NOISE_FLOOR**2)
    )
    model.expect(noise_variance)

    def fit_and_score(initial_weights: np.ndarray, is_used: np.ndarray) -> _FitResult:
        weights = model.fitted(initial_weights, is_used)
        return _FitResult(
            model.at(weights).loss + penalty * is_used.sum(), weights, is_used
        )

    def run_local_search(fit: _FitResult) -> _FitResult:
        for is_used in _neighboring_term_sets(
            model, fit.weights, fit.is_used, is_changepoint
        ):
            if (candidate := fit_and_score(fit.weights, is_used)).cost < fit.cost:
                return run_local_search(candidate)
        return fit

    fits = (
        run_local_search(fit_and_score(model.level, mask))
        for mask in _initial_term_sets(model, is_changepoint, penalty)
    )
    return min(fits, key=lambda fit: fit.cost).weights


def _remove_short_term_effects(
    y: np.ndarray, short_term: np.ndarray, long_term: np.ndarray
) -> np.ndarray:
    """Divide the ``short_term`` effects out of ``y`` and normalize it to a mean of 1.

    The trend's shape is fitted on the result. Otherwise the trend could absorb the yearly
    seasonality when the amplitude of weekday and holiday effects varies with the season.
    """
    design = np.hstack([short_term, long_term])
    log_y = np.log(y / y.mean())
    ridge = np.repeat([0.1, 1e-6], [short_term.shape[1], long_term.shape[1]])
    effects = np.linalg.solve(design.T @ design + np.diag(ridge), log_y @ design)
    adjusted = np.exp(log_y - short_term @ effects[: short_term.shape[1]])
    return adjusted / adjusted.mean()


def decompose(
    day: np.ndarray, dow: np.ndarray, near_holiday: np.ndarray, y: np.ndarray
) -> Decomposition:
    """Decompose a positive series indexed by increasing day numbers, which may have gaps.

    ``near_holiday`` has a column per offset from a holiday. The seven weekday effects average 0.
    """
    n_changepoints = min(MAX_BENDS, max(len(y) - _SEASON_ROWS, 0) // _ROWS_PER_BEND)
    changepoints = (
        np.linspace(0, int(BEND_RANGE * len(y)) - 1, n_changepoints + 1)
        .round()
        .astype(int)[1:]
    )
    span, scale = max(day[-1] - day[0], 1), y.mean()
    ramps = (day[:, None] - day[[0, *changepoints]]).clip(0) / span
    seasons = [np.eye(7)[dow] - 1 / 7, yearly_fourier_terms(day), near_holiday]
    trend_terms = np.column_stack([np.ones(len(y)), ramps])
    adjusted = _remove_short_term_effects(
        y, np.hstack(seasons[::2]), np.hstack([trend_terms, seasons[1]])
    )
    trend_model = _MultiplicativeModel(adjusted, trend_terms, np.hstack(seasons))
    trend_weights = _fit_with_changepoint_selection(trend_model)
    model = _MultiplicativeModel(
        y / scale, trend_model.at(trend_weights).trend[:, None], trend_model.seasons
    )
    weights = model.fitted(model.level, np.full(len(model.level), True))

    slope_change = np.zeros(len(y))
    slope_change[changepoints] += (
        trend_weights[2 : trend_model.n_lines] * weights[0] * scale / span
    )
    effects = np.split(weights[1:], [7, 7 + 2 * YEARLY_HARMONICS])
    trend = scale * model.at(weights).trend
    return Decomposition(trend, slope_change, *map(np.matmul, seasons, effects))
