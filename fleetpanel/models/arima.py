"""Auto-ARIMA with weekly seasonality for a single series, following Hyndman and Khandakar (2008).

1. Apply a seasonal difference if seasonality is strong, then difference until the KPSS test passes.
2. Screen all orders from one Gram matrix using two-stage least squares (Hannan and Rissanen, 1982).
3. Minimize the conditional sum of squares of the top candidates and select by corrected AIC (AICc).

With z the differenced series minus a constant, the residuals are ``e = A(B) S(B) / M(B) W(B) z``.
Each factor is a daily or weekly lag polynomial with constant term 1. Pre-sample values are 0.
"""

from functools import lru_cache, reduce
from itertools import accumulate, product
from math import log, sqrt
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SEASONAL_PERIOD = 7
MAX_DAILY_ORDER = 5
MAX_WEEKLY_ORDER = 2
MAX_DIFFERENCES = 2

# Weekly seasonality is strong if it explains more than this fraction of the detrended variance.
SEASONAL_STRENGTH_THRESHOLD = 0.64

# Critical value of the KPSS level-stationarity test at the 5% significance level.
KPSS_CRITICAL_VALUE = 0.463

# Parameter layout: AR, seasonal AR, MA and seasonal MA coefficients, followed by the constant.
_STEPS = (1, SEASONAL_PERIOD) * 2
_ORDERS = (MAX_DAILY_ORDER, MAX_WEEKLY_ORDER) * 2
_FACTOR = np.repeat(range(4), _ORDERS)
_TERM = np.concatenate([np.arange(order) for order in _ORDERS])
_LAG = (_TERM + 1) * np.take(_STEPS, _FACTOR)
_MAX_LAG = MAX_DAILY_ORDER + SEASONAL_PERIOD * MAX_WEEKLY_ORDER

_ALL_ORDERS = list(product(*(range(order + 1) for order in _ORDERS)))
_ORDER_MASKS = _TERM < np.array(_ALL_ORDERS)[:, _FACTOR]
_FACTOR_MASKS = _FACTOR == np.arange(4)[:, None]

# Orders are screened in batches of equal coefficient count: (order indices, coefficient indices).
_ORDERS_BY_SIZE = [
    (indices[:, None], np.nonzero(_ORDER_MASKS[indices])[1].reshape(len(indices), -1))
    for indices in (
        np.flatnonzero(_ORDER_MASKS.sum(1) == size + 1) for size in range(len(_LAG))
    )
]

# Screening underrates models with long-memory errors, so these orders are always refined as well.
_COMMON_ORDERS = [(0, 0, 0, 0), (0, 0, 1, 0), (0, 0, 1, 1), (0, 1, 1, 1), (1, 1, 1, 1)]
_N_SCREENED = 3
_LONG_AUTOREGRESSION = 5 * SEASONAL_PERIOD + 1

# Run a few optimizer iterations on every candidate, then fully optimize only the best ones.
_TRIAL_STEPS, _N_FINALISTS = 3, 2

# Constrain inverse roots to this radius to keep residuals and forecasts from diverging.
_MAX_ROOT_RADIUS = 0.9995

_DAYS_PER_BATCH = 32


class Arima(NamedTuple):
    """The model ``z(t) = sum(ar[i - 1] z(t - i)) + sum(ma[i - 1] e(t - i)) + e(t)`` and forecast.

    z is the series after ``seasonal_d`` weekly and ``d`` daily differences, minus ``mu``.
    ``sigma2`` is the mean squared residual.
    """

    seasonal_d: int
    d: int
    mu: float
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    forecast: np.ndarray


def seasonal_strength(y: np.ndarray) -> float:
    """Return the fraction of variance around the weekly moving average explained by day of week."""
    if len(y) < 3 * SEASONAL_PERIOD:
        return 0.0
    detrended = y[SEASONAL_PERIOD // 2 : -(SEASONAL_PERIOD // 2)] - sliding_window_view(
        y, SEASONAL_PERIOD
    ).mean(axis=1)
    if _is_constant(detrended, y):
        return 0.0
    weekday = np.arange(len(detrended)) % SEASONAL_PERIOD
    weekday_means = np.bincount(weekday, detrended) / np.bincount(weekday)
    return 1 - np.var(detrended - weekday_means[weekday]) / np.var(detrended)


def kpss(values: np.ndarray) -> float:
    """Compute the KPSS level statistic (Kwiatkowski et al., 1992), large if non-stationary."""
    n, centred = len(values), values - values.mean()
    n_lags = int(3 * sqrt(n) / 13)
    autocov_terms = (
        (1 - i / (n_lags + 1)) * (centred[i:] @ centred[:-i])
        for i in range(1, n_lags + 1)
    )
    return np.square(centred.cumsum()).sum() / (
        n * (centred @ centred + 2 * sum(autocov_terms))
    )


def _is_constant(values: np.ndarray, reference: np.ndarray) -> bool:
    return np.ptp(values) <= 1e-13 * np.abs(reference).max()


def _lag_matrix(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per lag, left-padded with zeros."""
    matrix = np.zeros((len(lags), len(values)))
    for row, lag in zip(matrix, lags.tolist(), strict=True):
        row[lag:] = values[:-lag]
    return matrix


def _corrected_aic(squares: np.ndarray, n: int, n_parameters: np.ndarray) -> np.ndarray:
    """Return AICc, or infinity below three observations per parameter (including the variance)."""
    k = n_parameters + 1
    aic = n * np.log(np.maximum(squares / n, 1e-14)) + 2 * k * n / np.maximum(
        n - k - 1, 1
    )
    return np.where(n >= 3 * k, aic, np.inf)


def _select_candidate_models(z: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a coefficient mask and initial Hannan-Rissanen estimates for each candidate model."""
    lagged = _lag_matrix(z, np.arange(min(_LONG_AUTOREGRESSION, len(z) // 4 + 1)) + 1)
    residuals = (
        z
        - np.linalg.solve(lagged @ lagged.T + 1e-8 * np.eye(len(lagged)), lagged @ z)
        @ lagged
    )
    x = np.vstack(
        [-_lag_matrix(z, _LAG[_FACTOR < 2]), _lag_matrix(residuals, _LAG[_FACTOR >= 2])]
    )

    gram = x @ x.T + 1e-8 * np.eye(len(x))
    xz = x @ z
    estimates = np.zeros(_ORDER_MASKS.shape)
    for order_indices, coef_indices in _ORDERS_BY_SIZE:
        grams = gram[coef_indices[:, :, None], coef_indices[:, None]]
        estimates[order_indices, coef_indices] = np.linalg.solve(
            grams, xz[coef_indices, None]
        )[..., 0]
    scores = _corrected_aic(
        z @ z - (estimates * xz).sum(1), len(z), _ORDER_MASKS.sum(1) + 1
    )
    candidates = [
        *map(_ALL_ORDERS.index, _COMMON_ORDERS),
        *scores.argsort()[:_N_SCREENED],
    ]
    return [
        (_ORDER_MASKS[i], estimates[i])
        for i in dict.fromkeys(candidates)
        if scores[i] < np.inf or not i
    ]


def _is_stable(coefs: list[float]) -> bool:
    """Check that a factor's inverse roots lie within `_MAX_ROOT_RADIUS` (Schur-Cohn test)."""
    # By Rouché's theorem, coefficients this small guarantee stability.
    if sum(map(abs, coefs)) < _MAX_ROOT_RADIUS ** (len(coefs) + 1):
        return True
    coefs = [coef / _MAX_ROOT_RADIUS**power for power, coef in enumerate(coefs, 1)]
    while coefs:
        if abs(last := coefs.pop()) >= 1:
            return False
        coefs = [
            (a - last * b) / (1 - last**2)
            for a, b in zip(coefs, coefs[::-1], strict=True)
        ]
    return True


def _stabilize(parameters: np.ndarray) -> np.ndarray:
    """Rescale parameters in place so each factor's inverse roots lie within `_MAX_ROOT_RADIUS`."""
    for end, order in zip(accumulate(_ORDERS), _ORDERS, strict=True):
        coefs = parameters[end - order : end]
        if not _is_stable(coefs.tolist()):
            coefs *= (
                _MAX_ROOT_RADIUS / np.abs(np.roots([1, *coefs])).max()
            ) ** np.arange(1, order + 1)
    return parameters


class _Fit(NamedTuple):
    corrected_aic: float
    parameters: np.ndarray
    is_free: np.ndarray


@lru_cache
def _fft_setup(n: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the FFT size, damping weights and lag operator spectra for a series of ``n`` days."""
    fft_size = 1 << (n + 4 * _MAX_LAG).bit_length()
    decay = log(1e-8) / fft_size
    lag_spectra = np.exp(np.outer(_LAG, decay - 2j * np.pi * np.fft.rfftfreq(fft_size)))
    return fft_size, np.exp(decay * np.arange(n)), lag_spectra


class _Residuals:
    """Compute the one-step-ahead residuals of a differenced series for given parameters.

    The time-domain recursion would require a loop over days, but is a single division in the
    frequency domain. Exponential damping suppresses wraparound from the circular convolution.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        self._size, self._damping, self._shifts = _fft_setup(self.n)
        self._values, self._ones = np.fft.rfft(
            [values * self._damping, self._damping], self._size
        )

    def _by_day(self, spectra: np.ndarray) -> np.ndarray:
        return np.fft.irfft(spectra, self._size)[..., : self.n] / self._damping

    def _spectra(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        coefs = _FACTOR_MASKS * parameters[:-1]
        factors = 1 + (coefs @ self._shifts.view(float)).view(complex)
        response = factors[0] * factors[1] / (factors[2] * factors[3])
        return (
            (self._values - parameters[-1] * self._ones) * response,
            factors,
            response,
        )

    def _slopes(
        self, spectra: tuple[np.ndarray, ...], is_free: np.ndarray
    ) -> np.ndarray:
        """Compute the residuals' Jacobian for the free parameters in one batched inverse FFT."""
        residuals, factors, response = spectra
        factor_ids = _FACTOR[is_free[:-1]].tolist()
        lags = _LAG[is_free[:-1]].tolist()
        active_ids = sorted({*factor_ids})
        unlagged = self._by_day(
            np.array([*(residuals / factors[active_ids]), self._ones * response])
        )
        unlagged[sum(factor_id < 2 for factor_id in active_ids) :] *= -1
        jacobian = np.zeros((len(lags) + is_free[-1], self.n))
        for row, (factor_id, lag) in enumerate(zip(factor_ids, lags, strict=True)):
            jacobian[row, lag:] = unlagged[active_ids.index(factor_id), :-lag]
        jacobian[len(lags) :] = unlagged[-1]
        return jacobian

    def refined(
        self, start: np.ndarray, is_free: np.ndarray, max_iter: int = 60
    ) -> _Fit:
        """Minimize the residual sum of squares using the Levenberg-Marquardt algorithm."""
        best_params = _stabilize(start * is_free)
        damping = 1e-3
        jacobian = None
        spectra = self._spectra(best_params)
        residuals = self._by_day(spectra[0])
        for _ in range(max_iter if is_free.any() else 0):
            jacobian = self._slopes(spectra, is_free) if jacobian is None else jacobian
            hessian = jacobian @ jacobian.T
            trial_params = best_params.copy()
            hessian.flat[:: len(jacobian) + 1] += damping * hessian.diagonal() + 1e-12
            trial_params[is_free] -= np.linalg.solve(hessian, jacobian @ residuals)
            spectra = self._spectra(_stabilize(trial_params))
            trial_residuals = self._by_day(spectra[0])
            improvement = residuals @ residuals - trial_residuals @ trial_residuals
            if improvement > 0:
                best_params = trial_params
                residuals = trial_residuals
                jacobian = None
            damping *= 0.2 if improvement > 0 else 10
            if abs(improvement) * self.n <= 0.01 * (residuals @ residuals):
                break
        return _Fit(
            float(_corrected_aic(residuals @ residuals, self.n, is_free.sum())),
            best_params,
            is_free,
        )


def _fit_best_parameters(values: np.ndarray, n_differences: int) -> np.ndarray:
    """Return the parameters of the best model by AICc for a non-constant differenced series.

    Without differencing, the constant is the mean. After one difference it is a drift term, kept
    only if it improves AICc. After two or more it would imply a polynomial trend and is omitted.
    """
    centre = values.mean() * (not n_differences)
    scale = values.std()
    values = (values - centre) / scale
    residuals = _Residuals(values)
    has_constant = n_differences < 2
    trial_fits = [
        residuals.refined(
            np.append(start, values.mean()), np.append(mask, has_constant), _TRIAL_STEPS
        )
        for mask, start in _select_candidate_models(values - values.mean())
    ]
    by_aicc = attrgetter("corrected_aic")
    top_fits = sorted(trial_fits, key=by_aicc)[:_N_FINALISTS]
    best_fit = min(
        (residuals.refined(fit.parameters, fit.is_free) for fit in top_fits),
        key=by_aicc,
    )
    if n_differences == 1:
        no_drift_fit = residuals.refined(
            best_fit.parameters, np.append(best_fit.is_free[:-1], False)
        )
        best_fit = min(no_drift_fit, best_fit, key=by_aicc)
    return np.append(best_fit.parameters[:-1], centre + scale * best_fit.parameters[-1])


def _multiply_lag_polynomials(*factors: tuple[np.ndarray, int]) -> np.ndarray:
    """Multiply ``(coefficients, step in days)`` polynomials and return coefficients from lag 1."""
    polynomials = [
        np.append(1, np.outer(coefs, np.eye(step)[-1])) for coefs, step in factors
    ]
    return reduce(np.convolve, polynomials, np.ones(1))[1:]


def _continued(past: np.ndarray, weights: np.ndarray, pushes: np.ndarray) -> np.ndarray:
    """Forecast from ``past`` with AR coefficients ``weights`` and additive inputs ``pushes``."""
    series = np.concatenate([np.zeros(len(weights)), past, pushes])
    for day in range(len(series) - len(pushes), len(series)):
        series[day] += weights[::-1] @ series[day - len(weights) : day]
    return series[-len(pushes) :]


def _innovations(ma: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Solve ``values(t) = e(t) + sum(ma[i - 1] e(t - i))`` for e, in batches of days."""
    order = len(ma)
    padding = np.zeros(_DAYS_PER_BATCH - 1)
    band = sliding_window_view(
        np.concatenate([padding, ma[::-1], [1], padding]), order + _DAYS_PER_BATCH
    )
    lag_weights = band[::-1, :order].copy()
    inverse = np.linalg.inv(band[::-1, order:])
    residuals = np.concatenate([np.zeros(order), values, padding])
    for day in range(order, order + len(values), _DAYS_PER_BATCH):
        batch = slice(day, day + _DAYS_PER_BATCH)
        residuals[batch] = inverse @ (
            residuals[batch] - lag_weights @ residuals[day - order : day]
        )
    return residuals[order : order + len(values)]


def fit_auto_arima(y: np.ndarray, horizon: int) -> Arima:
    """Fit and forecast a daily series of any length. A constant series forecasts that constant."""
    if not np.ptp(y):
        return Arima(
            0, 0, float(y[0]), *np.zeros((2, _MAX_LAG)), 0.0, np.full(horizon, y[0])
        )
    seasonal_d = int(seasonal_strength(y) > SEASONAL_STRENGTH_THRESHOLD)
    d = 0
    values = y[SEASONAL_PERIOD:] - y[:-SEASONAL_PERIOD] if seasonal_d else y
    while (
        d < MAX_DIFFERENCES
        and not _is_constant(values, y)
        and kpss(values) > KPSS_CRITICAL_VALUE
    ):
        values, d = np.diff(values), d + 1
    if _is_constant(values, y):
        parameters = np.append(np.zeros(len(_LAG)), values[-1])
    else:
        parameters = _fit_best_parameters(values, seasonal_d + d)

    factors = [(parameters[:-1][_FACTOR == n], step) for n, step in enumerate(_STEPS)]
    ar = 0.0 - _multiply_lag_polynomials(*factors[:2])
    ma = _multiply_lag_polynomials(*factors[2:])
    mu = float(parameters[-1])
    residuals = _innovations(
        ma, np.convolve(values - mu, np.append(1, -ar))[: len(values)]
    )
    ma_terms = np.convolve(np.append(residuals, np.zeros(horizon)), ma)[
        len(residuals) - 1 :
    ][:horizon]
    differenced_forecast = _continued(values - mu, ar, ma_terms) + mu
    differencing_coefs = _multiply_lag_polynomials(
        *[([-1], SEASONAL_PERIOD)] * seasonal_d, *[([-1], 1)] * d
    )
    forecast = _continued(y, -differencing_coefs, differenced_forecast)
    return Arima(
        seasonal_d, d, mu, ar, ma, float(np.square(residuals).mean()), forecast
    )
