from itertools import product

import numpy as np
import pytest

from fleetpanel.models import arima
from fleetpanel.models.arima import fit_auto_arima
from fleetpanel.plans.definitions import load_definition
from fleetpanel.plans.hierarchy import queries
from tests.compare import run_sql


def reference_kpss_statistic(values):
    n, centred = len(values), values - values.mean()
    lags = np.abs(np.subtract.outer(range(n), range(n)))
    weights = (1 - lags / (int(3 * n**0.5 / 13) + 1)).clip(0)
    return (centred.cumsum() ** 2).sum() / (n * centred @ weights @ centred)


def apply_differencing(y, seasonal_d, d):
    return np.diff(y[7:] - y[:-7] if seasonal_d else y, d)


def reference_arima_forecast(y, model, horizon):
    """Compute the in-sample MSE and the forecast recursively from the model's coefficients."""
    z = list(apply_differencing(y, model.seasonal_d, model.d) - model.mu)
    residuals = []
    y = list(y)

    def predict_step(t):
        lags = range(1, min(t, len(model.ar)) + 1)
        return sum(
            model.ar[i - 1] * z[t - i] + model.ma[i - 1] * residuals[t - i]
            for i in lags
        )

    for t, value in enumerate(z):
        residuals.append(value - predict_step(t))
    sigma2 = np.mean(np.square(residuals))
    for _ in range(horizon):
        z.append(predict_step(len(z)))
        residuals.append(0.0)
        y.append(
            z[-1]
            + model.mu
            - apply_differencing(np.r_[y, 0], model.seasonal_d, model.d)[-1]
        )
    return sigma2, y[-horizon:]


def min_airline_variance(z):
    """Return the lowest MSE from a grid search over one daily and one weekly MA coefficient."""
    daily_ma, weekly_ma = np.array(list(product(np.linspace(-1, 1, 81), repeat=2))).T
    residuals = [np.zeros(len(daily_ma))] * 8
    for value in z:
        residuals.append(
            value
            - daily_ma * residuals[-1]
            - weekly_ma * (residuals[-7] + daily_ma * residuals[-8])
        )
    return np.mean(np.square(residuals[8:]), axis=0).min()


def reference_ar_forecast(y, horizon):
    """Forecast with a mean-centred autoregression on six daily and four weekly lags."""
    lags = np.r_[1:7, 7:29:7]
    series = list(y - y.mean())
    coefs = np.linalg.lstsq(
        np.take(series, np.arange(28, len(y))[:, None] - lags), series[28:]
    )[0]
    for _ in range(horizon):
        series.append(np.take(series, -lags) @ coefs)
    return y.mean() + series[-horizon:]


def test_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    y = np.convolve(rng.normal(size=3000), [1, 0.4, 0, 0, 0, 0, 0, -0.5, -0.2])[:3000]
    for t in range(1, len(y)):
        y[t] += 0.6 * y[t - 1]
    model = fit_auto_arima(100 + y, 20)
    assert (model.seasonal_d, model.d) == (0, 0) and model.mu == pytest.approx(
        100, abs=0.2
    )
    assert model.ar == pytest.approx([0.6] + [0] * 18, abs=0.06)
    assert model.ma == pytest.approx(
        [0.4, 0, 0, 0, 0, 0, -0.5, -0.2] + [0] * 11, abs=0.06
    )
    assert model.sigma2 == pytest.approx(1, abs=0.06)


def test_differencing_outperforms_ar_baseline_on_trending_series():
    rng, mse_pairs = np.random.default_rng(1), []
    for _ in range(12):
        y = np.cumsum(rng.normal(1, 0.3, 220)) + rng.normal(0, 4, 220)
        model = fit_auto_arima(y[:200], 20)
        assert model.d == 1 and model.mu == pytest.approx(1, abs=0.15)
        mse_pairs.append(
            np.square(
                [model.forecast, reference_ar_forecast(y[:200], 20)] - y[200:]
            ).mean(1)
        )
    assert np.divide(*np.mean(mse_pairs, axis=0)) < 0.8


def test_ma_terms_outperform_ar_baseline_on_seasonal_ma_process():
    rng, mse_pairs = np.random.default_rng(2), []
    ma_polynomial = np.convolve([1, 0.9], [1, 0, 0, 0, 0, 0, 0, 0.9])
    for _ in range(25):
        # Future innovations are zero, so the held-out values equal the optimal forecast.
        y = np.convolve(np.r_[rng.normal(size=400), np.zeros(7)], ma_polynomial)[:407]
        forecasts = fit_auto_arima(y[:400], 7).forecast, reference_ar_forecast(
            y[:400], 7
        )
        mse_pairs.append(np.square(forecasts - y[400:]).mean(1))
    assert np.divide(*np.mean(mse_pairs, axis=0)) < 0.5


@pytest.mark.parametrize(
    ("curve", "differences"),
    [
        (lambda t: 0.1 + 0 * t, (0, 0)),
        (lambda t: 5 - 3.0 * t, (0, 1)),
        (lambda t: t**2.0, (0, 2)),
        (lambda t: (t % 7) ** 2 + 2.0 * t, (1, 0)),
    ],
)
def test_extrapolates_deterministic_series(curve, differences):
    y = curve(np.arange(120))
    model = fit_auto_arima(y[:100], 20)
    assert (model.seasonal_d, model.d, model.sigma2) == (*differences, 0)
    assert model.forecast == pytest.approx(y[100:])


def test_forecasts_are_finite_and_match_reference_for_short_spiky_and_explosive_series():
    rng = np.random.default_rng(3)
    histories = [rng.gamma(0.3, 1e5, n).round() for n in range(1, 30)]
    histories += [
        np.r_[np.zeros(300), 1e12],
        np.r_[1e-9, np.zeros(300)],
        1.05 ** np.arange(300),
    ]
    for y in histories:
        model = fit_auto_arima(y, 20)
        sigma2, forecast = reference_arima_forecast(y, model, 20)
        assert model.sigma2 == pytest.approx(sigma2, rel=1e-6)
        assert model.forecast == pytest.approx(forecast, abs=1e-6 * np.abs(y).max())


def test_fits_one_model_per_hierarchy_node(spark, made_up_dir):
    models = queries.node_arima_models(spark, made_up_dir).collect()
    rollup = (
        run_sql(load_definition("hierarchy_rollup"), made_up_dir)
        .to_pandas()
        .sort_values("ds")
    )
    histories = {
        node: y.to_numpy() for node, y in rollup.groupby(["unique_id", "level"])["y"]
    }
    assert sorted(model[:2] for model in models) == sorted(histories)
    for model in models:
        y = histories[model[:2]]
        differenced = [
            apply_differencing(y, model.seasonal_d, d) for d in range(model.d + 1)
        ]
        is_stationary = [
            not np.ptp(values) or reference_kpss_statistic(values) <= 0.463
            for values in differenced
        ]
        assert is_stationary == [False] * model.d + [True]
        sigma2, forecast = reference_arima_forecast(y, model, 20)
        assert model.sigma2 == pytest.approx(
            sigma2
        ) and model.forecast == pytest.approx(forecast)
        assert model.sigma2 <= 1.01 * min_airline_variance(differenced[-1] - model.mu)


@pytest.mark.parametrize("n_days", [31, 64, 65, 800])
def test_stepwise_recursion_runs_only_over_forecast_horizon(monkeypatch, n_days):
    original_fn, lengths = arima._continued, []

    def record_call(history, weights, inputs):
        lengths.append(len(inputs))
        return original_fn(history, weights, inputs)

    monkeypatch.setattr(arima, "_continued", record_call)
    y = 50 + np.convolve(
        np.random.default_rng(0).normal(size=n_days + 1), [1, 0.8], "valid"
    )
    model = fit_auto_arima(y, 20)
    sigma2, forecast = reference_arima_forecast(y, model, 20)
    assert set(lengths) == {20}
    assert model.sigma2 == pytest.approx(sigma2, rel=1e-10)
    assert model.forecast == pytest.approx(forecast, rel=1e-10)
