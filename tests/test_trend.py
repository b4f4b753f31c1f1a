import numpy as np
import pandas as pd
import pytest

from fleetpanel.models.day_factor import DETRENDED, CalendarModel
from fleetpanel.models.trend import decompose, yearly_fourier_terms
from fleetpanel.plans.calendar import queries
from fleetpanel.plans.definitions import load_definition
from tests.compare import run_sql
from tests.made_up import WEEKDAY_DEMAND, season
from tests.test_calendar_models import DAILY_SCHEMA, DATES, make_holiday_context

DAY = np.arange(19_000, 19_820)
CANDIDATE_CHANGEPOINTS = np.linspace(0, 655, 26).round().astype(int)[1:]
NEAR_HOLIDAY = np.column_stack([(DAY - offset) % 37 == 0 for offset in range(-2, 3)])
WEEKLY_SEASONALITY = np.array([-0.1, -0.2, -0.1, -0.1, 0, 0.3, 0.2])[DAY % 7]
YEARLY_SEASONALITY = 0.15 * np.sin(DAY * 2 * np.pi / 365.25) + 0.05 * np.cos(
    DAY * 20 * np.pi / 365.25
)
HOLIDAY_EFFECT = NEAR_HOLIDAY @ [0, 0.1, 0.4, 0, -0.1]


def make_slope_change(changepoint_idx, slope_delta):
    return slope_delta * (DAY - DAY[changepoint_idx]).clip(0)


def fitted(y, rows=slice(None)):
    return decompose(DAY[rows], DAY[rows] % 7, NEAR_HOLIDAY[rows], y[rows])


@pytest.mark.parametrize("row", CANDIDATE_CHANGEPOINTS[::4])
def test_recovers_piecewise_linear_trend_with_single_changepoint(row):
    y = 60_000 + 20 * (DAY - DAY[0]) + make_slope_change(row, -70.0)
    result = fitted(y)
    assert result.trend == pytest.approx(y, rel=1e-4)
    assert np.flatnonzero(result.slope_change).tolist() == [row]
    assert result.slope_change[row] == pytest.approx(-70, rel=1e-3)


def test_separates_trend_and_seasonality_with_noise_and_missing_days():
    rng = np.random.default_rng(0)
    rows = np.flatnonzero(rng.random(len(DAY)) < 0.9)
    candidates = rows[np.linspace(0, len(rows) * 4 // 5 - 1, 26).round().astype(int)]
    trend = (
        5e4
        + make_slope_change(candidates[8], 90.0)
        + make_slope_change(candidates[18], -160.0)
    )
    y = trend * (
        1 + WEEKLY_SEASONALITY + YEARLY_SEASONALITY + HOLIDAY_EFFECT
    ) + rng.normal(0, 1000, len(DAY))
    result = fitted(y, rows)
    assert result.trend == pytest.approx(trend[rows], rel=0.02)
    for component, expected in zip(
        result[2:],
        (WEEKLY_SEASONALITY, YEARLY_SEASONALITY, HOLIDAY_EFFECT),
        strict=True,
    ):
        assert component == pytest.approx(expected[rows], abs=0.02)
    slopes = np.diff(result.trend) / np.diff(DAY[rows])
    assert result.slope_change[1:-1] == pytest.approx(np.diff(slopes), abs=1e-6)
    assert 2 <= np.count_nonzero(result.slope_change) <= 4


def test_autocorrelated_noise_rarely_produces_false_changepoints():
    rng = np.random.default_rng(1)
    noise_samples = (
        np.convolve(rng.normal(0, 2000, len(DAY)), np.ones(5), "same")
        for _ in range(20)
    )
    assert (
        sum(
            fitted(5e4 * (1 + WEEKLY_SEASONALITY) + noise).slope_change.any()
            for noise in noise_samples
        )
        <= 1
    )


@pytest.mark.parametrize("n_days", [1, 2, 9, 40, 64, 130, 820])
def test_components_are_finite_and_constant_series_has_no_effects_at_any_length(n_days):
    volatile_series = np.random.default_rng(n_days).lognormal(9, 2, len(DAY))
    assert np.isfinite(fitted(volatile_series, slice(n_days))).all()
    trend, *effects = fitted(np.full(len(DAY), 7.0), slice(n_days))
    assert np.allclose(trend, 7) and np.allclose(effects, 0)


def test_calendar_model_multipliers_are_robust_to_trend_changepoint(spark):
    rows = [
        (
            "all",
            date,
            (5e4 + 60 * abs(n - 400)) * WEEKDAY_DEMAND[date.weekday()] * season(date),
        )
        for n, date in enumerate(DATES)
    ]
    context = make_holiday_context(spark, [])
    model = CalendarModel.fit(spark.createDataFrame(rows, DAILY_SCHEMA), context)
    assert model.weekly == pytest.approx(WEEKDAY_DEMAND, abs=0.005)
    for date, annual in (
        model.score(context).select("date", "annual_multiplier").collect()
    ):
        assert annual == pytest.approx(season(date), abs=0.01)


@pytest.mark.parametrize("data", ["sample_dir", "made_up_dir"])
def test_every_scope_fits_as_well_as_additive_linear_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result_pdf = queries.trend_changes(spark, data_dir).toPandas()
    daily_pdf = (
        run_sql(load_definition("detrended_rpv"), data_dir)
        .to_pandas()
        .query(f"{DETRENDED} > 0")
    )
    joined_pdf = result_pdf.merge(daily_pdf, on=["scope", "date"], how="outer")
    assert np.allclose(joined_pdf["y"], joined_pdf[DETRENDED])

    holiday_epoch_days = run_sql(
        "SELECT holiday_date - DATE '1970-01-01' FROM holidays", data_dir
    )[0]
    for _, scope_pdf in result_pdf.groupby("scope"):
        epoch_days = (
            pd.to_datetime(scope_pdf["date"]) - pd.Timestamp(0)
        ).dt.days.to_numpy()
        holiday_indicators = [
            np.isin(epoch_days - offset, holiday_epoch_days) for offset in range(-2, 3)
        ]
        x = np.column_stack(
            [
                epoch_days - epoch_days[0],
                np.eye(7)[epoch_days % 7],
                yearly_fourier_terms(epoch_days),
                *holiday_indicators,
            ]
        )
        baseline_pred = x @ np.linalg.lstsq(x, scope_pdf["y"])[0]
        assert np.sum((scope_pdf["y"] - scope_pdf["y_hat"]) ** 2) < 1.02 * np.sum(
            (scope_pdf["y"] - baseline_pred) ** 2
        )
        assert scope_pdf["weekly"].groupby(
            epoch_days % 7
        ).first().mean() == pytest.approx(0, abs=1e-12)


def test_changepoint_search_solves_each_linear_system_once(monkeypatch):
    original_solve = np.linalg.solve
    solved_systems = []

    def spy_solve(matrix, rhs):
        if rhs.ndim == 1:
            solved_systems.append((matrix.tobytes(), rhs.tobytes()))
        return original_solve(matrix, rhs)

    monkeypatch.setattr(np.linalg, "solve", spy_solve)
    noise = np.random.default_rng(0).normal(1, 0.05, len(DAY))
    y = (
        (1000 + make_slope_change(CANDIDATE_CHANGEPOINTS[10], 2.0))
        * (1 + WEEKLY_SEASONALITY + YEARLY_SEASONALITY + HOLIDAY_EFFECT)
        * noise
    )
    assert decompose(DAY, DAY % 7, NEAR_HOLIDAY, y).slope_change.any()
    assert len(set(solved_systems)) == len(solved_systems)
