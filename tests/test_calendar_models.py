import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fleetpanel.models import day_factor, seasonality
from fleetpanel.models.day_factor import BETAS, DETRENDED, CalendarModel
from fleetpanel.operators.calendar import build_holiday_features
from fleetpanel.period import Period
from fleetpanel.plans.calendar import queries
from fleetpanel.plans.definitions import load_definition
from tests.compare import run_sql
from tests.made_up import WEEKDAY_DEMAND, day, make_input_df, season

TWO_YEARS = Period(day("01-01"), day("2024-12-31"))
DATES = [TWO_YEARS.start + dt.timedelta(n) for n in range(TWO_YEARS.n_days)]
DAILY_SCHEMA = f"scope string, date date, {DETRENDED} double"


def make_holiday_context(spark, holidays):
    return build_holiday_features(
        make_input_df(spark, "holidays", [(date, None) for date in holidays]), TWO_YEARS
    )


def test_calendar_model_recovers_known_effects_and_round_trips(spark, out):
    holidays = DATES[20::45]
    uplift = dict.fromkeys(holidays, 1.5) | {
        date - dt.timedelta(1): 1.2 for date in holidays
    }
    rows = [
        (
            "all",
            date,
            5e4 * WEEKDAY_DEMAND[date.weekday()] * season(date) * uplift.get(date, 1),
        )
        for date in DATES
    ]
    rows[100:103] = [
        ("all", DATES[100], None),
        ("all", DATES[101], -5.0),
        ("108", DATES[102], 1.0),
    ]
    context_df = make_holiday_context(spark, holidays)
    fitted = CalendarModel.fit(spark.createDataFrame(rows, DAILY_SCHEMA), context_df)
    fitted.save(spark, out)

    model = CalendarModel.load(spark, out)
    assert model == fitted
    assert model.weekly == pytest.approx(WEEKDAY_DEMAND, abs=0.005)
    assert model.holiday == pytest.approx([1, 1.2, 1.5, 1, 1], abs=0.08)
    for date, annual in (
        model.score(context_df).select("date", "annual_multiplier").collect()
    ):
        assert annual == pytest.approx(season(date), abs=0.01)


def test_unseen_weekdays_have_no_effect(spark):
    rows = [
        ("one day", DATES[0], 7.0),
        ("weekends", DATES[6], 1.0),
        ("weekends", DATES[7], 1e6),
    ]
    daily_df = spark.createDataFrame(rows, DAILY_SCHEMA)
    effects = seasonality.fit_effects(
        daily_df, make_holiday_context(spark, []), ["scope"], DETRENDED
    )
    profiles = seasonality.weekday_profiles(effects, ["scope"]).toPandas()
    unseen = profiles[profiles["n_days"] == 0]
    assert len(unseen) == 11 and unseen["raw_multiplier"].isna().all()
    assert (unseen["weekly_multiplier"] == 1).all()
    assert profiles.groupby("scope")[
        "weekly_multiplier"
    ].mean().tolist() == pytest.approx([1, 1])


def test_unidentifiable_interaction_is_null(spark):
    mondays = [day("01-02"), day("01-09")]
    friday = day("02-03")
    rows = [("mondays only", date, 1.0 + date.day) for date in DATES[:30]]
    rows += [("no holiday", date, 1.0 + date.day) for date in DATES[60:90]]
    rows += [("constant", date, 3.0) for date in DATES[:60]] + [
        ("losses", DATES[0], -1.0)
    ]
    factors_df = day_factor.with_factors(
        make_holiday_context(spark, [*mondays, friday])
    )
    fits_df = day_factor.fit_interaction(
        spark.createDataFrame(rows, DAILY_SCHEMA), factors_df
    )
    assert {
        row.scope: (row.n_days, row.intercept, row.r_squared)
        for row in fits_df.collect()
    } == {
        "mondays only": (30, None, None),
        "no holiday": (30, None, None),
        "constant": (60, pytest.approx(np.log(3)), None),
        "losses": (0, None, None),
    }


def test_saved_model_matches_least_squares_fit(spark, made_up_dir, monkeypatch):
    params = dict(queries.train_day_factor(spark, made_up_dir).collect())
    weekly = np.array([params[f"weekly_{dow}"] for dow in range(7)])
    assert len(params) == 12 and weekly == pytest.approx(WEEKDAY_DEMAND, abs=0.06)

    daily = run_sql(load_definition("detrended_rpv"), made_up_dir).to_pandas()
    base = (
        run_sql(load_definition("base_day_factor"), made_up_dir)
        .to_pandas()
        .sort_values("date")
    )
    train = daily.query(f"scope == 'all' and {DETRENDED} > 0").merge(base)
    w = np.log(weekly[pd.to_datetime(train["date"]).dt.weekday])
    h = np.log(train["holiday_factor"])
    y = np.log(train[DETRENDED])
    weights, (rss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(y)), w, h, w * h]), y
    )
    assert [params[name] for name in ("intercept", *BETAS)] == pytest.approx(weights)
    assert params["r_squared"] == pytest.approx(1 - rss / (len(y) * y.var(ddof=0)))

    monkeypatch.delattr(CalendarModel, "fit")
    scored = queries.score_day_factor(spark, made_up_dir).orderBy("date").toPandas()
    assert scored["base_factor"].tolist() == pytest.approx(base["base_factor"].tolist())
    assert np.allclose(
        scored["day_factor"], scored["base_factor"] * scored["annual_multiplier"]
    )
    assert np.allclose(
        scored["annual_multiplier"].rolling(365).mean().dropna(), 1, atol=0.005
    )
    # A relocated vehicle is temporarily counted at both spots, which lowers revenue per vehicle.
    panel = run_sql(load_definition("daily_panel"), made_up_dir).to_pandas()
    inventory = scored["date"].map(panel.groupby("date")["inventory_est"].sum())
    assert (
        scored["annual_multiplier"].corr(scored["date"].map(season) / inventory) > 0.9
    )


def test_series_weekday_profiles_are_close_to_raw_means(spark, made_up_dir):
    profiles = queries.series_seasonality(spark, made_up_dir).toPandas()
    training_rows = run_sql(load_definition("training_rows"), made_up_dir)
    assert profiles["n_days"].sum() == training_rows.num_rows
    assert np.allclose(
        profiles.groupby(["spot_id", "vehicle_type"])["weekly_multiplier"].sum(), 7
    )
    assert (
        (profiles["weekly_multiplier"] - profiles["raw_multiplier"]).abs() < 0.15
    ).mean() > 0.9
    fleet_profile = profiles.groupby("dow")["weekly_multiplier"].mean()
    assert np.allclose(fleet_profile, WEEKDAY_DEMAND, atol=0.05)
