"""Jobs for trend changepoint detection and for training and scoring the calendar model."""

import datetime as dt

from pyspark.sql import DataFrame

from fleetpanel.config import HORIZON_DAYS
from fleetpanel.fleet import Fleet
from fleetpanel.models import day_factor, seasonality
from fleetpanel.models.day_factor import CalendarModel
from fleetpanel.operators.calendar import build_holiday_features
from fleetpanel.period import Period
from fleetpanel.sources.schemas import create_local_df


def detrended_revenue(fleet: Fleet) -> DataFrame:
    return day_factor.detrend_revenue(
        fleet.panel.active().with_regions(fleet.directory).days()
    )


def trend_changes(fleet: Fleet) -> DataFrame:
    """Decompose fleet and regional revenue per vehicle into a piecewise trend and seasonality."""
    holiday_features = build_holiday_features(fleet.input("holidays"), fleet.period)
    daily_revenue = detrended_revenue(fleet)
    return seasonality.decompose_by_group(
        daily_revenue, holiday_features, ["scope"], day_factor.DETRENDED
    )


def train_day_factor(fleet: Fleet, model: str) -> DataFrame:
    """Fit and save the calendar model, and return the saved parameters."""
    holiday_features = build_holiday_features(fleet.input("holidays"), fleet.period)
    CalendarModel.fit(detrended_revenue(fleet), holiday_features).save(
        fleet.spark, model
    )
    parameters = CalendarModel.load(fleet.spark, model).parameters()
    return create_local_df(
        fleet.spark, parameters.items(), "parameter string, value double"
    )


def score_day_factor(
    fleet: Fleet, model: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Predict daily revenue per vehicle in won, by default for the fleet's period plus 20 days."""
    if start and end:
        period = Period(start, end)
    else:
        period = fleet.period.widened(after=HORIZON_DAYS).within(start, end)
    holiday_features = build_holiday_features(fleet.input("holidays"), period)
    scored = CalendarModel.load(fleet.spark, model).score(holiday_features)
    return scored.select(
        "date", "holiday_run", "base_factor", "annual_multiplier", "day_factor"
    )
