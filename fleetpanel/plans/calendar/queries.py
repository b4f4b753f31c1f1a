"""Weekday, holiday and seasonal effects."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import HORIZON_DAYS, SERIES_KEY, TARGET
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import calendar as calendar_jobs
from fleetpanel.models import day_factor, seasonality
from fleetpanel.operators.calendar import build_holiday_features
from fleetpanel.plans.workspace import CALENDAR_MODEL, Workspace


def detrended_rpv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detrended daily revenue per vehicle for the fleet and each region."""
    return calendar_jobs.detrended_revenue(Fleet(spark, data_dir))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changepoints in daily revenue per vehicle, net of seasonality and holidays."""
    return calendar_jobs.trend_changes(Fleet(spark, data_dir))


def base_day_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's expected revenue per vehicle using the default coefficients."""
    fleet = Fleet(spark, data_dir)
    holiday_features = build_holiday_features(
        fleet.input("holidays"), fleet.period.widened(after=HORIZON_DAYS)
    )
    return day_factor.with_base_factors(holiday_features).drop("holiday_offsets")


def regional_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's weekday-holiday interaction (how long holidays dampen weekday effects)."""
    fleet = Fleet(spark, data_dir)
    factors = day_factor.with_factors(
        build_holiday_features(fleet.input("holidays"), fleet.period)
    )
    return day_factor.fit_interaction(calendar_jobs.detrended_revenue(fleet), factors)


def series_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekday profile of each training series, net of season and holidays."""
    fleet = Fleet(spark, data_dir)
    holiday_features = build_holiday_features(fleet.input("holidays"), fleet.period)
    effects = seasonality.fit_effects(
        fleet.training_rows, holiday_features, SERIES_KEY, TARGET
    )
    return seasonality.weekday_profiles(effects, SERIES_KEY)


def train_day_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the fleet's calendar model, and return its parameters."""
    workspace = Workspace(spark, data_dir)
    return calendar_jobs.train_day_factor(
        workspace.fleet, workspace.path(CALENDAR_MODEL)
    )


def score_day_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each date's revenue per vehicle using the saved calendar model's seasonality."""
    workspace = Workspace(spark, data_dir)
    return calendar_jobs.score_day_factor(workspace.fleet, workspace.calendar_model())
