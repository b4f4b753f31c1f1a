"""Forecaster training, backtesting and inference."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import forecast
from fleetpanel.models import weekly
from fleetpanel.plans.workspace import FORECASTER, Workspace


def _get_forecast_artifacts(workspace: Workspace) -> tuple[Fleet, str, str]:
    return workspace.fleet, workspace.feature_store(), workspace.forecaster()


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forecaster, and return its quantile forecasts for the 20-day holdout."""
    workspace = Workspace(spark, data_dir)
    store_path = workspace.feature_store()
    model_path = workspace.path(FORECASTER)
    return forecast.train_forecaster(
        workspace.fleet, store_path, model_path, allow_empty=True
    )


def backtest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts, prediction intervals and actuals after the cutoff."""
    workspace = Workspace(spark, data_dir)
    return forecast.backtest_forecaster(
        *_get_forecast_artifacts(workspace), workspace.path("backtest")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each chronological fold in 20-day steps with a model trained on earlier data."""
    workspace = Workspace(spark, data_dir)
    return forecast.walk_forward_backtest(
        workspace.fleet, workspace.feature_store(), workspace.path("walk")
    )


def vehicle_age_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in revenue per vehicle if every vehicle were three years older."""
    counterfactual = forecast.what_if(
        *_get_forecast_artifacts(Workspace(spark, data_dir)), "avg_vehicle_age_inv", 3.0
    )
    return counterfactual.withColumnsRenamed(
        {"value_orig": "age_orig", "value_cf": "age_cf"}
    )


def reallocate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate vehicles by forecast marginal revenue, and report revenue before and after."""
    workspace = Workspace(spark, data_dir)
    return forecast.reallocate_fleet(
        *_get_forecast_artifacts(workspace), workspace.path("reallocation")
    )


def forecaster_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecaster's features by importance for its one-day-ahead forecasts."""
    return forecast.forecaster_importance(
        *_get_forecast_artifacts(Workspace(spark, data_dir))
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new and sparse series, with the average of similar series for comparison."""
    return forecast.cold_start_forecast(
        *_get_forecast_artifacts(Workspace(spark, data_dir))
    )


def forecast_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantile forecasts for the 20 days after the latest extract."""
    return forecast.forecast_ahead(*_get_forecast_artifacts(Workspace(spark, data_dir)))


def forecast_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily revenue of each planner's allocation, including sparse series."""
    return forecast.project_plans(*_get_forecast_artifacts(Workspace(spark, data_dir)))


def weekly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's revenue per vehicle by training series, with a prediction interval."""
    fleet = Fleet(spark, data_dir)
    daily_df = fleet.panel.of(fleet.training.series).days()
    return weekly.forecast_weekly(daily_df, fleet.calendar, fleet.period, fleet.cutoff)
