"""Hierarchy rollups, node-level forecasts and forecast reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import hierarchy as hierarchy_jobs
from fleetpanel.models import nodes
from fleetpanel.operators import hierarchy
from fleetpanel.operators.hierarchy import RECONCILIATION_METHODS, NODE_DAY_KEY
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.scratch import materialize


def _regional_days(fleet: Fleet) -> DataFrame:
    return fleet.panel.with_regions(fleet.directory).days()


def _node_histories(fleet: Fleet) -> DataFrame:
    return hierarchy.build_node_histories(
        hierarchy.to_leaf_rows(_regional_days(fleet)), fleet.period
    )


def _base_forecasts(fleet: Fleet) -> DataFrame:
    baselines = nodes.forecast_baselines(_node_histories(fleet), fleet.period)
    return materialize(
        baselines.drop("y_naive").withColumnRenamed("y_seasonal", "y_base")
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily panel to spot and region level in a single long-format table."""
    leaves = hierarchy.to_leaf_rows(_regional_days(Fleet(spark, data_dir)))
    return hierarchy.roll_up(leaves, ["y", "total_rev"]).select(
        *NODE_DAY_KEY, "y", "total_rev"
    )


def node_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each node's next 20 days with last-value and recent weekday-median baselines."""
    fleet = Fleet(spark, data_dir)
    baselines = nodes.forecast_baselines(_node_histories(fleet), fleet.period)
    return baselines.select(*NODE_DAY_KEY, "h", "y_naive", "y_seasonal", "hist_mean")


def node_arima_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly ARIMA per node and return differencing, lag terms, error variance and forecast."""
    return nodes.fit_arima_models(_node_histories(Fleet(spark, data_dir)))


def reconcile_by_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekday-median forecasts bottom-up, top-down and middle-out."""
    base_forecasts = _base_forecasts(Fleet(spark, data_dir))
    return hierarchy.reconcile_by_shares(base_forecasts, {"y_base": ""}).select(
        *NODE_DAY_KEY, "y_base", *RECONCILIATION_METHODS
    )


def reconcile_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekday-median forecasts across all levels using least squares."""
    base_forecasts = _base_forecasts(Fleet(spark, data_dir))
    return hierarchy.reconcile_least_squares(base_forecasts).select(
        *NODE_DAY_KEY, "y_base", "y_hat"
    )


def hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20-day naive and ARIMA forecasts for every node, reconciled by three methods."""
    workspace = Workspace(spark, data_dir)
    return hierarchy_jobs.hierarchical_forecast(
        workspace.fleet, workspace.feature_store()
    )


def hierarchical_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coherent 20-day forecasts with 95% prediction intervals from one global model."""
    fleet = Fleet(spark, data_dir)
    return nodes.forecast_with_intervals(_node_histories(fleet), fleet.period)
