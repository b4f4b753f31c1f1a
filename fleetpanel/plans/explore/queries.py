"""Exploratory analysis of revenue per vehicle and its covariates."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import PANEL_KEY, TARGET
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import explore as explore_jobs
from fleetpanel.jobs.store import FeatureStore
from fleetpanel.models import segments
from fleetpanel.operators import explore, inventory
from fleetpanel.operators.panel import Panel
from fleetpanel.operators.partitioning import LookupTable, prevent_broadcast
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.scratch import materialize


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature store's four summary tables in long format, one row per cell."""
    workspace = Workspace(spark, data_dir)
    return explore_jobs.eda_report(
        spark, workspace.feature_store(), workspace.path("report")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the feature store's numeric features and revenue per vehicle."""
    return explore.feature_correlations(Workspace(spark, data_dir).features())


def revenue_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue autocorrelation of each training series to guide lag selection."""
    fleet = Fleet(spark, data_dir)
    return explore.autocorrelation(fleet.panel.of(fleet.training.series).days())


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue per vehicle by bucket of rainfall, previous-day rainfall and humidity."""
    workspace = Workspace(spark, data_dir)
    store = FeatureStore(workspace.fleet, workspace.feature_store())
    return explore.weather_effects(store.active_days(store.period))


def rpv_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per available vehicle-day by vehicle type and age."""
    fleet = Fleet(spark, data_dir)
    vehicles = fleet.input("vehicles")
    return explore.earnings_by_age(
        fleet.clean_rentals, fleet.stays, vehicles, fleet.period
    )


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inventory and vehicle age effects on revenue per vehicle by type and region."""
    fleet = Fleet(spark, data_dir)
    stays = materialize(fleet.stays.drop("n_rentals"))
    inventory_df = inventory.compute_inventory_attributes(
        stays, fleet.input("vehicles"), fleet.period
    )
    panel = Panel.build(fleet.clean_rentals, fleet.period, stays=stays)
    targets = panel.stocked_days().select(*PANEL_KEY, TARGET)
    daily_df = prevent_broadcast(inventory_df).join(targets, PANEL_KEY)
    region_lookup = LookupTable.of(
        fleet.directory.select("spot_id", "region_code"), ["spot_id"]
    )
    return segments.fit_segment_effects(
        region_lookup.join_to(daily_df, "left"), fleet.period
    )


def coupon_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per vehicle on the days after coupon use with other days."""
    fleet = Fleet(spark, data_dir)
    return explore.coupon_effects(fleet.panel.active().days(), fleet.calendar)


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each region's distinct count of rented vehicles over the last 7 and 28 days."""
    fleet = Fleet(spark, data_dir)
    return explore.active_vehicles(fleet.clean_rentals, fleet.directory, fleet.period)


def approx_rpv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily revenue per vehicle by type and month."""
    return explore.monthly_quantiles(Fleet(spark, data_dir).panel.stocked_days())
