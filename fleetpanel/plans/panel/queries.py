"""Pipeline stages from clean rentals to the feature store."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import PANEL_KEY, SERIES_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import store
from fleetpanel.operators import features, inventory, panel
from fleetpanel.plans.workspace import FEATURE_STORE, Workspace


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, rented vehicles and coupons per series for each day with a rental."""
    fleet = Fleet(spark, data_dir)
    return panel.summarize_days(panel.vehicle_days(fleet.clean_rentals, fleet.period))


def presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each vehicle's presence intervals per spot by padding and merging its rentals."""
    return Fleet(spark, data_dir).stays


def inventory_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net change in vehicle inventory per series and day."""
    fleet = Fleet(spark, data_dir)
    return inventory.compute_net_changes(fleet.stays, fleet.period)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per available vehicle for every spot, vehicle type and day."""
    return Fleet(spark, data_dir).panel.days()


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's calendar with weekends, holidays and runs of consecutive off-days."""
    return Fleet(spark, data_dir).calendar


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lags, 7-day rolling statistics, utilization and coupon lags per series."""
    features_df = features.build_lag_features(Fleet(spark, data_dir).panel)
    return features_df.select(*PANEL_KEY, *features.LAG_COLUMNS)


def region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's regional daily totals and typical regional revenue for its type."""
    fleet = Fleet(spark, data_dir)
    features_df = features.with_region_features(fleet.panel, fleet.directory)
    return features_df.select(*PANEL_KEY, "region_code", *features.REGION_COLUMNS)


def inventory_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean vehicle age and tariff for each panel row with inventory."""
    fleet = Fleet(spark, data_dir)
    period_rentals = fleet.clean_rentals.filter(
        fleet.period.overlaps("rental_start", "rental_end")
    )
    stays = fleet.stays.join(
        panel.build_series_grid(period_rentals), SERIES_KEY, "semi"
    )
    return inventory.compute_inventory_attributes(
        stays, fleet.input("vehicles"), fleet.period
    )


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily panel by week."""
    return features.weekly(Fleet(spark, data_dir).panel.days())


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the 40-column daily feature table, and return the published table."""
    workspace = Workspace(spark, data_dir)
    return store.build_feature_store(workspace.fleet, workspace.path(FEATURE_STORE))
