"""Parcel, land price and population enrichment for spots and candidate sites."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import PRICE_YEAR
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import land as land_jobs
from fleetpanel.operators import explore, land
from fleetpanel.plans.workspace import Workspace


def parcel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published price per parcel and year. Invalid responses are quarantined."""
    workspace = Workspace(spark, data_dir)
    return land.parcel_prices(
        land_jobs.parsed_prices(workspace.fleet, workspace.path("parcel_prices"))
    )


def site_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels listed around each site. Invalid responses are quarantined."""
    workspace = Workspace(spark, data_dir)
    return land.site_parcels(
        land_jobs.parsed_parcel_lists(workspace.fleet, workspace.path("site_parcels"))
    )


def site_land_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean published land price around each site."""
    workspace = Workspace(spark, data_dir)
    return land_jobs.site_land_price(workspace.fleet, workspace.path("site_prices"))


def spot_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parcels within a small bounding box around each spot."""
    fleet = Fleet(spark, data_dir)
    return land.find_spot_parcels(fleet.directory, fleet.input("parcels"))


def _spots_with_land_price_and_population(fleet: Fleet) -> DataFrame:
    responses = fleet.input("price_responses")
    prices = land.parcel_prices(
        land.parse_prices(responses.filter(responses["price_year"] == PRICE_YEAR))
    )
    return land.with_land_price_and_population(
        fleet.directory, fleet.input("parcels"), prices, fleet.input("population")
    )


def enrich_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each spot with the surrounding land price and its district's population."""
    return _spots_with_land_price_and_population(Fleet(spark, data_dir))


def spot_context_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate land price and population with spot yield to assess them as model features."""
    fleet = Fleet(spark, data_dir)
    daily_df = fleet.panel.active().days()
    return explore.spot_yield_correlations(
        daily_df,
        _spots_with_land_price_and_population(fleet),
        ["land_price", "residents"],
    )
