"""Ingestion, scoring and backfill of weather station data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.config import STATION_DAY_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import weather as weather_jobs
from fleetpanel.operators import bulletins, spots, weather
from fleetpanel.plans.workspace import Workspace


def collect_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw responses into one observation per station and day, cached as CSV."""
    workspace = Workspace(spark, data_dir)
    return weather_jobs.collect_weather(
        workspace.fleet, workspace.path("weather_cache")
    )


def weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the driving score and previous-day rainfall to each archived station-day."""
    return weather.with_weather_scores(Fleet(spark, data_dir).station_days)


def rental_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather to each region-day with a rental to reveal revenue that has no weather data."""
    fleet = Fleet(spark, data_dir)
    regions = fleet.directory.select("spot_id", "region_code").dropna()
    by_region_day = (
        fleet.panel.rental_days().join(regions, "spot_id").groupBy(*STATION_DAY_KEY)
    )
    return weather.look_up(
        by_region_day.agg(F.sum("total_rev").alias("total_rev")), fleet.station_days
    )


def missing_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-days still to download so that an interrupted collection can resume."""
    fleet = Fleet(spark, data_dir)
    return weather.get_download_backlog(
        fleet.input("station_weather"),
        fleet.input("weather_responses"),
        spots.get_stations_in_use(fleet.directory),
        fleet.period,
    )


def weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's weather and driving score for the 20 days after the latest extract."""
    fleet = Fleet(spark, data_dir)
    return fleet.weather_outlook(fleet.period.end or fleet.cutoff)


def bulletin_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast errors by measure and lead time to assess bulletin reliability."""
    fleet = Fleet(spark, data_dir)
    return bulletins.compute_errors_by_lead_time(
        fleet.input("weather_forecasts"), fleet.station_days
    )


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly collected observations into the weather archive and return the updated table."""
    workspace = Workspace(spark, data_dir)
    archive_path = workspace.path("weather_archive")
    weather_jobs.store_weather_archive(workspace.fleet, archive_path)
    return weather_jobs.upsert_weather(workspace.fleet, archive_path)
