"""Parse raw weather responses into observations, and upsert them into the archive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import WEATHER_MEASURES, STATION_DAY_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.functions.dates import to_year_month
from fleetpanel.jobs.reporting import publish
from fleetpanel.operators import weather
from fleetpanel.period import Period
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize
from fleetpanel.sources.table import Table
from fleetpanel.sources.weather_cache import WeatherCache


def collect_weather(
    fleet: Fleet,
    out: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    stations: Sequence[int] | None = None,
) -> DataFrame:
    """Cache observations from ``start`` to ``end`` (all dates by default) as CSV per station.

    Requested station-days without a valid response are published to ``out/retry``. With a date
    range, every day in it counts as requested; otherwise only those in the response log do.
    """
    spark = fleet.spark
    responses = fleet.input("weather_responses")
    if stations is None:
        stations_df = responses.select("region_code").distinct()
    else:
        stations_df = create_local_df(spark, zip(set(stations)), "region_code int")
        responses = responses.filter(F.col("region_code").isin(*stations))
    requested_df = responses.select(
        "region_code", F.col("obs_date").alias("date")
    ).distinct()
    if start or end:
        log_period = Period.covering(responses, "obs_date").within(start, end)
        period = Period(
            start or log_period.start or end, end or log_period.end or start
        )
        responses = responses.filter(period.contains("obs_date"))
        requested_df = weather.build_station_day_grid(stations_df, period)

    cache = WeatherCache(spark, out)
    cache.replace_stations(
        weather.get_latest_observations(weather.parse_responses(responses)), stations
    )
    observations = cache.read(stations)
    publish(
        weather.find_missing_station_days(requested_df, observations, responses),
        f"{out}/retry",
    )
    return observations


def _archive_table(fleet: Fleet, path: str) -> Table:
    return Table(fleet.spark, path, part=to_year_month("date"))


def store_weather_archive(fleet: Fleet, archive: str) -> DataFrame:
    """Publish the fleet's station-days as the archive that `upsert_weather` maintains."""
    return _archive_table(fleet, archive).replace(
        fleet.station_days.withColumn("merge_action", F.lit("kept"))
    )


def upsert_weather(fleet: Fleet, archive: str) -> DataFrame:
    """Upsert collected observations into the archive, rewriting only affected monthly partitions.

    An incoming row overwrites all five measures. ``merge_action`` records how a row was last
    written; it remains ``kept`` for rows that no merge has modified.
    """
    table = _archive_table(fleet, archive)
    latest_df = weather.get_latest_observations(
        weather.parse_responses(fleet.input("weather_responses"))
    )
    changes = latest_df.select(
        *STATION_DAY_KEY, *WEATHER_MEASURES, F.lit("inserted").alias("merge_action")
    )
    table.merge(materialize(changes), weather.merge_observations)
    return table.read()
