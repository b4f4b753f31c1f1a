"""Ingestion jobs: load exported files, clean rentals and validate the spot directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.fleet import Fleet
from fleetpanel.jobs.reporting import log, publish, publish_all, report
from fleetpanel.operators import rentals, spots
from fleetpanel.sources import extracts, feather
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize


def with_exports(
    fleet: Fleet,
    rental_csv: str | None = None,
    spot_csv: str | None = None,
    holiday_feather: str | None = None,
    weather_feather: str | None = None,
    blocked_ids: Iterable[int] | None = None,
) -> Fleet:
    """Return the fleet with the given inputs read from source system exports instead of Parquet.

    ``rental_csv`` is a glob of extracts, and ``weather_feather`` is a path containing ``{code}``.
    The parsed extracts are materialized because jobs scan the rentals several times.
    """
    spark, inputs = fleet.spark, {}
    if rental_csv:
        inputs["rentals"] = materialize(extracts.read_extracts(spark, rental_csv))
    if spot_csv:
        inputs["spots"] = extracts.read_spot_list(spark, spot_csv)
    if holiday_feather:
        inputs["holidays"] = feather.read_holidays(spark, holiday_feather)
    if blocked_ids is not None:
        inputs["blocked_spots"] = create_local_df(
            spark, zip(blocked_ids), "spot_id bigint"
        )
    fleet = fleet.with_inputs(**inputs)
    if weather_feather:
        fleet = fleet.with_inputs(
            station_weather=_read_station_files(fleet, weather_feather)[0]
        )
    return fleet


def _read_station_files(fleet: Fleet, template: str) -> tuple[DataFrame, list[int]]:
    station_codes = [
        code for (code,) in spots.get_stations_in_use(fleet.directory).collect()
    ]
    observations, missing_codes = feather.read_station_files(
        fleet.spark, template, station_codes
    )
    if missing_codes:
        log.warning("Stations in use without a weather file: %s", missing_codes)
    return observations, missing_codes


def import_weather_files(fleet: Fleet, template: str, out: str) -> DataFrame:
    """Publish the in-use stations' Feather files as one table, and list stations with no file."""
    observations, missing_codes = _read_station_files(fleet, template)
    imported_df, _ = publish_all(
        out,
        observations=observations.withColumnRenamed("obs_date", "date"),
        stations_without_file=create_local_df(
            fleet.spark, zip(missing_codes), "region_code int"
        ),
    )
    return imported_df


def clean_rentals(fleet: Fleet, out: str) -> DataFrame:
    """Publish billable personal rentals, and quarantine other lines with a rejection reason."""
    validated_df = rentals.judge(fleet.input("rentals"), fleet.blocked)
    return publish_all(
        out,
        clean=rentals.accepted(validated_df),
        quarantine=rentals.get_rejected_lines(validated_df),
    )[0]


def check_spots(fleet: Fleet, out: str) -> DataFrame:
    """Publish data quality issues in the spot list, and log the record count per issue."""
    issues = publish(spots.find_spot_issues(fleet.input("spots")), f"{out}/issues")
    report(
        issues.groupBy("issue").agg(F.sum("n_records").alias("n_records")),
        f"{out}/summary",
    )
    return issues
