"""Streaming jobs that read from a fleet's landing directories.

If ``every`` sets a trigger interval, such as ``"5 minutes"``, a job runs until it is stopped.
Otherwise it processes the files that arrived since its last run and returns, which suits scheduled
runs. Each micro-batch reads at most ``max_files`` files. ``n_buckets`` is fixed by the first run.
"""

import datetime as dt

from pyspark.sql import DataFrame

from fleetpanel.fleet import Fleet
from fleetpanel.jobs.store import read_store
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.sources.table import Table
from fleetpanel.streaming import rentals, runner, weather

MAX_FILES_PER_TRIGGER = 1000


def _read_input_stream(fleet: Fleet, name: str, max_files: int) -> DataFrame:
    return runner.read_input_stream(fleet.spark, name, fleet.location(name), max_files)


def _read_rental_stream(fleet: Fleet, max_files: int) -> tuple[DataFrame, LookupTable]:
    return _read_input_stream(fleet, "rentals", max_files), fleet.blocked


def _table(fleet: Fleet, out: str, name: str) -> DataFrame:
    return Table(fleet.spark, f"{out}/{name}").read()


def stream_rental_ingest(
    fleet: Fleet,
    out: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Validate incoming billing lines and route them to the clean or quarantine table."""
    rentals.validate_lines(
        *_read_rental_stream(fleet, max_files), out, every
    ).awaitTermination()
    return rentals.summarize_ingestion(
        _table(fleet, out, "clean"), _table(fleet, out, "quarantine")
    )


def stream_daily_summary(
    fleet: Fleet,
    out: str,
    every: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    n_buckets: int = rentals.N_BUCKETS,
) -> DataFrame:
    """Update the daily summary from incoming billing lines, and return it for the period.

    The period defaults to the date range of the extracts received so far, and can grow unbounded.
    """
    settings = runner.get_or_create_settings(fleet.spark, out, n_buckets=n_buckets)
    rentals.maintain_summary(
        *_read_rental_stream(fleet, max_files), out, every, **settings
    ).awaitTermination()
    return rentals.read_summary(fleet.blocked, out, start, end)


def stream_presence_intervals(
    fleet: Fleet,
    out: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    n_buckets: int = rentals.N_BUCKETS,
) -> DataFrame:
    """Update vehicle stays from incoming billing lines."""
    settings = runner.get_or_create_settings(fleet.spark, out, n_buckets=n_buckets)
    rentals.maintain_stays(
        *_read_rental_stream(fleet, max_files), out, every, **settings
    ).awaitTermination()
    return _table(fleet, out, "stays")


def stream_band_alerts(
    fleet: Fleet,
    bands: str,
    out: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    n_buckets: int = rentals.N_BUCKETS,
) -> DataFrame:
    """Flag series-days outside their stored prediction interval as billing lines arrive."""
    settings = runner.get_or_create_settings(fleet.spark, out, n_buckets=n_buckets)
    inputs = *_read_rental_stream(fleet, max_files), read_store(fleet.spark, bands)
    rentals.maintain_alerts(*inputs, out, every, **settings).awaitTermination()
    return _table(fleet, out, "alerts")


def stream_weather_scores(
    fleet: Fleet,
    out: str,
    every: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Update observations and driving scores from incoming weather responses."""
    responses = _read_input_stream(fleet, "weather_responses", max_files)
    weather.maintain_scores(responses, out, every).awaitTermination()
    return _table(fleet, out, "scores").drop("fetched_at")
