"""Each query starts a new stream, processes all available input and returns the output table."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import PANEL_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import streams
from fleetpanel.jobs.reporting import publish
from fleetpanel.sources.scratch import scratch_folder


def stream_rental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rentals into clean and quarantine tables, and return counts and amounts per extract."""
    return streams.stream_rental_ingest(Fleet(spark, data_dir), scratch_folder(spark))


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue, rented vehicles and coupons per series and day."""
    return streams.stream_daily_summary(Fleet(spark, data_dir), scratch_folder(spark))


def stream_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the vehicle presence intervals."""
    return streams.stream_presence_intervals(
        Fleet(spark, data_dir), scratch_folder(spark)
    )


def stream_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the latest observation and score per station and day."""
    return streams.stream_weather_scores(Fleet(spark, data_dir), scratch_folder(spark))
