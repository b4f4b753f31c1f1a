"""Weather bulletins: point-in-time forecasts and forecast error metrics."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import HORIZON_DAYS, WEATHER_MEASURES, STATION_DAY_KEY
from fleetpanel.operators import weather
from fleetpanel.period import Period


def _deduplicate_bulletins(bulletins: DataFrame) -> DataFrame:
    """Return one row per station, issue time and forecast date."""
    key = ["region_code", "issued_at", F.col("forecast_date").alias("date")]
    return bulletins.groupBy(*key).agg(*weather.distinct_means())


def get_forecast_as_of(
    bulletins: DataFrame, observed: DataFrame, origin: dt.date
) -> DataFrame:
    """Return the scored forecast for the 20 days after ``origin``, as of the end of that day.

    Each measure takes its latest non-null value, so older bulletins fill gaps in newer ones. The
    first day's lagged rainfall comes from ``observed``. Station-days without any data are omitted.
    """

    def latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("issued_at"))).alias(name)

    horizon = Period.following(origin, HORIZON_DAYS)
    issued = _deduplicate_bulletins(
        bulletins.filter(F.col("issued_at").cast("date") <= origin)
    )
    forecast = (
        issued.filter(horizon.contains())
        .groupBy(*STATION_DAY_KEY)
        .agg(*map(latest_non_null, WEATHER_MEASURES))
    )
    days = forecast.unionByName(observed.filter(F.col("date") == origin))
    return weather.with_weather_scores(days, include_next_days=True).filter(
        horizon.contains()
    )


def compute_errors_by_lead_time(bulletins: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of each measure by forecast lead time in days.

    A value counts once per bulletin, and only if the same measure was observed on that day.
    """
    joined = (
        _deduplicate_bulletins(bulletins)
        .alias("said")
        .join(observed.alias("seen"), STATION_DAY_KEY)
    )
    errors = joined.select(
        F.datediff("date", F.col("issued_at").cast("date")).alias("lead_days"),
        *(
            (F.col(f"said.{name}") - F.col(f"seen.{name}")).alias(name)
            for name in WEATHER_MEASURES
        ),
    )
    return (
        errors.unpivot("lead_days", list(WEATHER_MEASURES), "measure", "error")
        .dropna()
        .groupBy("measure", "lead_days")
        .agg(
            F.count("*").alias("n"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        )
    )
