import math

import pytest

from fleetpanel.fleet import Fleet
from fleetpanel.operators import bulletins
from fleetpanel.plans.weather import queries
from tests.made_up import LAST_DAY, at, day, make_fleet


def said(issue_date, target_date, rh=50.0, p=0.0, code=108, hour=6):
    return code, at(issue_date, hour), day(target_date), 20.0, rh, p, 0.0, 12.0


def seen(date, rh=50.0, p=0.0, code=108):
    return code, day(date), 20.0, rh, p, 0.0, 12.0


def inputs(spark, forecasts, observations):
    fleet = make_fleet(spark, weather_forecasts=forecasts, station_weather=observations)
    return fleet.input("weather_forecasts"), fleet.station_days


def test_forecast_uses_latest_values_as_of_origin(spark):
    forecasts = [
        said("01-09", "01-11", rh=10.0, p=4.0),
        *[said("01-10", "01-11", rh=20.0, p=math.nan, hour=23)] * 2,
        said("01-10", "01-11", rh=40.0, p=None, hour=23),
        said("01-11", "01-11", rh=99.0, hour=0),
        said("01-10", "01-10", p=99.0),
        said("01-10", "01-30", rh=70.0),
        said("01-10", "01-31"),
    ]
    observations = [
        seen("01-10", p=7.0),
        seen("01-11", rh=99.0),
        seen("01-10", p=1.0, code=143),
    ]
    outlook_df = bulletins.get_forecast_as_of(
        *inputs(spark, forecasts, observations), day("01-10")
    )
    assert sorted(
        outlook_df.select("region_code", "date", "rh", "p", "rain_mm_lag1").collect()
    ) == [
        (108, day("01-11"), 30, 4, 7),
        (108, day("01-12"), None, None, 4),
        (108, day("01-30"), 70, 0, None),
        (143, day("01-11"), None, None, 1),
    ]


def test_forecast_errors_exclude_duplicates_and_missing_observations(spark):
    forecasts = [
        *[said("01-09", "01-10", rh=57.0)] * 2,
        said("01-09", "01-10", rh=49.0, hour=18),
        said("01-05", "01-10", rh=30.0),
        said("01-09", "01-11"),
        said("01-09", "01-12"),
    ]
    observations = [seen("01-10"), seen("01-11", rh=math.nan)]
    errors_df = bulletins.compute_errors_by_lead_time(
        *inputs(spark, forecasts, observations)
    )
    humidity_errors = errors_df.filter("measure = 'rh'").drop("measure").collect()
    assert sorted(humidity_errors) == [(1, 2, 3, 4, 5), (5, 1, -20, 20, 20)]


def test_weather_outlook_starts_after_last_extract_date(spark, made_up_dir):
    rows = (
        queries.weather_outlook(spark, made_up_dir)
        .filter("region_code = 108")
        .collect()
    )
    assert sorted((row.date - LAST_DAY).days for row in rows) == list(range(1, 21))
    assert all(0 <= row.weather_score <= 1 for row in rows)


def test_weather_forecasts_input_is_optional(spark, tmp_path):
    for fleet in (Fleet(spark), Fleet(spark, str(tmp_path))):
        assert fleet.optional_input("weather_forecasts").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Fleet(spark, weather_forecasts=f"{tmp_path}/typo").optional_input(
            "weather_forecasts"
        )
