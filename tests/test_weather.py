from pathlib import Path

import pytest

from fleetpanel.config import WEATHER_MEASURES
from fleetpanel.functions.weather import ComfortParams, weather_score
from fleetpanel.jobs import weather as weather_jobs
from fleetpanel.operators import responses, weather
from fleetpanel.sources.table import Table
from fleetpanel.sources.weather_cache import WeatherCache
from tests.made_up import day, make_fleet, make_input_df, response, make_weather_body


def answer(response_id, body, date="01-06", code=108, **changes):
    return response(response_id, body, region_code=code, obs_date=day(date), **changes)


def make_temperature_body(temperature):
    return make_weather_body({"avgTa": temperature})


def test_weather_score_is_bounded_and_null_if_any_measure_is_missing(spark):
    rows = [
        (25, 60, 5, 3, 8),
        (20, 0, 0, 0, 12),
        (20, -500, 0, 0, 99),
        (90, 200, 999, 99, -99),
    ]
    rows += [
        tuple(None if i == null_idx else 5 for i in range(5)) for null_idx in range(5)
    ]
    weather_df = spark.createDataFrame(
        rows, ", ".join(f"{name} int" for name in WEATHER_MEASURES)
    )
    scores = [score for (score,) in weather_df.select(weather_score()).collect()]
    assert scores == [pytest.approx(0.5491148173), pytest.approx(1), 1, 0] + [None] * 5

    temperature_only_params = ComfortParams(25, 2, 1, 0, 0, 0, 0)
    assert (
        weather_df.select(weather_score(comfort=temperature_only_params)).first()[0]
        == 1
    )


def test_parse_responses_applies_per_field_defaults(spark):
    cases = [
        (
            {"avgTa": "1.5", "avgRhm": "60", "sumRn": "", "avgWs": ""},
            (1.5, 60, 0, 2, 0),
        ),
        (
            {"avgTa": "", "avgRhm": "  ", "sumRn": None, "ssDur": ""},
            (None, None, 0, 2, None),
        ),
        (
            {"avgTa": -2, "avgRhm": 1e25, "sumRn": " 0.5 ", "avgWs": "-"},
            (-2, 1e25, 0.5, None, 0),
        ),
        (
            {"avgTa": True, "avgRhm": [1], "sumRn": "NaN", "avgWs": {}, "ssDur": "1d"},
            (None,) * 5,
        ),
    ]
    response_log = [
        answer(n, make_weather_body(item, {"avgTa": "99"}))
        for n, (item, _) in enumerate(cases)
    ]
    parsed_df = weather.parse_responses(
        make_input_df(spark, "weather_responses", response_log)
    ).orderBy("response_id")
    assert [tuple(row.content) for row in parsed_df.collect()] == [
        expected for _, expected in cases
    ]


def test_rejects_malformed_failed_and_timed_out_responses(spark):
    # Synthetic malformed bodies: invalid JSON or no valid first item.
    bodies = [
        make_temperature_body(1)[:-1],
        make_temperature_body(1) + " trailing",
        make_temperature_body(1) * 2,
        "",
        "null",
        "[]",
        "slow down",
    ]
    bodies += [
        make_weather_body(),
        make_weather_body("text", {}),
        make_temperature_body(1).replace("[", "").replace("]", ""),
    ]
    response_log = [answer(n, body) for n, body in enumerate(bodies)]
    response_log += [
        answer(50, make_temperature_body(1), status=500),
        answer(51, None, status=None),
    ]
    invalid_df = responses.get_invalid_responses(
        weather.parse_responses(make_input_df(spark, "weather_responses", response_log))
    )
    problem_counts = dict(invalid_df.groupBy("problem").count().collect())
    assert problem_counts == {"unreadable_body": len(bodies), "failed": 1, "timeout": 1}


def test_rerun_overwrites_one_station_partition_and_lists_missing_days_for_retry(
    spark, out
):
    response_log = [
        answer(1, make_temperature_body(1)),
        answer(2, make_temperature_body(2), code=159),
        answer(3, "", "01-07"),
    ]
    weather_jobs.collect_weather(make_fleet(spark, weather_responses=response_log), out)
    (csv_path,) = Path(out).glob("data/*/region_code=108/*.csv")
    assert csv_path.read_text().splitlines() == [
        "date,T,RH,P,W,S",
        "20230106,1.0,0.0,0.0,2.0,0.0",
    ]
    assert Table(spark, f"{out}/retry").read().collect() == [
        (108, day("01-07"), 1, 200)
    ]

    response_log += [
        answer(4, make_temperature_body(5)),
        answer(5, make_temperature_body(6), code=159),
        answer(6, make_temperature_body(7), "01-09"),
    ]
    fleet = make_fleet(spark, weather_responses=response_log)
    rerun_df = weather_jobs.collect_weather(
        fleet, out, day("01-06"), day("01-08"), [108]
    )
    assert rerun_df.select("date", "t").collect() == [(day("01-06"), 5)]
    cached_rows = WeatherCache(spark, out).read().select("region_code", "t").collect()
    assert sorted(cached_rows) == [(108, 5), (159, 2)]
    retry_rows = (
        Table(spark, f"{out}/retry").read().select("date", "n_attempts").collect()
    )
    assert sorted(retry_rows) == [(day("01-07"), 1), (day("01-08"), 0)]


def test_upsert_is_idempotent_for_weather_measures(spark, out):
    archive_rows = [
        (108, day(date), 1, 1, 1, 1, 1) for date in ("2022-12-31", "01-06", "01-07")
    ]
    failed_response = answer(2, make_temperature_body(9), "01-07", status=500)
    response_log = [
        answer(1, make_temperature_body("")),
        failed_response,
        answer(3, make_temperature_body(3), "01-08"),
    ]
    fleet = make_fleet(
        spark, station_weather=archive_rows, weather_responses=response_log
    )
    weather_jobs.store_weather_archive(fleet, out)
    first_run_rows = sorted(weather_jobs.upsert_weather(fleet, out).collect())
    assert [(row.t, row.merge_action) for row in first_run_rows] == [
        (1, "kept"),
        (None, "updated"),
        (1, "kept"),
        (3, "inserted"),
    ]
    second_run_rows = sorted(weather_jobs.upsert_weather(fleet, out).collect())
    assert [row[:-1] for row in second_run_rows] == [row[:-1] for row in first_run_rows]


def test_rerun_returns_only_rows_in_requested_date_range(spark, out):
    response_log = [
        answer(1, make_temperature_body(1), code=159),
        answer(2, make_temperature_body(2)),
        answer(3, make_temperature_body(3), "02-10"),
    ]
    fleet = make_fleet(spark, weather_responses=response_log)
    assert weather_jobs.collect_weather(fleet, out).count() == 3
    february_df = weather_jobs.collect_weather(fleet, out, day("02-01"), day("02-28"))
    assert february_df.select("region_code", "date").collect() == [(108, day("02-10"))]
