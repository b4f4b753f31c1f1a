"""Test report queries against hand-calculated values for a minimal fleet.

The period is 6 to 31 January. Each of two spots has one vehicle on all 26 days. Spot 1 earns
10,000 on each of the 13 odd days, with a coupon on the 9th, and spot 2 earns 52,000 on the 18th.
"""

import pytest

from fleetpanel.fleet import Fleet
from fleetpanel.operators import land, sequences
from fleetpanel.operators.training import TrainingSet
from fleetpanel.plans.catalog import all_queries
from fleetpanel.sources.table import Table
from tests.made_up import day, line, make_price_body, response, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rental_rows = [
        line(f"01-{n:02}", coupon_name="x" if n == 9 else None) for n in range(7, 32, 2)
    ]
    rainfall_by_date = {day(f"01-{n:02}"): 12.0 * (n == 18) for n in range(6, 31)}
    prices = enumerate([("a", "100"), ("b", "300"), ("c", "900")])
    rows_by_table = {
        "rentals": [*rental_rows, line("01-18", amount="52,000", plate="V2", spot=2)],
        "spots": [
            (1, "서울특별시", "east", 37.0, 127.0),
            (2, "서울특별시", "west", 38.0, 127.0),
        ],
        "vehicles": [
            ("V1", "경형", day("2020-07-01"), 30.0),
            ("V2", "경형", day("2019-01-18"), 50.0),
        ],
        "station_weather": [
            (108, date, 20.0, 50.0, rainfall, 0.0, 12.0)
            for date, rainfall in rainfall_by_date.items()
        ],
        "parcels": [
            (pnu, lat, 127.0) for pnu, lat in zip("abcd", (37.0, 37.0, 38.0, 38.0))
        ],
        "price_responses": [
            response(n, make_price_body(price), pnu=pnu, price_year=2023)
            for n, (pnu, price) in prices
        ],
        "population": [
            ("서울특별시", "east", "q", "20-29", 70),
            ("서울특별시", "west", "q", "20-29", 40),
        ],
        "weather_responses": [
            response(1, "", 503, region_code=108, obs_date=day("01-31"))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


@pytest.fixture
def query(spark, folder):
    return lambda name: all_queries()[name](spark, folder)


def assert_rows(df, *expected):
    assert [list(row) for row in sorted(df.collect())] == [
        [pytest.approx(x) if isinstance(x, float) else x for x in row]
        for row in expected
    ]


def test_weather_effects_groups_workday_revenue_by_rainfall_bucket(query):
    # The 17 workdays with weather data total 8 * 10,000 + 52,000 in revenue across 34 rows.
    assert_rows(
        query("weather_effects").filter("factor = 'p' AND NOT is_offday"),
        ("p", 0, False, 32, 2500.0, 2500 * 34 / 132_000),
        ("p", 20, False, 2, 26_000.0, 26_000 * 34 / 132_000),
    )


def test_coupon_effects_reports_zero_revenue_for_day_after_coupon(query):
    day_after_coupon_df = query("coupon_effects").filter("coupon_flag_prev1 = 1")
    assert_rows(day_after_coupon_df, ("Microcar", False, 1, 1, 0.0, 0.0, 0.0))


def test_vehicle_age_group_changes_on_anniversary(query):
    assert_rows(
        query("rpv_by_vehicle_age").drop("vehicle_type"),
        (2, 1, 26, 130_000.0, 5000.0),
        (3, 1, 12, 0.0, 0.0),
        (4, 1, 14, 52_000.0, 52_000 / 14),
    )
    inventory_df = query("inventory_attributes").filter(
        "spot_id = 2 AND date = '2023-01-18'"
    )
    assert_rows(
        inventory_df.select("avg_vehicle_age_inv", "avg_standard_rate_inv"), (4.0, 50.0)
    )


def test_training_profile_and_autocorrelation_include_only_alternating_series(query):
    assert_rows(query("training_profile"), (day("01-07"), day("01-31"), 25, 1, 13))
    autocorrelation_df = query("revenue_autocorrelation").filter(
        "lag_days IN (1, 2, 26)"
    )
    assert_rows(
        autocorrelation_df.drop("vehicle_type"),
        (1, 1, -25 / 26),
        (1, 2, 24 / 26),
        (1, 26, 0.0),
    )


def test_higher_rpv_spot_has_lower_land_price_and_more_residents(query):
    spots_df = query("enrich_spots")
    assert_rows(
        spots_df.drop("region_name"),
        (1, "east", 2, 2, 200.0, 70),
        (2, "west", 2, 1, 900.0, 40),
    )
    # Revenue per vehicle-day is 130,000 / 26 = 5,000 for spot 1 and 52,000 / 26 = 2,000 for spot 2.
    effects_df = query("spot_context_effects")
    assert_rows(effects_df, ("land_price", 2, -1.0, -1.0), ("residents", 2, 1.0, 1.0))


def test_parcel_prices_plan_evaluates_parsing_udf_once(spark, folder):
    prices_df = land.parcel_prices(
        land.parse_prices(Fleet(spark, folder).input("price_responses"))
    )
    assert (
        prices_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )


def test_missing_weather_day_is_reported_and_retains_revenue(query):
    assert_rows(query("missing_weather_days"), (108, day("01-31"), True, 1, 503))
    rental_days_df = query("rental_day_weather")
    assert_rows(
        rental_days_df.groupBy("has_data").sum("total_rev"),
        (False, 10_000.0),
        (True, 172_000.0),
    )


def test_validation_horizon_ends_on_last_day_of_period(query):
    panel_df = query("daily_panel").filter("spot_id = 1")
    frames_df = sequences.build_horizon_frames(
        panel_df, TrainingSet.select(panel_df, holdout_days=2), {}, [], 3
    )
    assert_rows(
        frames_df.filter("split = 'validation'").select(
            "origin", "y_history", "y_future"
        ),
        (day("01-29"), [10_000, None, 10_000], [None, 10_000]),
    )
