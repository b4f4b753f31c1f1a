import datetime as dt
import math
import random
from collections import Counter
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpanel.jobs import store
from fleetpanel.operators import calendar, features, inventory, partitioning
from fleetpanel.operators.panel import Panel
from fleetpanel.period import Period
from fleetpanel.sources.table import Table
from tests.compare import assert_same_rows
from tests.made_up import day, make_fleet, make_input_df, line

THREE_RENTALS = [
    line("01-05", "01-07", "90,000", "V1", coupon_name="welcome"),
    line("01-07", "01-07", "10,000", "V1"),
    line("01-25", "01-26", "40,000", "V2"),
]


def collect_by_day(df, *columns):
    return {
        f"{date:%m-%d}": tuple(rest)
        for date, *rest in df.select("date", *columns).collect()
    }


def test_revenue_is_prorated_and_inventory_padded(spark):
    panel_df = make_fleet(spark, THREE_RENTALS).panel.days()
    daily_metrics = collect_by_day(
        panel_df.filter("vehicle_count > 0"),
        "total_rev",
        "vehicle_count",
        "coupon_count",
    )
    assert daily_metrics == {
        "01-06": (30_000, 1, 1),
        "01-07": (40_000, 1, 1),
        "01-25": (20_000, 1, 0),
        "01-26": (20_000, 1, 0),
    }
    inventory_counts = [
        n for _, (n,) in sorted(collect_by_day(panel_df, "inventory_est").items())
    ]
    assert inventory_counts == [1] * 4 + [2] * 13 + [1] * 9


def test_lags_use_only_prior_days_of_same_series(spark):
    other_spot_rental = line(
        "01-06", "01-20", "999,000", "V9", spot=2, coupon_name="welcome"
    )
    lagged_df = features.with_lags(
        make_fleet(spark, [*THREE_RENTALS, other_spot_rental]).panel.days()
    )
    columns = [
        "lag_1",
        "roll_mean_7",
        "roll_std_7",
        "utilization_7",
        "coupon_flag_prev1",
    ]
    lags = collect_by_day(lagged_df.filter("spot_id = 1"), *columns)
    assert lags["01-06"] == (None, None, None, None, 0)
    assert lags["01-07"] == (30_000, 30_000, None, 1, 1)
    assert lags["01-08"] == pytest.approx((40_000, 35_000, 7071.0678, 2, 1))
    assert lags["01-10"] == pytest.approx((0, 17_500, 20_615.5281, 1, 0))


def test_merges_overlapping_but_not_adjacent_intervals(spark):
    intervals = [(1, 10), (2, 3), (5, 6), (10, 12), (13, 14), (13, 14)]
    fleet = make_fleet(
        spark, [line(f"01-{start:02d}", f"01-{end:02d}") for start, end in intervals]
    )
    stays = inventory.stays(fleet.clean_rentals, pad_days=0).collect()
    merged = sorted(
        (stay.start_date.day, stay.end_date.day, stay.n_rentals) for stay in stays
    )
    assert merged == [(1, 12, 4), (13, 14, 1)]


RENTALS = st.tuples(
    st.integers(-20, 45),
    st.integers(0, 12),
    st.sampled_from(["A", "B", None]),
    st.integers(1, 2),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RENTALS, min_size=3, max_size=25), st.sampled_from([0, 1, 3, 15]))
def test_panel_matches_brute_force_daily_aggregation(spark, rentals, pad_days):
    def date(offset):
        return day("01-01") + dt.timedelta(offset)

    rentals = [*rentals, (10, 0, None, 1), (10, 0, None, 2)]
    lines = [
        line(date(start), date(start + n), "13,000", plate, spot)
        for start, n, plate, spot in rentals
    ]
    vehicle_days, revenue = set(), Counter()
    for start, n, plate, spot in rentals:
        vehicle_days |= {
            (date(d), spot, plate)
            for d in range(start - pad_days, start + n + pad_days + 1)
            if plate
        }
        revenue.update(
            {(date(d), spot): 13_000 / (n + 1) for d in range(start, start + n + 1)}
        )
    inventory_counts = Counter(
        (panel_date, spot) for panel_date, spot, _ in vehicle_days
    )

    fleet = make_fleet(spark, lines)
    rows = Panel.build(fleet.clean_rentals, fleet.period, pad_days).days().collect()
    assert len({(row.date, row.spot_id) for row in rows}) == len(rows) == 2 * 26
    for row in rows:
        assert row.inventory_est == inventory_counts[row.date, row.spot_id]
        assert row.total_rev == pytest.approx(revenue[row.date, row.spot_id])


def test_offday_runs_include_weekends_and_holiday_runs_do_not(spark):
    dates = ["01-22", "01-23", "01-24", "01-24", "01-31", "02-01"]
    holiday_rows = [(day(date), "new year") for date in dates]
    holidays_df = make_input_df(spark, "holidays", holiday_rows)
    january = Period(day("01-01"), day("01-31"))
    days = collect_by_day(
        calendar.calendar(holidays_df, january), "offday_run", "day_to_offday", "week"
    )
    assert [days[f"01-{n}"][0] for n in range(20, 26)] == [0, 4, 4, 4, 4, 0]
    assert (days["01-01"], days["01-25"], days["01-31"]) == (
        (1, 0, 52),
        (0, 3, 4),
        (1, 0, 5),
    )

    holiday_features = collect_by_day(
        calendar.build_holiday_features(holidays_df, january),
        "holiday_run",
        "holiday_offsets",
    )
    assert (holiday_features["01-21"], holiday_features["01-23"]) == (
        (0, [-2, -1]),
        (3, [-1, 0, 1]),
    )
    assert holiday_features["01-31"][0] == 2


def test_store_with_duplicate_key_is_not_published(spark, out, monkeypatch):
    fleet = make_fleet(
        spark, [*THREE_RENTALS, line(amount="unknown"), line(amount="0")]
    )
    original = store.build_feature_store(fleet, out).toArrow()
    assert original.shape == (26, 40)
    (quarantined,) = Table(spark, f"{out}/quarantine").read().collect()
    assert quarantined.total_revenue == "unknown"

    store_df = store.read_store(spark, out)
    duplicated_df = store_df.union(store_df.filter(F.col("date") == day("01-20")))
    with monkeypatch.context() as patch, pytest.raises(features.DuplicateKeyError):
        patch.setattr(features, "feature_table", lambda *args: duplicated_df)
        store.build_feature_store(fleet, out)
    assert_same_rows(store.read_store(spark, out).toArrow(), original)
    assert_same_rows(store.build_feature_store(fleet, out).toArrow(), original)


HISTORY = [
    *THREE_RENTALS,
    line("02-10", spot=2, source_file="revenue_202302.csv"),
    line("03-30", "2099-12-31", plate="V3", source_file="revenue_202303.csv"),
    line("01-02", plate="before the period", spot=5),
    line("04-03", plate="billed in advance", spot=6, source_file="revenue_202303.csv"),
]
INCREMENTAL_EXTRACTS = {
    "revenue_202304.csv": [
        line("04-10", spot=5),
        line("03-20", plate="late", label="전기"),
    ],
    "revenue_202306.csv": [line("06-10", is_business=True)],
    "revenue_202211.csv": [line("2022-11-20", spot=7)],
    "corrections.csv": [line("02-10", amount="-10,000", spot=2)],
}


@pytest.mark.parametrize("extract", INCREMENTAL_EXTRACTS)
def test_incremental_refresh_matches_full_rebuild(spark, out, extract):
    old_rows = set(store.store_daily_panel(make_fleet(spark, HISTORY), out).collect())
    fleet = make_fleet(
        spark,
        HISTORY
        + [row | {"source_file": extract} for row in INCREMENTAL_EXTRACTS[extract]],
    )
    rebuilt_df = fleet.panel.days()

    upserts = (
        store.refresh_daily_panel(fleet, out, extract).drop("merge_action").collect()
    )
    assert set(upserts) == set(rebuilt_df.collect()) - old_rows
    assert_same_rows(store.read_store(spark, out).toArrow(), rebuilt_df.toArrow())
    assert store.refresh_daily_panel(fleet, out, extract).isEmpty()
    assert_same_rows(store.read_store(spark, out).toArrow(), rebuilt_df.toArrow())


def test_refresh_rejects_missing_extract(spark, out):
    with pytest.raises(ValueError, match="revenue_202304"):
        store.refresh_daily_panel(make_fleet(spark, HISTORY), out, "revenue_202304.csv")


def test_inventory_attributes_match_daily_vehicle_means(spark):
    rng = random.Random(3)
    period = Period(day("01-10"), day("03-10"))
    # Synthetic rates, some large enough to cause permanent precision loss in a running sum of doubles.
    rates = [
        1e300,
        -3e22,
        1e15,
        0.0,
        None,
        math.nan,
        *(rng.uniform(2e4, 9e4) for _ in range(20)),
    ]
    dates = [
        None,
        day("02-01"),
        *(day("01-01") - dt.timedelta(n) for n in (9, 400, 30_000)),
    ]
    attributes_by_plate = {
        f"V{n}": (rng.choice(dates), rate) for n, rate in enumerate(rates)
    }
    stays = [
        (plate, spot, "a", start, start + dt.timedelta(rng.randrange(20)))
        for plate in [*attributes_by_plate, "unlisted"]
        for spot in rng.sample(range(6), 2)
        for start in [day("01-01") + dt.timedelta(rng.randrange(80))]
    ]
    daily_inventory = {}
    for plate, spot, _, start, end in stays:
        for date in (start + dt.timedelta(n) for n in range((end - start).days + 1)):
            if period.start <= date <= period.end:
                daily_inventory.setdefault((date, spot), []).append(
                    attributes_by_plate.get(plate, (None, None))
                )

    columns = [*inventory.STAY_KEY, "start_date", "end_date"]
    stays = spark.createDataFrame(stays, columns)
    vehicles_df = make_input_df(
        spark,
        "vehicles",
        [(plate, None, *rest) for plate, rest in attributes_by_plate.items()],
    )
    actual = inventory.compute_inventory_attributes(
        stays, vehicles_df, period
    ).collect()
    assert sorted((row.date, row.spot_id) for row in actual) == sorted(daily_inventory)
    for date, spot, _, *attributes in actual:
        spot_vehicles = daily_inventory[date, spot]
        ages = [(date - since).days / 365.25 for since, _ in spot_vehicles if since]
        valid_rates = [
            rate
            for _, rate in spot_vehicles
            if rate is not None and math.isfinite(rate)
        ]
        means = (
            pytest.approx(fmean(values), rel=1e-9) if values else None
            for values in (ages, valid_rates)
        )
        assert attributes == [len(spot_vehicles), *means]

    unmatched = inventory.compute_inventory_attributes(
        stays, vehicles_df.limit(0), period
    ).collect()
    assert len(unmatched) == len(actual) and {row[-2:] for row in unmatched} == {
        (None, None)
    }
    assert inventory.compute_inventory_attributes(
        stays, vehicles_df, Period()
    ).isEmpty()


def test_partition_count_scales_with_panel_size(spark, monkeypatch):
    lines = [
        line(spot=spot) | {"vehicle_type": f"type {spot % 8}"} for spot in range(1, 41)
    ]
    panel = make_fleet(spark, lines).panel
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10 * panel.period.n_days)
    for df in (panel.days(), features.build_lag_features(panel)):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in df.select(F.spark_partition_id()).collect()
        )
        assert partition_sizes.total() == 40 * 8 * panel.period.n_days
        assert max(partition_sizes.values()) <= 2.5 * partitioning.ROWS_PER_TASK
