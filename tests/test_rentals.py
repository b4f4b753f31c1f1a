import pytest
from pyspark.sql import functions as F

from fleetpanel.functions import money
from fleetpanel.jobs import ingest
from fleetpanel.operators import rentals, spots
from fleetpanel.period import Period
from fleetpanel.sources.table import Table
from tests.made_up import at, day, make_fleet, make_input_df, line


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {
        "84,310": 84310,
        " -1,200.50 ": -1200.5,
        "007": 7,
        ", 5,": 5,
        "-0.0": 0,
        " 0,0": 0,
    }
    malformed = [
        "1e3",
        "+5",
        "5.",
        ".5",
        "1 000",
        "５",
        "7\n",
        "\t7",
        "NaN",
        "0x0",
        "-",
        "3원",
    ]
    texts = [*valid, *malformed, "", " , ", None]
    parsed_df = spark.createDataFrame(zip(texts), "text string").select(
        "text",
        money.parse_amount("text"),
        money.is_malformed_amount("text"),
        money.is_zero("text"),
    )
    for text, amount, is_malformed, is_zero in parsed_df.collect():
        assert amount == valid.get(text)
        assert bool(is_malformed) == (text in malformed)
        assert bool(is_zero) == (amount == 0)


def test_quarantine_records_first_failed_rule_and_raw_values(spark, out):
    invalid_lines = {
        "not_personal": line(spot=66, amount="0", is_business=None),
        "blocked_spot": line(spot=66, amount="0"),
        "zero_amount": line(amount="0.0", insurance_fee="0"),
        "zero_fee": line(amount="much", insurance_fee=" 0"),
        "bad_amount": line(amount="much", end=None),
        "missing_date": line(end=None, spot=None),
        "reversed_dates": line("01-10", "01-09", label=None),
        "missing_key": line(spot=None),
    }
    same_day_reversed_times = line(
        rental_start=at("01-10", 20), amount=None, plate=None
    )
    fleet = make_fleet(
        spark,
        [*invalid_lines.values(), same_day_reversed_times],
        blocked_spots=[(66,), (None,)],
    )

    (valid_row,) = ingest.clean_rentals(fleet, out).collect()
    assert (valid_row.rental_days, valid_row.daily_rev, valid_row.vehicle_type) == (
        1,
        None,
        "Microcar",
    )
    assert fleet.clean_rentals.select(*valid_row.asDict()).collect() == [valid_row]
    quarantined = [
        row.asDict() for row in Table(spark, f"{out}/quarantine").read().collect()
    ]
    assert {row.pop("reason"): row for row in quarantined} == invalid_lines


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (["202301"], (day("01-06"), day("01-31"), 26, 1, 0)),
        (["202402", "202311", "202402"], (day("11-06"), day("2024-02-29"), 116, 2, 2)),
        (["202313", "202300", "000001", "2023011", "20231"], (None, None, 0, 0, 0)),
    ],
)
def test_period_is_inferred_from_extract_filenames(spark, months, expected):
    filenames = [f"revenue_{month}.csv" for month in months] + [
        "revenue_201001.csv\n",
        "old.csv",
    ]
    rentals_df = make_input_df(
        spark, "rentals", [line(source_file=name) for name in filenames]
    )
    assert tuple(rentals.describe_period(rentals_df).first()) == expected


def test_audit_counts_duplicates_across_extracts(spark):
    duplicates = [line()] * 3 + [line(source_file="revenue_202303.csv")] * 2
    fleet = make_fleet(spark, [*duplicates, line(coupon_name="")])
    audit_df = rentals.audit_lines(fleet.input("rentals"), fleet.blocked)
    assert sorted(audit_df.collect()) == [
        ("revenue_202301.csv", "accepted", 4, 2, 0, 40_000),
        ("revenue_202303.csv", "accepted", 2, 2, 2, 20_000),
    ]


def test_spot_directory_keeps_first_address_with_nulls_last(spark):
    rows = [
        (1, None, "a", 1.0, 1.0),
        (1, "경상도", None, 1.0, 1.0),
        (1, "경상도", "z", None, 2.0),
    ]
    assert spots.directory(make_input_df(spark, "spots", rows)).collect() == [
        (*rows[2], 143, 3)
    ]


def test_empty_period_matches_and_generates_no_rows(spark):
    spine_df = (
        Period(day("01-01"), day("01-03")).spine(spark).withColumn("end", F.col("date"))
    )
    empty = Period(day("01-01"), day("01-03")).after(day("01-03"))
    assert (spine_df.count(), empty, empty.widened(5, 5).n_days) == (3, Period(), 0)
    assert (
        spine_df.filter(empty.contains()).isEmpty()
        and empty.spread(spine_df, "date", "end").isEmpty()
    )
    with pytest.raises(ValueError):
        Period(day("01-03"), day("01-01"))
