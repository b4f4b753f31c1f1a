import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpanel.config import TARGET
from fleetpanel.operators import explore
from fleetpanel.operators.moments import pairwise_correlations
from fleetpanel.operators.partitioning import exact_quantiles, number_rows
from fleetpanel.plans.definitions import load_definition
from fleetpanel.plans.explore import queries
from tests.compare import run_sql
from tests.made_up import day, make_fleet, line


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_are_numbered_in_order_across_partitions(spark, many_partitions):
    numbered_df, n_rows = number_rows(spark.range(1000), [F.desc("id")], "position")
    assert len(numbered_df.inputFiles()) > 1
    assert n_rows == 1000 and dict(numbered_df.collect()) == {
        i: 1000 - i for i in range(1000)
    }


@pytest.mark.parametrize("size", [1, 2, 501])
def test_exact_quantiles_interpolate_like_numpy(spark, many_partitions, size):
    values = np.random.default_rng(size).normal(size=size).clip(min=0).tolist()
    df = spark.createDataFrame(zip([*values, None]), "x double")
    quantiles = [0, 0.1, 0.5, 0.777, 1]
    assert exact_quantiles(df, "x", quantiles) == pytest.approx(
        np.quantile(values, quantiles)
    )
    assert exact_quantiles(df.where("x IS NULL"), "x", [0.5]) == [None]


def test_correlations_are_pairwise_complete_and_numerically_stable(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"trend": np.arange(30_000.0), "constant": 0.1, "never": np.nan})
    pdf["far"] = 1e12 + pdf["trend"] / 1000 + rng.normal(size=len(pdf))
    pdf["late"] = rng.normal(size=len(pdf))
    pdf.loc[:24_999, "late"] = np.nan
    pdf["flat_when_late"] = np.where(pdf["late"].isna(), rng.normal(size=len(pdf)), 0.3)
    df = spark.createDataFrame(pdf).replace(float("nan"), None).coalesce(2)

    actual = (
        pairwise_correlations(df, list(pdf))
        .toPandas()
        .set_index(["feature_a", "feature_b"])
    )
    expected = (pdf - pdf.median()).corr()
    for (a, b), (n_rows, r) in actual.iterrows():
        assert n_rows == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == pytest.approx(expected.loc[a, b], abs=1e-5, nan_ok=True)
    assert len(actual) == 36 and np.isnan(actual.loc[("late", "flat_when_late"), "r"])


def test_active_vehicles_are_within_five_percent_of_exact_count(spark):
    rng = np.random.default_rng(5)
    dates = [day("01-01") + dt.timedelta(n) for n in range(47)]
    rentals = [
        (dates[rng.integers(20)], f"V{rng.integers(9000)}") for _ in range(20_000)
    ]
    lines = [
        line(date, plate=plate, spot=1 + i % 2)
        for i, (date, plate) in enumerate(rentals)
    ]
    lines += [
        line("03-25", plate=None, source_file="revenue_202303.csv"),
        line("03-25", spot=9),
    ]
    spots = [(1, "경상도", None, None, None), (2, "대구광역시", None, None, None)]
    fleet = make_fleet(spark, lines, spots=spots)

    active_df = explore.active_vehicles(
        fleet.clean_rentals, fleet.directory, fleet.period
    )
    estimates = active_df.collect()
    assert sorted(row.date for row in estimates) == dates[5:]
    for row in estimates:
        for window_days, estimate in ((7, row.vehicles_7d), (28, row.vehicles_28d)):
            window_start = max(day("01-06"), row.date - dt.timedelta(window_days - 1))
            plates = {
                plate for date, plate in rentals if window_start <= date <= row.date
            }
            assert estimate == pytest.approx(len(plates), rel=0.05)


def test_monthly_quantile_rank_error_is_within_one_percent(spark, made_up_dir):
    panel_pdf = (
        run_sql(load_definition("daily_panel"), made_up_dir)
        .to_pandas()
        .dropna(subset=TARGET)
    )
    monthly_groups = panel_pdf.groupby(
        ["vehicle_type", panel_pdf["date"].map(lambda date: date.replace(day=1))]
    )
    estimates = queries.approx_rpv_quantiles(spark, made_up_dir).collect()
    assert len(estimates) == monthly_groups.ngroups
    for vehicle_type, month, n_rows, *quantiles in estimates:
        values = monthly_groups.get_group((vehicle_type, month))[TARGET]
        assert n_rows == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True):
            assert (values < estimate - 1e-6).sum() <= (q + 0.01) * n_rows + 1
            assert (values <= estimate + 1e-6).sum() >= (q - 0.01) * n_rows - 1
