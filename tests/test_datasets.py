import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fleetpanel.config import TARGET
from fleetpanel.models import preprocessing
from fleetpanel.operators import sequences, training
from fleetpanel.plans.datasets import queries
from fleetpanel.plans.definitions import load_definition
from tests.made_up import day

ROWS_SCHEMA = (
    f"date date, spot_id long, vehicle_type string, inventory_est long, {TARGET} double"
)


def panel(spark, targets_by_spot):
    rows = [
        (day("01-02") + dt.timedelta(n), spot, "van", 1 + n % 3, y and float(y))
        for spot, targets in targets_by_spot.items()
        for n, y in enumerate(targets)
    ]
    return spark.createDataFrame(rows, ROWS_SCHEMA)


def test_minimum_coverage_threshold_is_inclusive(spark):
    df = panel(spark, {1: [5] * 10, 2: [5, 5, 5, 5, 0.0], 3: [5, 5, 5, -5, None]})
    coverage_df = training.coverage(df).select("spot_id", "is_kept")
    assert dict(coverage_df.collect()) == {1: True, 2: True, 3: False}


def test_gaps_are_forward_filled_then_backfilled_per_series(spark):
    df = panel(spark, {1: [None, 0.0, 4, -1, 6, None], 2: [0.0] * 6})
    filled_df = sequences.with_filled_target(df)
    windows_df = sequences.build_trailing_windows(
        filled_df, {"inventory_est": "stock"}, length=4
    )
    assert sorted(windows_df.drop("date", "vehicle_type").collect()) == [
        (1, 6, [4, 4, 4, 4], [1, 2, 3, 1]),
        (1, 6, [4, 4, 4, 6], [2, 3, 1, 2]),
    ]


def test_saved_scaler_inverse_transforms_values_to_won(spark, out):
    df = panel(spark, {1: [100, 250, 0.0]})
    exprs = {"y": F.log1p(TARGET), "flat": F.lit(0.1)}
    preprocessing.Standardizer.fit(df, exprs).save(spark, out)
    scaler = preprocessing.Standardizer.load(spark, out)
    restored = preprocessing.to_won(scaler.unscale("y", scaler.scale("y", exprs["y"])))
    constant = scaler.scale("flat", F.lit(2.1))
    unseen = scaler.scale("new", F.lit(1))
    result_df = df.select(TARGET, restored, constant, unseen)
    for y, *results in result_df.collect():
        assert results == [pytest.approx(y), pytest.approx(2), None]


def test_series_without_training_rows_falls_back_to_fleet_scaling(spark):
    df = panel(spark, {1: [10, 30], 2: [20], 3: [50]})
    scaled_df = preprocessing.normalize_per_series(df, df.filter("spot_id < 3"))
    result_df = scaled_df.filter("spot_id > 1").select(
        "spot_id", "y_center", "y_scale", "y_z"
    )
    assert sorted(result_df.collect()) == [(2, 20, 1, 0), (3, 20, 10, 3)]


def test_category_codes_are_lexicographic_and_reserve_zero_for_unknowns(spark):
    df = panel(spark, {2: [1], 10: [1], 7: [1], None: [1]})
    codes = preprocessing.fit_category_codes(
        df.filter("spot_id != 7"), ["vehicle_type", "spot_id"]
    )
    encoded_df = preprocessing.encode(df, codes, ["spot_id"]).select(
        "spot_id", "code_spot_id"
    )
    assert dict(encoded_df.collect()) == {10: 1, 2: 2, 7: 0, None: 0}


def test_standardizer_fits_many_columns_without_unpivot(spark, monkeypatch):
    df = spark.range(2)
    exprs = {f"x{n}": F.col("id") * 2 * n for n in range(12)}
    monkeypatch.setattr(type(df), "unpivot", None)
    scaler = preprocessing.Standardizer.fit(df, exprs)
    assert scaler.statistics == {f"x{n}": (n, n or 1) for n in range(12)}
    assert preprocessing.Standardizer.fit(df.filter("id < 0"), exprs).statistics == {}


def test_feature_scaling_codegen_stays_within_jit_limit(spark, made_up_dir, capsys):
    queries.standardize_features(spark, made_up_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert 0 < max(map(int, method_sizes)) <= 8000
