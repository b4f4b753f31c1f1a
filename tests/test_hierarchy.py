import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fleetpanel.config import TARGET
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import hierarchy as hierarchy_jobs
from fleetpanel.jobs.reporting import publish
from fleetpanel.operators import hierarchy
from fleetpanel.plans.hierarchy import queries
from fleetpanel.sources.scratch import materialize
from tests.made_up import day

NODES_SCHEMA = (
    "unique_id string, level string, region_code int, spot_id long, vehicle_type string, ds date,"
    " y_base double, hist_mean double, n_series long"
)


def make_nodes(spark, values_by_path):
    """Build a DataFrame of hierarchy nodes from {path: (base forecast, historical mean)}."""
    rows = [
        ("/".join(map(str, path)), ["region", "spot", "series"][len(path) - 1])
        + (*path, None, None)[:3]
        + (day("01-01"), float(base), float(mean))
        + (
            sum(
                len(other) == 3 and other[: len(path)] == path
                for other in values_by_path
            ),
        )
        for path, (base, mean) in values_by_path.items()
    ]
    return spark.createDataFrame(rows, NODES_SCHEMA)


def assert_coherent(forecasts, columns):
    children = forecasts[forecasts["level"] != "region"]
    parent_ids = children["unique_id"].str.rsplit("/", n=1).str[0]
    child_sums = children.groupby([parent_ids, "ds"])[columns].sum()
    parents = forecasts.set_index(["unique_id", "ds"]).loc[child_sums.index, columns]
    assert len(child_sums) == (forecasts["level"] != "series").sum()
    assert np.allclose(child_sums, parents, atol=1e-4)


def test_reconciliation_uses_historical_shares_or_falls_back_to_equal_shares(spark):
    values = {(1,): (100, 80), (1, 1): (55, 40), (1, 2): (40, 40)}
    values |= {(1, 1, "a"): (30, 30), (1, 1, "b"): (20, 10), (1, 2, "a"): (35, 40)}
    values |= {(2,): (12, 0), (2, 3): (8, 0), (2, 3, "a"): (1, 5), (2, 3, "b"): (0, -5)}
    reconciled = hierarchy.reconcile_by_shares(
        make_nodes(spark, values), {"y_base": ""}
    ).toPandas()
    assert_coherent(reconciled, hierarchy.RECONCILIATION_METHODS)
    series = reconciled.query("level == 'series'").sort_values("unique_id")
    assert series[hierarchy.RECONCILIATION_METHODS].to_dict("list") == {
        "bottom_up": [30, 20, 35, 1, 0],
        "top_down": [37.5, 12.5, 50, 6, 6],
        "middle_out": [41.25, 13.75, 40, 4, 4],
    }


def test_least_squares_reconciliation_matches_summing_matrix_projection(spark):
    rng = np.random.default_rng(2)
    leaves = [
        (spot % 3, spot, f"t{n}")
        for spot in range(11)
        for n in range(rng.integers(1, 6))
    ]
    paths = list({leaf[:depth] for leaf in leaves for depth in (1, 2, 3)})
    summing_matrix = np.array(
        [[leaf[: len(path)] == path for leaf in leaves] for path in paths], float
    )
    y_base = rng.normal(0, 100, len(paths))
    nodes_df = make_nodes(
        spark, {path: (y, 0) for path, y in zip(paths, y_base, strict=True)}
    )

    actual = dict(
        hierarchy.reconcile_least_squares(nodes_df)
        .select("unique_id", "y_hat")
        .collect()
    )
    expected = summing_matrix @ np.linalg.lstsq(summing_matrix, y_base)[0]
    assert [actual["/".join(map(str, path))] for path in paths] == pytest.approx(
        expected
    )


def publish_panel(spark, path, histories):
    """Publish the histories as a panel that includes a few duplicate rows."""
    rows = [
        (
            day("01-02") + dt.timedelta(n),
            spot,
            vehicle_type,
            100 + spot % 2 if spot else None,
            float(y),
        )
        for (spot, vehicle_type), history in histories.items()
        for n, y in enumerate(history)
    ]
    schema = f"date date, spot_id long, vehicle_type string, region_code int, {TARGET} double"
    publish(spark.createDataFrame(rows + rows[:9], schema), path)


@pytest.mark.parametrize("n_days", [23, 140])
def test_autoregression_extrapolates_patterns_and_stays_bounded(spark, out, n_days):
    weekly = np.resize([0, 3, 1, 0, 0, 9, 20], n_days + 9)
    histories = {
        (1, "weekly"): weekly[:n_days],
        (1, "constant"): [0.1] * n_days,
        (2, "idle"): [0] * n_days,
        (2, "sudden"): [0] * (n_days - 2) + [1, 1000],
        (0, "no region"): [5] * n_days,
    }
    publish_panel(spark, out, histories)
    forecasts_df = hierarchy_jobs.hierarchical_forecast(Fleet(spark), out, horizon=9)
    result = forecasts_df.orderBy("ds").toPandas()
    by_node = result.groupby("unique_id")["auto"].agg(list)
    assert len(by_node) == 8 and by_node["101/1/weekly"] == pytest.approx(
        weekly[n_days:], abs=1e-3
    )
    assert by_node["101/1/constant"] == [0.1] * 9 and by_node["100/2/idle"] == [0] * 9
    assert np.abs(by_node["100/2/sudden"]).max() < 3000
    assert_coherent(
        result,
        [
            name
            for name in result
            if name.endswith(tuple(hierarchy.RECONCILIATION_METHODS))
        ],
    )


def test_prediction_intervals_cover_most_holdout_values(spark, out):
    rng = np.random.default_rng(4)
    seasonality = np.resize([1, 1, 1, 1, 2, 4, 3], 320)
    actuals = {
        (spot, vehicle_type): 10**spot * seasonality * rng.gamma(9, 1, 320)
        for spot in range(1, 7)
        for vehicle_type in "abc"
    }
    publish_panel(
        spark,
        out,
        {key: y[:300] for key, y in actuals.items()} | {(1, "idle"): [0] * 300},
    )
    intervals = hierarchy_jobs.hierarchical_bands(Fleet(spark), out).toPandas()
    assert_coherent(intervals, ["y_hat"])

    holdout = [
        (
            f"{100 + spot % 2}/{spot}/{vehicle_type}",
            day("01-02") + dt.timedelta(n),
            y[n],
            y[:300].mean(),
        )
        for (spot, vehicle_type), y in actuals.items()
        for n in range(300, 320)
    ]
    joined = intervals.merge(
        pd.DataFrame(holdout, columns=["unique_id", "ds", "y", "mean"])
    )
    assert len(joined) == 360
    assert 0.9 < joined["y"].between(joined["y_q025"], joined["y_q975"]).mean() < 0.99
    scaled_maes = [
        ((joined["y"] - joined[name]).abs() / joined["mean"]).mean()
        for name in ("y_hat", "mean")
    ]
    assert scaled_maes[0] < 0.6 * scaled_maes[1]


def test_fleet_hierarchy_forecasts_are_finite_and_coherent(spark, made_up_dir):
    intervals = queries.hierarchical_bands(spark, made_up_dir).toPandas()
    forecasts = queries.hierarchical_forecast(spark, made_up_dir).toPandas()
    joined = intervals.merge(forecasts, how="outer")
    assert len(joined) == 20 * joined["unique_id"].nunique()
    assert np.isfinite(joined.iloc[:, 3:]).all(axis=None)
    assert_coherent(joined, ["y_hat", "auto_top_down", "naive_middle_out"])
    assert (np.diff(joined[["y_q025", "y_q500", "y_q975"]]) >= 0).all()


def test_materialized_nodes_are_not_broadcast_despite_small_file_size(spark, capsys):
    values = {(1,): (9, 3), (1, 1): (6, 3), (1, 1, "a"): (4, 3), (1, 1, "b"): (0, 0)}
    reconciled_df = hierarchy.reconcile_by_shares(
        materialize(make_nodes(spark, values)), {"y_base": ""}
    )
    assert sorted(row.top_down for row in reconciled_df.collect()) == [0, 9, 9, 9]
    reconciled_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [unique_id" in plan
        and "BroadcastHashJoin [unique_id" not in plan
    )
