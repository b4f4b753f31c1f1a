"""Test that idle series are stored in full, in separate columnar files that readers can skip."""

from pathlib import PurePath

import pytest

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import forecast
from fleetpanel.jobs.store import FeatureStore, build_feature_store
from fleetpanel.operators import explore, features, hierarchy, partitioning
from fleetpanel.plans.explore.queries import weather_effects
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources import files
from fleetpanel.sources.batches import replicate_template_days
from fleetpanel.sources.table import FILLER, MAIN, Table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def store(spark, made_up_dir, tmp_path_factory):
    fleet = Fleet(spark, made_up_dir)
    path = str(tmp_path_factory.mktemp("store") / "일별 store")
    build_feature_store(fleet, path)
    return FeatureStore(fleet, path)


def get_input_file_prefixes(df):
    return {PurePath(path).name.partition("-")[0] for path in df.inputFiles()}


def test_idle_series_are_stored_separately_and_match_feature_table(store):
    fleet = store.fleet
    calendar_weather_df = features.build_calendar_weather_features(
        fleet.calendar, fleet.station_days
    )
    expected_df = features.feature_table(
        fleet.panel, fleet.directory, calendar_weather_df
    )
    assert_same_rows(store.days().toArrow(), expected_df.toArrow())
    n_filler_rows = Table(fleet.spark, store.path).read(kind=FILLER).count()
    assert n_filler_rows == fleet.panel.idle_series().count() * fleet.period.n_days > 0


@pytest.mark.parametrize("is_reached", [True, False])
def test_filler_rows_are_written_with_or_without_arrow_filesystem_access(
    spark, out, monkeypatch, is_reached
):
    assert not files.arrow_finds("unheard-of://host/table")
    monkeypatch.setattr(files, "arrow_finds", lambda uri: is_reached)
    rows = [(1, None, 0), (2, None, 0), (1, 7, 0)]
    template_df = spark.createDataFrame(rows, "date int, region int, spot int")
    series_df = spark.createDataFrame(
        [(None, 1), (7, 2), (8, 3)], "region int, spot int"
    )
    stored_df = Table(spark, out).replace(
        template_df, filler=replicate_template_days(template_df, series_df, ["region"])
    )
    expected = [*rows, (1, None, 1), (2, None, 1), (1, 7, 2)]
    assert sorted(map(tuple, stored_df.collect()), key=str) == sorted(expected, key=str)
    assert get_input_file_prefixes(stored_df) == (
        {MAIN, FILLER} if is_reached else {MAIN}
    )


def test_model_inputs_read_filler_files_only_when_idle_series_are_requested(store):
    panel = store.fleet.panel
    for series_df, reads_filler in (
        (panel.active().series, False),
        (panel.series, True),
    ):
        inputs_df = forecast.load_daily_inputs(
            store, series_df, store.period.widened(3, 3)
        )
        assert (FILLER in get_input_file_prefixes(inputs_df)) == reads_filler
        assert inputs_df.count() == series_df.count() * store.period.n_days


def test_active_days_skip_filler_files_and_keep_all_rows_with_inventory_or_revenue(
    store,
):
    active_df = store.active_days(store.period)
    predicate = "inventory_est > 0 OR rev_per_vehicle > 0"
    assert get_input_file_prefixes(active_df) == {MAIN}
    assert_same_rows(
        *(df.filter(predicate).toArrow() for df in (active_df, store.days()))
    )


def test_node_histories_are_unchanged_with_one_row_per_idle_series(store):
    actual, expected = (
        hierarchy.build_node_histories(hierarchy.to_leaf_rows(df), store.period)
        .toArrow()
        .sort_by("unique_id")
        for df in (store.eventful_days(store.period), store.days())
    )
    assert actual.drop_columns("y").equals(expected.drop_columns("y"))
    for actual_y, expected_y in zip(
        actual["y"].to_pylist(), expected["y"].to_pylist(), strict=True
    ):
        assert actual_y == pytest.approx(expected_y, rel=1e-12)


def test_sorted_store_rows_use_half_size_partitions(store, monkeypatch):
    fleet = store.fleet
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", fleet.period.n_days)
    calendar_weather_df = features.build_calendar_weather_features(
        fleet.calendar, fleet.station_days
    )
    active_df, _ = features.build_active_and_idle_features(
        fleet.panel, fleet.directory, calendar_weather_df
    )
    assert active_df.rdd.getNumPartitions() == 2 * fleet.panel.active().series.count()


def test_weather_effects_are_unchanged_when_filler_files_are_skipped(
    spark, made_up_dir, store, monkeypatch
):
    monkeypatch.setattr(Workspace, "feature_store", lambda self: store.path)
    effects_df = weather_effects(spark, made_up_dir)
    assert get_input_file_prefixes(effects_df) == {MAIN}
    assert_same_rows(
        effects_df.toArrow(), explore.weather_effects(store.days()).toArrow()
    )
