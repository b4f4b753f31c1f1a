"""Test that query plans stay scalable and skewed keys are spread across partitions."""

import re
import threading
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetpanel.fleet import Fleet
from fleetpanel.jobs.forecast import load_daily_inputs
from fleetpanel.jobs.store import FeatureStore, build_feature_store
from fleetpanel.operators import features, inventory, panel, rentals, training
from fleetpanel.operators.partitioning import MAX_BROADCAST_ROWS, LookupTable
from fleetpanel.plans.explore.queries import segment_effects
from fleetpanel.sources import files
from fleetpanel.sources.scratch import materialize, shared_folder
from tests.compare import assert_same_rows


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_large_lookup_is_salted_to_spread_skewed_key(spark, as_if_large, plan_of):
    skewed_df = spark.range(9000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, id % 50, 7) AS key"
    )
    small_lookup = LookupTable.of(
        spark.range(40).selectExpr("id AS key", "id * 2 AS value"), ["key"]
    )
    salted_df = replace(small_lookup, n_rows=MAX_BROADCAST_ROWS + 1).join_to(
        skewed_df, "left"
    )

    assert "Broadcast" in plan_of(
        small_lookup.join_to(skewed_df)
    ) and "Broadcast" not in plan_of(salted_df)
    assert_same_rows(
        salted_df.toArrow(), small_lookup.join_to(skewed_df, "left").toArrow()
    )
    partition_ids_df = (
        salted_df.withColumn("task", F.spark_partition_id())
        .filter("key = 7")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


def test_large_lookup_is_not_broadcast_despite_small_file_size(spark, plan_of):
    lookup_df = materialize(spark.range(40).selectExpr("id AS key", "id * 2 AS value"))
    fact_df = spark.range(9000).selectExpr("id AS key")
    joined_df = LookupTable(lookup_df, ["key"], MAX_BROADCAST_ROWS + 1).join_to(
        fact_df, "left"
    )
    assert joined_df.toArrow()["value"].null_count == 9000 - 40
    assert "Broadcast" not in plan_of(joined_df)


def test_blocklist_above_broadcast_limit_rejects_same_rows(spark, made_up_dir):
    fleet = Fleet(spark, made_up_dir)
    large_blocklist = replace(fleet.blocked, n_rows=MAX_BROADCAST_ROWS + 1)
    valid_df = rentals.clean(fleet.input("rentals"), large_blocklist)
    assert_same_rows(valid_df.toArrow(), fleet.clean_rentals.toArrow())


def test_rentals_are_aggregated_before_any_shuffle(
    spark, made_up_dir, as_if_large, plan_of
):
    fleet = Fleet(spark, made_up_dir)
    plan = plan_of(panel.build_sparse_panel(fleet.clean_rentals, fleet.period))
    nodes = re.findall(
        r"Exchange hashpartitioning|partial_|FileScan parquet \[rental_start", plan
    )
    scan_indices = [i for i, node in enumerate(nodes) if node.startswith("FileScan")]
    assert [nodes[i - 1] for i in scan_indices] == ["partial_", "partial_"]
    assert "source_file" not in plan and "Python" not in plan


def test_dense_feature_rows_are_never_shuffled(
    spark, made_up_dir, as_if_large, plan_of
):
    fleet = Fleet(spark, made_up_dir)
    calendar_weather = features.build_calendar_weather_features(
        fleet.calendar, fleet.station_days
    )
    plan = plan_of(
        features.feature_table(fleet.panel, fleet.directory, calendar_weather)
    )
    plan_after_explode = plan[: plan.index("Generate explode")]
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_exploded_inventory_is_not_broadcast_despite_small_input_size(
    spark, made_up_dir, plan_of
):
    fleet = Fleet(spark, made_up_dir)
    calendar_weather = features.build_calendar_weather_features(
        fleet.calendar, fleet.station_days
    )
    store_df = materialize(
        features.feature_table(fleet.panel, fleet.directory, calendar_weather)
    )
    stays_df = materialize(fleet.stays)
    vehicles_df = fleet.input("vehicles")
    inventory_df = inventory.compute_inventory_attributes(
        stays_df, vehicles_df, fleet.period
    )
    assert "Exchange" not in plan_of(inventory_df).partition("Generate explode")[0]

    inputs_df = training.build_forecaster_inputs(store_df, fleet.calendar, inventory_df)
    inputs_df.toArrow()
    assert set(re.findall(r"(\w+Join) \[date#\d+, spot_id", plan_of(inputs_df))) == {
        "SortMergeJoin"
    }


def test_materialize_uses_shared_folder_and_cluster_requires_checkpoint_dir(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_training_series_are_selected_without_shuffling_store(
    spark, made_up_dir, out, as_if_large, plan_of
):
    fleet = Fleet(spark, made_up_dir)
    training_set = training.TrainingSet.select(build_feature_store(fleet, out))
    training_df = training_set.rows(
        load_daily_inputs(
            FeatureStore(fleet, out), training_set.series, training_set.period
        )
    )
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan_of(training_df))) == {
        "BroadcastHashJoin"
    }
    assert training_df.count() == fleet.training_rows.count() > 0


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of every ``DataFrameWriter.parquet`` write during the test."""
    original_write = DataFrameWriter.parquet
    plans = []
    lock = threading.Lock()

    def record_plan_and_write(writer, path):
        with lock:
            plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_segment_effects_merges_intervals_once(spark, made_up_dir, written_plans):
    assert not segment_effects(spark, made_up_dir).isEmpty()
    assert sum("island" in plan for plan in written_plans) == 1


def test_store_build_merges_intervals_once(spark, made_up_dir, out, written_plans):
    assert not build_feature_store(Fleet(spark, made_up_dir), out).isEmpty()
    assert sum("island" in plan for plan in written_plans) == 1


def test_fleet_reuses_panel_from_store_build(spark, made_up_dir, out, written_plans):
    fleet = Fleet(spark, made_up_dir)
    assert build_feature_store(fleet, out).count() == fleet.panel.days().count()
    assert sum("island" in plan for plan in written_plans) == 1


def test_store_is_partitioned_by_quarter_without_sorting_wide_rows(
    spark, made_up_dir, out, monkeypatch
):
    fleet = Fleet(spark, made_up_dir)
    with monkeypatch.context() as patch:
        patch.setattr(files, "arrow_finds", lambda uri: False)
        spark_sorted_df = build_feature_store(fleet, f"{out}/sorted")
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    streamed_df = build_feature_store(fleet, f"{out}/streamed")
    assert_same_rows(streamed_df.toArrow(), spark_sorted_df.toArrow())
