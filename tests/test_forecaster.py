import datetime as dt
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpanel.config import (
    FORECAST_QUANTILES,
    PANEL_KEY,
    SERIES_KEY,
    TARGET,
    TRAIN_CUTOFF,
)
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import forecast as forecast_jobs
from fleetpanel.jobs.reporting import publish
from fleetpanel.jobs.store import FeatureStore
from fleetpanel.models import forecaster, quantile
from fleetpanel.models.design import DesignMatrix
from fleetpanel.models.forecaster import Forecaster
from fleetpanel.models.quantile import QuantileModel, fit_quantiles
from fleetpanel.operators.training import TrainingSet, is_train
from fleetpanel.period import Period
from fleetpanel.plans.definitions import load_definition
from fleetpanel.plans.forecast import queries
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.schemas import MissingColumnsError
from fleetpanel.sources.scratch import materialize
from fleetpanel.sources.table import Table
from tests.compare import run_sql
from tests.made_up import LAST_DAY, at, make_input_df


@pytest.fixture(scope="module")
def validation(spark, made_up_dir):
    return queries.train_forecaster(spark, made_up_dir).toPandas()


@pytest.fixture
def work(spark, made_up_dir, validation, monkeypatch):
    """Return a workspace with a trained forecaster; any attempt to retrain it fails."""
    monkeypatch.delattr(Forecaster, "fit")
    return Workspace(spark, made_up_dir)


@pytest.fixture(scope="module")
def defined(made_up_dir):
    return lambda name: run_sql(load_definition(name), made_up_dir).to_pandas()


def keys(pdf, key_cols=PANEL_KEY):
    return sorted(pdf[key_cols].itertuples(index=False))


def assert_quantiles_ordered(forecasts):
    quantiles = forecasts.filter(like="y_q").to_numpy()
    assert (
        len(quantiles)
        and np.isfinite(quantiles).all()
        and (np.diff(quantiles) >= 0).all()
    )


def assert_forecast_quality(forecasts, baseline):
    assert_quantiles_ordered(forecasts)
    y = forecasts["y_true"]
    assert (y - forecasts["y_q50"]).abs().sum() < 0.8 * (y - baseline).abs().sum()
    assert 0.7 < y.between(forecasts["y_q10"], forecasts["y_q90"]).mean() < 0.9


def test_quantile_regression_fits_heteroscedastic_data(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 4, 20_000)
    data = pd.DataFrame({"x": x, "label": 3 * x + (1 + x) * rng.normal(size=len(x))})
    features = F.array("x", F.lit(7.0), F.lit(None))
    examples_df = spark.createDataFrame(data.assign(is_validation=data.index % 10 == 0))
    examples_df = materialize(examples_df.withColumn("features", features))

    model = QuantileModel.from_dict(
        fit_quantiles(examples_df, 3, FORECAST_QUANTILES).to_dict()
    )
    for x0 in (1.0, 3.0):
        quantiles = model.predict(
            model.standardize(F.array(F.lit(x0), F.lit(None), F.lit(5.0)))
        )
        expected = [
            3 * x0 + (1 + x0) * NormalDist().inv_cdf(q)
            for q in FORECAST_QUANTILES.values()
        ]
        assert spark.range(1).select(quantiles).first()[0] == pytest.approx(
            expected, abs=0.15
        )

    losses = [checkpoint.validation_loss for checkpoint in model.best]
    assert (
        len(losses) == 3
        and losses == sorted(losses)
        and losses[0] <= model.last.validation_loss
    )
    assert model.last.iteration < 20
    assert (
        fit_quantiles(
            examples_df, 3, FORECAST_QUANTILES, max_iterations=2
        ).last.iteration
        == 2
    )


def test_validation_forecasts_are_accurate_and_calibrated(validation, defined):
    rows = defined("training_rows")
    assert keys(validation) == keys(rows.query("split == 'validation'"))
    assert set(validation["h"]) == set(range(1, 21))
    assert_forecast_quality(validation, rows.query("split == 'train'")[TARGET].mean())


def test_regional_means_use_training_dates_only(spark, work, defined):
    region_means = Forecaster.load(
        spark, work.forecaster()
    ).preprocessing.region_means.collect()
    store = defined("build_feature_store")
    train = store[store["date"] <= TRAIN_CUTOFF - dt.timedelta(20)]
    expected = train.groupby(["region_code", "vehicle_type"])["total_rev_log1p"].mean()
    assert {row[:2]: row[2] for row in region_means} == pytest.approx(
        expected.to_dict()
    )


def test_store_prunes_partitions_and_gets_period_without_scan(work, monkeypatch):
    expected = work.fleet.period
    monkeypatch.delattr(Period, "covering")
    store = FeatureStore(work.fleet, work.feature_store())
    input_files = [
        store.days(Period(LAST_DAY, LAST_DAY)).inputFiles(),
        store.days().inputFiles(),
    ]
    assert [
        len({path.rpartition("/")[0] for path in paths}) for paths in input_files
    ] == [1, 6]
    assert store.period == expected


def test_backtest_covers_requested_period_without_billing_lines(spark, work, out):
    fleet = Fleet(
        spark, **{name: work.fleet.location(name) for name in ("vehicles", "holidays")}
    )
    date_range = dt.date(2024, 6, 28), dt.date(2024, 7, 3)
    artifact_paths = work.feature_store(), work.forecaster()
    assert Period.covering(
        forecast_jobs.backtest_forecaster(fleet, *artifact_paths, out, *date_range)
    ) == Period(*date_range)


def test_what_if_on_null_input_leaves_forecast_unchanged(work):
    job_args = work.fleet, work.feature_store(), work.forecaster()
    scenario = forecast_jobs.what_if(*job_args, "rh", 30).toPandas()
    assert scenario["value_orig"].isna().any()
    assert ((scenario["uplift"] == 0) == scenario["value_orig"].isna()).all()
    for column in ("dow", "total_rev", "no such column"):
        with pytest.raises(ValueError, match="no numeric model input"):
            forecast_jobs.what_if(*job_args, column, 1)


def test_reallocation_preserves_vehicle_count_of_unscored_series(spark, work, out):
    truncated_df = work.features().where(
        (F.col("spot_id") != 1) | (F.col("date") <= TRAIN_CUTOFF)
    )
    publish(truncated_df, f"{out}/store")
    result_df = forecast_jobs.reallocate_fleet(
        work.fleet, f"{out}/store", work.forecaster(), out
    )
    unscored = result_df.where("spot_id = 1").collect()
    assert len(unscored) == Table(spark, f"{out}/unscored").read().count() == 3
    assert all(
        row[3:] == (row.count_before, None, None, None, None) for row in unscored
    )


def test_feature_importance_ranks_signal_above_noise(spark, made_up_dir, work):
    importance = (
        queries.forecaster_importance(spark, made_up_dir).toPandas().set_index("input")
    )
    assert len(importance) == 35 and importance["share"].sum() == pytest.approx(1)
    signal_cols = ["inventory_est", "dow"]
    noise_cols = ["rh", "w", "coupon_count_lag7"]
    assert (
        importance.loc[signal_cols, "rank"].max()
        < importance.loc[noise_cols, "rank"].min()
    )
    assert (importance.loc[signal_cols, "wape_increase"] > 0).all()


def test_forecasts_cold_start_series(spark, made_up_dir, work, defined):
    forecasts = queries.cold_start_forecast(spark, made_up_dir).toPandas()
    assert_quantiles_ordered(forecasts)
    train = defined("model_inputs").query("split == 'train'")
    similar = train.query("vehicle_type == 'Midsize SUV' and region_code == 108")
    assert forecasts.groupby(["spot_id", "basis"])[
        "y_similar"
    ].mean().to_dict() == pytest.approx(
        {(2, "region_type"): similar[TARGET].mean(), (99, "all"): train[TARGET].mean()}
    )


def test_future_forecasts_reflect_weekly_seasonality(spark, made_up_dir, work, defined):
    forecasts = queries.forecast_ahead(spark, made_up_dir).toPandas()
    stocked_series = defined("daily_panel").query(
        "date == @LAST_DAY and inventory_est > 0"
    )
    assert (
        len(forecasts) == 20 * len(stocked_series)
        and forecasts["date"].min() > LAST_DAY
    )
    assert_quantiles_ordered(forecasts)
    weekday_means = (
        forecasts["y_q50"].groupby(forecasts["date"].map(dt.date.weekday)).mean()
    )
    assert weekday_means[5] > 1.3 * weekday_means[2]


def test_weather_forecast_affects_only_its_region_and_date(spark, work, defined):
    date = LAST_DAY + dt.timedelta(3)
    storm_forecast = (108, at(LAST_DAY), date, None, 100.0, None, 30.0, None)

    def predict_medians(weather_rows):
        fleet = work.fleet.with_inputs(
            weather_forecasts=make_input_df(spark, "weather_forecasts", weather_rows)
        )
        forecasts_df = forecast_jobs.forecast_ahead(
            fleet, work.feature_store(), work.forecaster()
        )
        return forecasts_df.toPandas().set_index(PANEL_KEY)["y_q50"].sort_index()

    baseline = predict_medians([])
    changed = baseline[
        ~np.isclose(baseline, predict_medians([storm_forecast]), rtol=1e-9)
    ].reset_index()
    region_spot_ids = defined("spot_directory").query("region_code == 108")["spot_id"]
    assert set(changed["date"]) == {date} and set(changed["spot_id"]) <= set(
        region_spot_ids
    )


def test_projected_revenue_of_sparse_series_is_close_to_actuals(spark, work, defined):
    plans = [("sparse", 2, "Midsize SUV"), ("barren", 77, "Midsize SUV")]
    fleet = work.fleet.with_inputs(
        fleet_plans=make_input_df(
            spark, "fleet_plans", [(*plan, 2, at("2024-12-01")) for plan in plans]
        )
    )
    projected = forecast_jobs.project_plans(
        fleet, work.feature_store(), work.forecaster()
    )
    projected = dict(projected.select("plan_name", "daily_revenue").collect())
    actuals = defined("daily_panel").query(
        "spot_id == 2 and vehicle_type == 'Midsize SUV'"
    )
    assert projected["sparse"] == pytest.approx(2 * actuals[TARGET].mean(), rel=0.35)
    # This series had inventory for 31 days. For comparison, a high-demand series of the same
    # vehicle type earns over 150,000 with two vehicles.
    assert projected["barren"] < 15_000


def test_walk_forward_backtest_retrains_before_each_fold(
    spark, made_up_dir, defined, out
):
    work = Workspace(spark, made_up_dir)
    fold = dt.date(2024, 12, 1), dt.date(2025, 1, 19)
    backtest_df = forecast_jobs.walk_forward_backtest(
        work.fleet, work.feature_store(), out, [fold]
    )
    forecasts = backtest_df.toPandas()
    rows = defined("training_rows")
    train = rows[rows["date"] <= dt.date(2024, 11, 10)]
    assert_forecast_quality(forecasts, train[TARGET].mean())
    averages = forecasts.groupby(SERIES_KEY)["y_average"].max().to_dict()
    assert averages == pytest.approx(train.groupby(SERIES_KEY)[TARGET].mean().to_dict())
    assert {(origin - fold[0]).days for origin in forecasts["origin"]} == {-1, 19, 39}
    assert Table(spark, f"{out}/errors").read().count() == len(averages)


def test_training_on_packed_series_matches_training_on_exploded_origins(spark, work):
    model = Forecaster.load(spark, work.forecaster())
    store = FeatureStore(work.fleet, work.feature_store())
    training = model.training
    inputs_df = materialize(
        forecast_jobs.load_daily_inputs(store, training.series, training.period)
    )
    all_origins = F.sequence(F.date_sub("date", 20), F.date_sub("date", 1))
    origins = F.when(is_train(), all_origins).otherwise(
        F.array(training.last_train_day)
    )
    targets_df = training.rows(inputs_df).withColumn("origin", F.explode(origins))
    examples_df = model.preprocessing.examples(model.prepare(inputs_df), targets_df)
    labels = examples_df.groupBy(
        *PANEL_KEY, F.log(TARGET).alias("label"), is_train().alias("trains")
    )
    labels = materialize(
        labels.agg(F.flatten(F.collect_list("features")).alias("features"))
    )
    n_features = len(model.regression.means)

    def read_dense_matrices(batch):
        for is_training, n_origins in ((True, 20), (False, 1)):
            rows = batch.filter(np.array(batch["trains"]) == is_training)
            x = (
                rows["features"]
                .flatten()
                .to_numpy(False)
                .reshape(len(rows), n_origins, n_features)
            )
            empty = np.zeros((len(rows) + 1, 0))
            state_idx = np.zeros(x.shape[:2], int)
            yield DesignMatrix(
                rows["label"].to_numpy(),
                empty[1:],
                empty[:1],
                state_idx,
                x,
                not is_training,
            )

    dense_model = fit_quantiles(
        labels, n_features, FORECAST_QUANTILES, read=read_dense_matrices
    )
    assert dense_model.last.iteration == model.regression.last.iteration
    assert dense_model.means == pytest.approx(model.regression.means)
    assert np.allclose(
        dense_model.last.weights, model.regression.last.weights, atol=1e-7
    )
    assert dense_model.last.validation_loss == pytest.approx(
        model.regression.last.validation_loss
    )


def test_weekly_outlook_outperforms_pooled_mean(spark, made_up_dir, defined):
    outlook = queries.weekly_outlook(spark, made_up_dir).toPandas()
    weeks = defined("weekly_panel").merge(
        defined("training_rows")[SERIES_KEY].drop_duplicates()
    )
    holdout = weeks[
        (weeks["week_end"] > TRAIN_CUTOFF + dt.timedelta(6)) & (weeks["n_days"] == 7)
    ]
    assert keys(outlook, ["week_end", *SERIES_KEY]) == keys(
        holdout.dropna(), ["week_end", *SERIES_KEY]
    )
    assert_forecast_quality(
        outlook, weeks.loc[weeks["week_end"] <= TRAIN_CUTOFF, TARGET].mean()
    )


def test_training_rejects_store_with_missing_column_or_no_revenue(work, out):
    publish(work.features().drop("lag_7"), f"{out}/store")
    with pytest.raises(MissingColumnsError, match="lag_7"):
        forecast_jobs.train_forecaster(work.fleet, f"{out}/store", f"{out}/model")
    publish(work.features().where("total_rev = 0"), f"{out}/store")
    with pytest.raises(ValueError, match="enough days"):
        forecast_jobs.train_forecaster(work.fleet, f"{out}/store", f"{out}/model")


@pytest.fixture
def prepared(spark, work):
    """Return the saved model and the preprocessed daily rows it was trained on."""
    model = Forecaster.load(spark, work.forecaster())
    store = FeatureStore(work.fleet, work.feature_store())
    training = model.training
    inputs_df = forecast_jobs.load_daily_inputs(store, training.series, training.period)
    return model, materialize(model.prepare(inputs_df))


def test_training_groups_rows_by_series_without_window_operator(
    prepared, monkeypatch, capsys
):
    model, daily_df = prepared

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(forecaster, "materialize", explain_and_materialize)
    shuffled_df = materialize(daily_df.orderBy(F.xxhash64("date")))
    fitted = forecaster._fit_on_all_origins(
        shuffled_df, model.preprocessing, model.training, 1
    )
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "Window" not in plan
    assert fitted.means == pytest.approx(model.regression.means)


def test_final_training_iteration_skips_derivatives(spark, monkeypatch):
    original_evaluate = quantile._QuantileObjective.evaluate
    objectives = []

    def record_and_evaluate(objective, *args):
        objectives.append(objective)
        return original_evaluate(objective, *args)

    monkeypatch.setattr(quantile._QuantileObjective, "evaluate", record_and_evaluate)
    examples_df = spark.range(2000, numPartitions=2).selectExpr(
        "array(sin(id)) AS features",
        "sin(id) + cos(7 * id) AS label",
        "id < 400 AS is_validation",
    )
    last_checkpoint = fit_quantiles(examples_df, 1, FORECAST_QUANTILES).last
    assert len(objectives) == last_checkpoint.iteration - 1
    *_, validation_loss = original_evaluate(
        objectives[0], np.array(last_checkpoint.weights), 1.0
    )
    assert last_checkpoint.validation_loss == pytest.approx(validation_loss, rel=1e-12)
