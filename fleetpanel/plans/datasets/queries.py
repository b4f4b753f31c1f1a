"""Selecting, scaling, encoding, windowing and splitting the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PANEL_KEY, TARGET
from fleetpanel.fleet import Fleet
from fleetpanel.functions.numeric import fill_null_with_zero
from fleetpanel.jobs.forecast import load_daily_inputs
from fleetpanel.jobs.reporting import publish
from fleetpanel.jobs.store import FeatureStore
from fleetpanel.models import preprocessing
from fleetpanel.operators import features, sequences, training
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.scratch import materialize
from fleetpanel.sources.table import Table


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series have enough days with revenue to be modelled."""
    fleet = Fleet(spark, data_dir)
    return training.coverage(fleet.panel.rental_days(), fleet.cutoff)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training series' days with revenue up to the cutoff, with a 20-day holdout."""
    training_df = Fleet(spark, data_dir).training_rows
    return training_df.select(*PANEL_KEY, "time_idx", "split", "inventory_est", TARGET)


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, series and rows in the training set after filtering."""
    return training.profile_panel(Fleet(spark, data_dir).training_rows)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with the forecaster's 33 static, known and observed features."""
    workspace = Workspace(spark, data_dir)
    store = FeatureStore(workspace.fleet, workspace.feature_store())
    training_set = training.TrainingSet.select(
        store.active_days(store.period), workspace.fleet.cutoff
    )
    return training_set.rows(
        load_daily_inputs(store, training_set.series, training_set.period)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric features and log target to z-scores, and save the fitted scaler."""
    df = materialize(
        model_inputs(spark, data_dir).select(
            *PANEL_KEY, "split", TARGET, *NUMERIC_FEATURES
        )
    )
    exprs = {
        "target": F.log1p(TARGET),
        **{name: fill_null_with_zero(name) for name in NUMERIC_FEATURES},
    }
    scaler = preprocessing.Standardizer.fit(df.filter(training.is_train()), exprs)
    scaler.save(spark, Workspace(spark, data_dir).path("scales"))
    scaled = scaler.with_scaled(df, exprs)
    return scaled.select(*PANEL_KEY, "split", *(f"z_{name}" for name in exprs))


def normalize_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the target within each series, keeping the centre and scale as features."""
    df = Fleet(spark, data_dir).training_rows
    scaled = preprocessing.normalize_per_series(df, df.filter(training.is_train()))
    return scaled.select(*PANEL_KEY, "split", TARGET, "y_center", "y_scale", "y_z")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-encode the nine categorical features and save the mapping for scoring."""
    workspace = Workspace(spark, data_dir)
    fleet = workspace.fleet
    df = fleet.training_rows.join(fleet.directory, "spot_id", "left").join(
        F.broadcast(fleet.calendar), "date"
    )
    codes = publish(
        preprocessing.fit_category_codes(df.filter(training.is_train())),
        workspace.path("codes"),
    )
    encoded = preprocessing.encode(df, codes)
    return encoded.select(
        *PANEL_KEY, "split", *(f"code_{name}" for name in CATEGORICAL_FEATURES)
    )


def horizon_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples with a 60-day lookback and a 20-day horizon for each training series."""
    fleet = Fleet(spark, data_dir)
    daily_df = features.with_lags(fleet.panel.of(fleet.training.series).days())
    return sequences.build_horizon_frames(
        daily_df.join(F.broadcast(fleet.calendar), "date"),
        fleet.training,
        known={"inventory_est": "inventory_future", "offday_run": "offday_run_future"},
        observed=["roll_mean_7", "utilization_7"],
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's gap-filled target with its 60-day lookback window."""
    filled = sequences.with_filled_target(Fleet(spark, data_dir).panel.active().days())
    return sequences.build_trailing_windows(filled, {"inventory_est": "inventory_seq"})
