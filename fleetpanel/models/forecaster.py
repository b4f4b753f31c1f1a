"""Global quantile forecaster of daily revenue per vehicle, the project's main model.

The model is a direct multi-horizon quantile regression on the log target. Each example pairs a
target date (static and known covariates) with a forecast ``origin`` up to 20 days earlier (observed
covariates and rolling aggregates over the 60 days ending at the origin). Forecasts are conditional
on the series having revenue on the target date.

Training pairs every target date with all of its origins. Each series is stored once as a single
matrix, and the pairs are only built inside Spark tasks, as a `DesignMatrix`.

Spark joins the inputs, and the tasks compute features per Arrow batch. With Spark codegen, the
lookups and sixty features would generate code too large for the JVM to compile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import (
    FORECAST_QUANTILES,
    CATEGORICAL_FEATURES,
    HISTORY_DAYS,
    KNOWN_NUMERIC_FEATURES,
    OBSERVED_NUMERIC_FEATURES,
    PANEL_KEY,
    SERIES_KEY,
    TARGET,
)
from fleetpanel.functions.dates import DAYS_PER_YEAR
from fleetpanel.functions.numeric import signed_log
from fleetpanel.models.design import DesignMatrix
from fleetpanel.models.preprocessing import fit_category_codes, encode_categories
from fleetpanel.models.quantile import QuantileModel, fit_quantiles
from fleetpanel.operators.features import region_type_means, with_region_type_means
from fleetpanel.operators.moments import (
    as_list_column,
    as_vector,
    compress_matrix,
    decompressed,
)
from fleetpanel.operators.partitioning import LookupTable, repartition_by
from fleetpanel.operators.training import INPUT_COLUMNS, TrainingSet, earns, is_train
from fleetpanel.period import Period
from fleetpanel.sources.model_store import load_model, save_model
from fleetpanel.sources.schemas import require_columns
from fleetpanel.sources.scratch import materialize

HORIZON = "h"
SERIES_LEVEL = "series_level"

_HISTORY_WINDOWS = (7, 28, HISTORY_DAYS)
_HISTORY_COLUMNS = [
    f"{name}_{window}"
    for name in ("n", "log_y", "log_stock")
    for window in _HISTORY_WINDOWS
]

# Per-day columns stored in a packed series, in addition to the target-date and origin features.
_DERIVED_COLUMNS = ["label", "log_stock", "center", *_HISTORY_COLUMNS]

# Categorical features are target-encoded. Week has too many values, so it uses Fourier terms.
_ENCODED_CATEGORIES = [name for name in CATEGORICAL_FEATURES if name != "week"]

# Prior weights, in rows, for shrinking small-sample means towards a broader mean.
_CATEGORY_PRIOR = 20
_HISTORY_PRIOR = 3

# Off-day lifts are estimated per series; slopes are estimated per vehicle type and per region.
_OFFDAY_COLUMNS = ("is_weekend", "is_holiday")
_SLOPE_FEATURES = ("inventory_est", "avg_vehicle_age_inv")
_SEGMENT_COLUMNS = ("vehicle_type", "region_code")

# Input columns for the target-date features, and for a complete example.
_DAY_INPUTS = [
    *KNOWN_NUMERIC_FEATURES,
    *_OFFDAY_COLUMNS,
    *("week", "log_stock", "center", "log_scale"),
    *(f"effect_{name}" for name in _ENCODED_CATEGORIES),
    *(f"lift_{name}" for name in _OFFDAY_COLUMNS),
    *(f"usual_{name}" for name in _SLOPE_FEATURES),
    *(
        f"slope_{name}_{segment}"
        for name in _SLOPE_FEATURES
        for segment in _SEGMENT_COLUMNS
    ),
]
_EXAMPLE_INPUTS = [*_DAY_INPUTS, *OBSERVED_NUMERIC_FEATURES, *_HISTORY_COLUMNS]

Inputs = Mapping[str, np.ndarray]
Features = list[tuple[str, np.ndarray]]

# How far a log-scale forecast may fall outside the training target range before it is clipped.
_HEADROOM = 2.0


@dataclass(frozen=True)
class TargetRange:
    """Mean, minimum and maximum of the log target over all training rows."""

    mean: float
    low: float
    high: float

    def to_won(self, log_y: np.ndarray) -> np.ndarray:
        """Convert log-scale forecasts to won, clipping them so the result is always finite."""
        return np.exp(
            np.fmin(np.maximum(log_y, self.low - _HEADROOM), self.high + _HEADROOM)
        )


@dataclass(frozen=True)
class Preprocessing:
    """Statistics and lookup tables computed from the training dates before fitting the regression."""

    target: TargetRange
    category_codes: DataFrame
    series_scales: DataFrame
    region_means: DataFrame

    _TABLES = ("category_codes", "series_scales", "region_means")

    @classmethod
    def fit(cls, train_df: DataFrame, store_df: DataFrame) -> Preprocessing:
        """Fit the statistics. ``store_df`` holds all series' store rows up to the last training day."""
        log_y = F.log(TARGET)
        target_stats_df = train_df.agg(F.avg(log_y), F.min(log_y), F.max(log_y)).fillna(
            0
        )
        jobs = [
            lambda: TargetRange(*target_stats_df.first()),
            lambda: materialize(fit_category_codes(train_df)),
            lambda: materialize(_series_scales(train_df)),
            lambda: materialize(region_type_means(store_df)),
        ]
        return cls(*run_in_parallel(train_df.sparkSession, jobs))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self._TABLES}

    def with_learned(self, df: DataFrame) -> DataFrame:
        """Add the target-encoded category effects, the per-series statistics and ``center``."""
        weight = F.col("n_rows") / (F.col("n_rows") + _CATEGORY_PRIOR)
        effect = weight * (F.col("mean_log_y") - self.target.mean)
        effects_df = self.category_codes.withColumn("effect", effect)
        joined_df = df.join(self.series_scales, SERIES_KEY, "left")
        joined_df = encode_categories(
            joined_df, effects_df, "effect", _ENCODED_CATEGORIES
        )
        # Series unseen in training fall back to the global mean plus vehicle type and location effects.
        cold_start_center = (
            self.target.mean
            + F.coalesce("effect_vehicle_type", F.lit(0.0))
            + F.coalesce("effect_spot_id", "effect_region_code", F.lit(0.0))
        )
        return joined_df.withColumn(
            "center", F.coalesce("log_center", cold_start_center)
        )

    def with_origins(
        self,
        daily_df: DataFrame,
        targets_df: DataFrame,
        keys: Sequence[str] = tuple(SERIES_KEY),
    ) -> DataFrame:
        """Add the columns `model_input_columns` needs, with observed covariates as of the origin."""
        known_df = targets_df.drop(*OBSERVED_NUMERIC_FEATURES)
        origin = F.col("date").alias("origin")
        origins_df = _with_history(daily_df, keys).select(
            *keys, origin, *OBSERVED_NUMERIC_FEATURES, *_HISTORY_COLUMNS
        )
        return self.with_learned(known_df.join(origins_df, [*keys, "origin"], "left"))

    def examples(
        self,
        daily_df: DataFrame,
        targets_df: DataFrame,
        keys: Sequence[str] = tuple(SERIES_KEY),
    ) -> DataFrame:
        """Add the ``features`` array to the target rows and drop their own observed covariates."""

        @F.arrow_udf("array<double>")
        def assemble_features(*inputs: pa.Array) -> pa.Array:
            features = build_feature_matrix(inputs)
            return as_list_column(np.ma.masked_array(features, np.isnan(features)).T)

        known_columns = targets_df.drop(*OBSERVED_NUMERIC_FEATURES).columns
        joined_df = self.with_origins(daily_df, targets_df, keys)
        return joined_df.select(
            *known_columns, assemble_features(*model_input_columns()).alias("features")
        )


def _log_inventory() -> Column:
    return F.log(F.greatest("inventory_est", F.lit(1)))


def _series_scales(train_df: DataFrame) -> DataFrame:
    """Compute the level, scale, off-day lifts and segment slopes for each series.

    Slopes are estimated within series and expressed as shrunk deviations from the fleet-wide slope.
    """
    log_y, agg_exprs = F.log(TARGET), {}
    workday_mean = F.avg(F.when(~F.col("is_weekend") & ~F.col("is_holiday"), log_y))
    for name, other in permutations(_OFFDAY_COLUMNS):
        offday_log_y = F.when(F.col(name) & ~F.col(other), log_y)
        weight = F.count(offday_log_y) / (F.count(offday_log_y) + _CATEGORY_PRIOR)
        agg_exprs[f"lift_{name}"] = weight * (F.avg(offday_log_y) - workday_mean)
    for name in _SLOPE_FEATURES:
        x = signed_log(F.col(name))
        agg_exprs[f"usual_{name}"] = F.avg(x)
        agg_exprs |= {
            f"xx_{name}": F.regr_sxx(log_y, x),
            f"xy_{name}": F.regr_sxy(log_y, x),
        }
    scales_df = stats_df = materialize(
        train_df.groupBy(*SERIES_KEY).agg(
            F.max("region_code").alias("region_code"),
            F.avg(log_y).alias("log_center"),
            F.stddev_samp(log_y).alias("log_scale"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
    )

    def estimate_slope(name: str, prior_slope: float = 0.0) -> Column:
        xx, xy = F.sum(f"xx_{name}"), F.sum(f"xy_{name}")
        return F.zeroifnull((xy - prior_slope * xx) / (xx + _CATEGORY_PRIOR))

    fleet_slopes = dict(
        zip(
            _SLOPE_FEATURES,
            stats_df.agg(*map(estimate_slope, _SLOPE_FEATURES)).first(),
            strict=True,
        )
    )
    for segment in _SEGMENT_COLUMNS:
        slopes = [
            estimate_slope(name, fleet_slopes[name]).alias(f"slope_{name}_{segment}")
            for name in _SLOPE_FEATURES
        ]
        scales_df = LookupTable.of(
            stats_df.groupBy(segment).agg(*slopes), [segment]
        ).join_to(scales_df, "left")
    return scales_df.drop(
        "region_code", *(name for name in agg_exprs if name.startswith(("xx", "xy")))
    )


def _with_history(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rolling sums for each trailing window, counting only days with revenue."""
    series_window = Window.partitionBy(*keys).orderBy("date")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measures = {"n": F.lit(1.0), "log_y": F.log(TARGET), "log_stock": _log_inventory()}
    cumulative_df = daily_df.withColumns(
        {
            name: F.sum(F.when(earns(), x).otherwise(0.0)).over(cumulative_window)
            for name, x in measures.items()
        }
    )
    rolling_sums = {
        f"{name}_{window_days}": F.col(name)
        - F.lag(name, window_days, 0.0).over(series_window)
        for name in measures
        for window_days in _HISTORY_WINDOWS
    }
    return cumulative_df.withColumns(rolling_sums).drop(*measures)


def _compute_series_history(label: np.ndarray, log_stock: np.ndarray) -> Inputs:
    """NumPy equivalent of `_with_history` for one series. ``label`` is NaN on days without revenue."""
    rolling_sums = {}
    for name, values in {"n": 1.0, "log_y": label, "log_stock": log_stock}.items():
        cumulative = np.where(np.isnan(label), 0.0, values).cumsum()
        for window in _HISTORY_WINDOWS:
            rolling_sums[f"{name}_{window}"] = (
                cumulative - np.append(np.zeros(window), cumulative)[:-window]
            )
    return rolling_sums


def _input_column(name: str) -> Column:
    return (
        (_log_inventory() if name == "log_stock" else F.col(name))
        .cast("double")
        .alias(name)
    )


def _signed_log(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.log1p(np.abs(values))


def _shrunk_trailing_mean(
    get_input: Callable[[str], np.ndarray], window: int
) -> np.ndarray:
    n = get_input(f"n_{window}")
    return (get_input(f"log_y_{window}") - n * get_input("center")) / (
        n + _HISTORY_PRIOR
    )


def _day_features(x: Inputs) -> Features:
    log_inputs = {name: _signed_log(x[name]) for name in KNOWN_NUMERIC_FEATURES}

    def segment_effect(name: str, segment: str) -> np.ndarray:
        return x[f"slope_{name}_{segment}"] * (log_inputs[name] - x[f"usual_{name}"])

    annual_phase = x["week"] * (2 * math.pi * 7 / DAYS_PER_YEAR)
    return [
        *((name, x[f"effect_{name}"]) for name in _ENCODED_CATEGORIES),
        *(
            ("week", trig_fn(k * annual_phase))
            for k in (1, 2, 3)
            for trig_fn in (np.sin, np.cos)
        ),
        *log_inputs.items(),
        ("inventory_est", x["log_stock"]),
        *(
            (name, segment_effect(name, segment))
            for name in _SLOPE_FEATURES
            for segment in _SEGMENT_COLUMNS
        ),
        *((name, x[name] * x[f"lift_{name}"]) for name in _OFFDAY_COLUMNS),
        (SERIES_LEVEL, x["center"]),
        (SERIES_LEVEL, x["log_scale"]),
    ]


def _origin_features(x: Inputs) -> Features:
    return [
        *((name, _signed_log(x[name])) for name in OBSERVED_NUMERIC_FEATURES),
        *(
            (TARGET, _shrunk_trailing_mean(x.get, window))
            for window in _HISTORY_WINDOWS
        ),
        *((TARGET, x[f"n_{window}"] / window) for window in _HISTORY_WINDOWS),
    ]


def _day_origin_features(
    get_input: Callable[[str], np.ndarray], h: np.ndarray
) -> Features:
    """Build the features that depend on both the target date and its origin, ``h`` days earlier."""

    def inventory_change(window: int) -> np.ndarray:
        n = get_input(f"n_{window}")
        return (n * get_input("log_stock") - get_input(f"log_stock_{window}")) / (
            n + _HISTORY_PRIOR
        )

    changes = [
        ("inventory_est", inventory_change(window)) for window in _HISTORY_WINDOWS
    ]
    return [
        *changes,
        (TARGET, _shrunk_trailing_mean(get_input, _HISTORY_WINDOWS[0]) / h),
        (HORIZON, np.log(h)),
    ]


def _build_features(inputs: Sequence[np.ndarray]) -> Features:
    x = dict(zip([*_EXAMPLE_INPUTS, HORIZON], inputs, strict=True))
    return [
        *_day_features(x),
        *_origin_features(x),
        *_day_origin_features(x.get, x[HORIZON]),
    ]


def model_input_columns() -> list[Column]:
    """Return the columns to select from `Preprocessing.with_origins` for `build_feature_matrix`."""
    return [
        *map(_input_column, _EXAMPLE_INPUTS),
        F.datediff("date", "origin").alias(HORIZON),
    ]


def build_feature_matrix(inputs: Sequence[pa.Array]) -> np.ndarray:
    """Build an ``(n_features, n_examples)`` matrix for a batch, with NaN for missing values."""
    return np.array(
        [values for _, values in _build_features([*map(as_vector, inputs)])]
    )


def feature_sources() -> list[str]:
    """Return the name of the source input for each feature."""
    return [
        name for name, _ in _build_features(np.empty((len(_EXAMPLE_INPUTS) + 1, 0)))
    ]


def _fit_on_all_origins(
    daily_df: DataFrame,
    preprocessing: Preprocessing,
    training: TrainingSet,
    max_iterations: int,
) -> QuantileModel:
    """Fit the regression on each training day paired with every origin up to one horizon earlier.

    All validation days use the last training day as their origin. Each series matrix has one row
    per day, preceded by one horizon of NaN padding for origins before the start of its history.
    """
    input_names = [*_DAY_INPUTS, *OBSERVED_NUMERIC_FEATURES, "label"]
    empty_inputs = dict.fromkeys(_EXAMPLE_INPUTS, np.empty(0))
    split_indices = np.cumsum(
        [len(_day_features(empty_inputs)), len(_origin_features(empty_inputs))]
    )
    horizon = training.holdout_days
    n_days = horizon + training.period.n_days
    last_origin = n_days - 1 - horizon

    def pack_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        x = {name: series[name].to_numpy() for name in input_names}
        x |= _compute_series_history(x["label"], x["log_stock"])
        features = [values for _, values in _day_features(x) + _origin_features(x)]
        matrix = np.full((split_indices[-1] + len(_DERIVED_COLUMNS), n_days), np.nan)
        matrix[:, series["day"].to_numpy()] = [*features, *map(x.get, _DERIVED_COLUMNS)]
        return pa.table({"matrix": [compress_matrix(matrix.T)]})

    def build_design_matrix(matrix: np.ndarray, is_validation: bool) -> DesignMatrix:
        x_day, x_origin, derived = np.hsplit(matrix, split_indices)
        derived = dict(zip(_DERIVED_COLUMNS, derived.T, strict=True))
        targets = np.flatnonzero(~np.isnan(derived["label"]))
        targets = targets[(targets > last_origin) == is_validation]
        target_idx = targets[:, None]
        h = target_idx - last_origin if is_validation else np.arange(1, horizon + 1)
        origin_idx = target_idx - h

        def get_input(name: str) -> np.ndarray:
            return derived[name].take(
                origin_idx if name in _HISTORY_COLUMNS else target_idx
            )

        pair_features = (x for _, x in _day_origin_features(get_input, h))
        x_pair = np.moveaxis(np.stack(np.broadcast_arrays(*pair_features)), 0, 2)
        return DesignMatrix(
            derived["label"][targets],
            x_day[targets],
            x_origin,
            origin_idx,
            x_pair,
            is_validation,
        )

    def read_batch(batch: pa.RecordBatch) -> Iterator[DesignMatrix]:
        for matrix in map(decompressed, batch["matrix"]):
            yield from (
                build_design_matrix(matrix, False),
                build_design_matrix(matrix, True),
            )

    daily_df = training.restrict(daily_df.filter(training.period.contains()))
    input_df = preprocessing.with_learned(
        repartition_by(daily_df, SERIES_KEY, training.n_series * n_days)
    )
    input_df = input_df.withColumn("label", F.when(earns(), F.log(TARGET)))
    day_idx = F.datediff("date", training.period.first) + horizon
    input_df = input_df.select(
        *SERIES_KEY, day_idx.alias("day"), *map(_input_column, input_names)
    )
    packed_df = materialize(
        input_df.groupBy(*SERIES_KEY).applyInArrow(pack_series, "matrix binary")
    )
    return fit_quantiles(
        packed_df,
        len(feature_sources()),
        FORECAST_QUANTILES,
        max_iterations,
        read_batch,
    )


@dataclass(frozen=True)
class Forecaster:
    """A fitted forecaster, with the series and dates that it was trained on."""

    training: TrainingSet
    preprocessing: Preprocessing
    regression: QuantileModel

    @classmethod
    def fit(
        cls,
        inputs: DataFrame,
        store: DataFrame,
        training: TrainingSet,
        max_iterations: int = 1000,
    ) -> Forecaster:
        """Fit on the training series' rows from `build_forecaster_inputs`.

        ``inputs`` must have no date gaps and should ideally be materialized.
        """
        require_columns(
            inputs.columns, [*PANEL_KEY, TARGET, *INPUT_COLUMNS], "The model input"
        )
        dataset_df = training.rows(inputs)
        preprocessing = Preprocessing.fit(
            dataset_df.filter(is_train()),
            store.filter(F.col("date") <= training.last_train_day),
        )
        daily_df = with_region_type_means(inputs, preprocessing.region_means)
        regression = _fit_on_all_origins(
            daily_df, preprocessing, training, max_iterations
        )
        return cls(training, preprocessing, regression)

    def save(self, path: str) -> None:
        parameters = {
            "period": self.training.period.to_texts(),
            "target": asdict(self.preprocessing.target),
            "regression": self.regression.to_dict(),
        }
        tables = {"series": self.training.series, **self.preprocessing.tables()}
        save_model(self.training.series.sparkSession, path, parameters, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        parameters, tables = load_model(spark, path)
        training = TrainingSet(
            tables.pop("series"), Period.from_texts(parameters["period"])
        )
        preprocessing = Preprocessing(TargetRange(**parameters["target"]), **tables)
        return cls(
            training, preprocessing, QuantileModel.from_dict(parameters["regression"])
        )

    def prepare(self, inputs: DataFrame) -> DataFrame:
        """Add the training-period regional means to rows from `build_forecaster_inputs`."""
        return with_region_type_means(inputs, self.preprocessing.region_means)

    def forecast(
        self,
        daily_df: DataFrame,
        targets_df: DataFrame,
        keys: Sequence[str] = tuple(SERIES_KEY),
    ) -> DataFrame:
        """Add quantile forecasts to ``targets_df``, as of each row's ``origin``.

        ``daily_df`` must come from `prepare`, have no date gaps, and cover the 60 days up to each
        origin where available. ``keys`` may include a scenario column as well as the series key.
        """
        joined_df = self.preprocessing.with_origins(daily_df, targets_df, keys)
        return self.score(
            joined_df, targets_df.drop(*OBSERVED_NUMERIC_FEATURES).columns
        )

    def score(
        self, joined_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_columns`` and forecasts for rows from `Preprocessing.with_origins`."""
        regression = self.regression
        target_range = self.preprocessing.target

        @F.arrow_udf("array<double>")
        def predict_revenue(*inputs: pa.Array) -> pa.Array:
            standardized = regression.standardize_lines(build_feature_matrix(inputs))
            return as_list_column(
                target_range.to_won(regression.predict_lines(standardized))
            )

        quantile_columns = {
            name: F.get("bands", i) for i, name in enumerate(regression.bands)
        }
        forecasts_df = joined_df.select(
            *passthrough_columns, predict_revenue(*model_input_columns()).alias("bands")
        )
        return forecasts_df.withColumns(quantile_columns).drop("bands")
