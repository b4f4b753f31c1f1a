"""Base forecasts for every hierarchy node, using the arrays from `hierarchy.build_node_histories`."""

from collections.abc import Mapping
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetpanel.config import HISTORY_DAYS, HORIZON_DAYS
from fleetpanel.functions.numeric import array_sum
from fleetpanel.models import arima
from fleetpanel.operators.hierarchy import (
    RECONCILIATION_METHODS,
    NODE_COLUMNS,
    NODE_DAY_KEY,
    reconcile_by_shares,
    reconcile_least_squares,
)
from fleetpanel.operators.moments import as_list_column, as_matrix, sum_over_batches
from fleetpanel.operators.partitioning import repartition_by
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize

QUANTILES_95 = {"y_q025": 0.025, "y_q500": 0.5, "y_q975": 0.975}

_ARIMA_SCHEMA = (
    "seasonal_d int, d int, mu double, ar array<double>, ma array<double>, sigma2 double,"
    " forecast array<double>"
)


def _by_day(
    nodes_df: DataFrame, period: Period, horizon: int, forecasts: Mapping[str, Column]
) -> DataFrame:
    """Explode forecast arrays (one value per step ahead) into one row per node and forecast date."""
    h = F.col("h")
    return (
        nodes_df.withColumns({**forecasts, "hist_mean": array_sum("y") / F.size("y")})
        .select(*NODE_COLUMNS, "n_series", "hist_mean", *forecasts)
        .withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumns(
            {
                "ds": F.date_add(period.last, h),
                **{name: F.get(name, h - 1) for name in forecasts},
            }
        )
    )


def _naive_forecast(horizon: int) -> Column:
    return F.array_repeat(F.element_at("y", -1), horizon)


def _weekday_medians() -> Column:
    """Return the median of recent same-weekday values for each of the next 7 days."""

    def sorted_weekday_values(h: Column) -> Column:
        lags = F.sequence(8 - h, F.lit(HISTORY_DAYS), F.lit(7))
        values = F.transform(lags, lambda lag: F.try_element_at("y", -lag))
        return F.sort_array(F.array_compact(values))

    def median(sorted_values: Column) -> Column:
        low, high = (F.shiftright(F.size(sorted_values) - k, 1) for k in (1, 0))
        return (F.get(sorted_values, low) + F.get(sorted_values, high)) / 2

    return F.transform(
        F.transform(F.sequence(F.lit(1), F.lit(7)), sorted_weekday_values), median
    )


def forecast_baselines(
    nodes_df: DataFrame, period: Period, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute naive (last value) and seasonal (recent weekday median) forecasts for each node."""
    seasonal = F.flatten(F.array_repeat(_weekday_medians(), horizon // 7 + 1))
    forecasts = {"y_naive": _naive_forecast(horizon), "y_seasonal": seasonal}
    return _by_day(nodes_df, period, horizon, forecasts)


def _with_arima(nodes_df: DataFrame, horizon: int) -> DataFrame:
    """Add a ``model`` column with each node's fitted ARIMA model.

    Repartitions first because fitting is expensive relative to the size of the rows.
    """
    schema = StructType.fromDDL(_ARIMA_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def fit_arima(histories: pa.Array) -> pa.Array:
        return pa.array(
            [arima.fit_auto_arima(y, horizon)._asdict() for y in as_matrix(histories)],
            arrow_type,
        )

    return repartition_by(nodes_df, ["unique_id"]).withColumn("model", fit_arima("y"))


def fit_arima_models(nodes_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Fit an `arima.Arima` model to each node's full history and return it with its forecast."""
    return _with_arima(nodes_df, horizon).select("unique_id", "level", "model.*")


def forecast_and_reconcile(
    nodes_df: DataFrame, period: Period, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute naive and ARIMA forecasts per node and reconcile each with all three methods."""
    forecasts = {"naive": _naive_forecast(horizon), "auto": F.col("model.forecast")}
    base_df = materialize(
        _by_day(_with_arima(nodes_df, horizon), period, horizon, forecasts)
    )
    reconciled_df = reconcile_by_shares(
        base_df, {name: f"{name}_" for name in forecasts}
    )
    columns = [
        name + suffix
        for name in forecasts
        for suffix in ("", *(f"_{m}" for m in RECONCILIATION_METHODS))
    ]
    return reconciled_df.select(*NODE_DAY_KEY, *columns)


def _left_pad_with_mean(y: np.ndarray) -> np.ndarray:
    """Left-pad each history with its mean so that short histories fill a lookback window."""
    return np.hstack([np.repeat(y.mean(1, keepdims=True), HISTORY_DAYS - 1, axis=1), y])


def _fit_global_weights(
    nodes_df: DataFrame, horizon: int, n_backtests: int
) -> np.ndarray:
    """Fit linear models that predict the next ``horizon`` days from the previous 60.

    There is one model per backtest origin and one for the last day. Origins are one horizon apart,
    and each model is fitted on all nodes' windows up to its origin. Nodes are normalized first so
    that regions do not dominate individual series. The models have no intercept, so they apply at
    any scale, and are regularized towards predicting the window mean.
    """
    width = HISTORY_DAYS + horizon
    shape = (n_backtests + 1, width, width)

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        y, grams = as_matrix(batch["y"]), np.zeros(shape)
        y = y[y.any(1)]
        origins = -horizon * np.arange(n_backtests, 0, -1)
        for chunk in (
            np.array_split(y, len(y) // 256 + 1) if y.shape[1] > horizon else ()
        ):
            scaled = _left_pad_with_mean(chunk) / np.sqrt(
                np.square(chunk).mean(1, keepdims=True)
            )
            windows = sliding_window_view(scaled, width, axis=1)
            for gram, fold_windows in zip(
                grams, np.split(windows, origins, axis=1), strict=True
            ):
                fold_windows = fold_windows.reshape(-1, width)
                gram += fold_windows.T @ fold_windows
        return grams

    cumulative_grams = sum_over_batches(
        nodes_df.select("y"), compute_gram_matrices, shape
    ).cumsum(0)[:, :HISTORY_DAYS]
    xtx, xty = np.split(cumulative_grams, [HISTORY_DAYS], axis=2)
    penalty = HISTORY_DAYS + 1e-4 * np.trace(xtx, axis1=1, axis2=2)[:, None, None]
    return np.linalg.solve(
        xtx + penalty * np.eye(HISTORY_DAYS), xty + penalty / HISTORY_DAYS
    )


def _forecast_with_global_model(
    nodes_df: DataFrame, period: Period, horizon: int
) -> DataFrame:
    """Return the global model's forecasts from the last day and each backtest origin, with actuals."""
    n_backtests = max(period.n_days - HISTORY_DAYS - horizon, 0) // horizon
    weights = _fit_global_weights(nodes_df, horizon, n_backtests)

    @F.arrow_udf("struct<path: array<double>, spread: array<double>>")
    def forecast(histories: pa.Array) -> pa.Array:
        y = _left_pad_with_mean(as_matrix(histories))
        origins = -1 - horizon * np.arange(n_backtests, -1, -1)
        windows = sliding_window_view(y, HISTORY_DAYS, axis=1)[:, origins]
        predictions = np.einsum("nod,odh->noh", windows, weights).reshape(len(y), -1)
        window_std = windows.std(2).repeat(horizon, 1)
        arrays = [as_list_column(predictions), as_list_column(window_std)]
        return pa.StructArray.from_arrays(arrays, ["path", "spread"])

    h = F.col("pos") + 1 - n_backtests * horizon
    actuals = F.slice(
        "y", period.n_days - n_backtests * horizon + 1, n_backtests * horizon
    )
    return (
        nodes_df.withColumns({"made": forecast("y"), "y": actuals})
        .select(
            *NODE_COLUMNS, F.posexplode(F.arrays_zip("made.path", "made.spread", "y"))
        )
        .select(
            *NODE_COLUMNS,
            F.date_add(period.last, h).alias("ds"),
            F.col("col.path").alias("y_base"),
            F.col("col.spread").alias("spread"),
            F.col("col.y").alias("y_true"),
        )
    )


def forecast_with_intervals(
    nodes_df: DataFrame, period: Period, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return reconciled forecasts from the global model, with 95% prediction intervals.

    Intervals come from a rolling-origin backtest over every fold preceded by a full training
    example. The model is refitted for each fold on earlier days only, and its forecasts are
    reconciled in the same way. Errors are scaled by each node's recent standard deviation and
    pooled per hierarchy level. Levels with too few errors fall back to a normal distribution.
    """
    base_df = materialize(
        _forecast_with_global_model(materialize(nodes_df), period, horizon)
    )
    reconciled_df = reconcile_least_squares(base_df)
    quantiles = list(QUANTILES_95.values())
    scaled_error = F.try_divide(F.col("y_true") - F.col("y_hat"), "spread")
    error_quantiles_df = (
        reconciled_df.where(period.contains("ds"))
        .groupBy("level")
        .agg(F.percentile_approx(scaled_error, quantiles).alias("z"))
        .where(F.array_min("z") < F.array_max("z"))
    )
    z = F.coalesce("z", F.lit([NormalDist().inv_cdf(q) for q in quantiles]))
    quantile_columns = {
        name: F.col("y_hat") + F.col("spread") * z[i]
        for i, name in enumerate(QUANTILES_95)
    }
    future_df = reconciled_df.where(F.col("ds") > period.last)
    intervals_df = future_df.join(
        F.broadcast(error_quantiles_df), "level", "left"
    ).withColumns(quantile_columns)
    return intervals_df.select(*NODE_DAY_KEY, "y_base", "y_hat", *QUANTILES_95)
