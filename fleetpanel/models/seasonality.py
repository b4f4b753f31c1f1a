"""Multiplicative yearly, weekly and holiday effects, fitted separately for each group.

The mean of ``y`` is the product of a weekday level, a smooth yearly curve and one factor for each
day from two before a holiday to two after it. This is a gamma regression with a log link, so the
effects describe means, not medians. A trend change could be mistaken for seasonality, so a history
that is long enough to separate the two is first divided by its piecewise-linear trend.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpanel.functions.dates import DAYS_PER_YEAR
from fleetpanel.functions.numeric import dot, double_array_literal
from fleetpanel.models.trend import (
    YEARLY_HARMONICS,
    Decomposition,
    decompose,
    yearly_fourier_terms,
)
from fleetpanel.operators.partitioning import repartition_by

HOLIDAY_OFFSETS = range(-2, 3)

# Shrink yearly and holiday effects towards zero with a prior worth this many days, which keeps
# them stable on short histories. The penalty on the k-th harmonic is scaled by k^2.
_PRIOR_DAYS = 2.0
_MAX_ITERATIONS = 50

# Separating trend from seasonality requires nearly two full yearly cycles.
_TREND_DAYS = 700

_EFFECTS_SCHEMA = (
    "n_days array<bigint>, raw array<double>, weekly array<double>, yearly array<double>,"
    " yearly_mean double, holiday array<double>"
)


def _fit_gamma_regression(
    design: np.ndarray, ratio: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit a penalized gamma regression to a positive ``ratio`` by Fisher scoring."""
    inverse = np.linalg.inv(design.T @ design + np.diag(penalty))
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        step = inverse @ (
            design.T @ (ratio / np.exp(design @ weights) - 1) - penalty * weights
        )
        weights += step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _as_arrays(days: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Return day numbers, weekdays, an indicator column per holiday offset, and ``y``."""
    day, dow, flags, y = (
        days[name].to_numpy() for name in ("day", "dow", "holiday_flags", "y")
    )
    return day, dow, (flags[:, None] >> np.arange(len(HOLIDAY_OFFSETS))) & 1, y


def _fit_group(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    day, dow, near_holiday, y = _as_arrays(days.sort_values("day"))
    detrended = y
    if day[-1] - day[0] >= _TREND_DAYS:
        trend = decompose(day, dow, near_holiday, y).trend
        detrended = y / trend if trend.min() > 0 else y
    fourier = yearly_fourier_terms(day)
    design = np.hstack([np.eye(7)[dow], fourier, near_holiday])
    roughness = np.tile(np.arange(1, YEARLY_HARMONICS + 1) ** 2, 2)
    penalty = (
        _PRIOR_DAYS * np.r_[np.full(7, 1e-6), roughness, np.ones(len(HOLIDAY_OFFSETS))]
    )
    weekday, yearly, holiday = np.split(
        _fit_gamma_regression(design, detrended / detrended.mean(), penalty),
        [7, 7 + fourier.shape[1]],
    )

    n_days = np.bincount(dow, minlength=7)
    is_observed = n_days > 0
    means = np.bincount(dow, y, 7) / n_days.clip(1)
    level = np.exp(weekday)
    year_grid = np.linspace(0, DAYS_PER_YEAR, 366, endpoint=False)
    effects = (
        n_days,
        means / means[is_observed].mean(),
        np.where(is_observed, level / level[is_observed].mean(), 1.0),
        yearly,
        np.exp(yearly_fourier_terms(year_grid) @ yearly).mean(),
        np.exp(holiday),
    )
    return pd.DataFrame([(*key, *effects)])


def _decompose_group(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    components = decompose(*_as_arrays(days))._asdict()
    return days.drop(columns=["dow", "holiday_flags"]).assign(**components)


def _apply_per_group(
    fit_fn: Callable,
    output_ddl: str,
    days: DataFrame,
    holiday_features: DataFrame,
    keys: Sequence[str],
    y: str,
) -> DataFrame:
    """Apply ``fit_fn`` to each group's rows with a positive ``y``.

    ``holiday_features`` is the output of `build_holiday_features`. A group has at most one row per
    day, so it fits in a single task regardless of fleet size.
    """
    holiday_bitmask = sum(
        F.array_contains("holiday_offsets", offset).cast("int") * 2**bit
        for bit, offset in enumerate(HOLIDAY_OFFSETS)
    )
    calendar = holiday_features.select(
        "date",
        F.unix_date("date").alias("day"),
        F.weekday("date").alias("dow"),
        holiday_bitmask.alias("holiday_flags"),
    )
    positive_days = days.where(F.col(y) > 0).select(*keys, "date", F.col(y).alias("y"))
    schema = StructType([*days.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    joined = (
        repartition_by(positive_days, keys)
        .join(F.broadcast(calendar), "date")
        .drop("date")
    )
    return joined.groupBy(*keys).applyInPandas(fit_fn, schema)


def fit_effects(
    days: DataFrame, holiday_features: DataFrame, keys: Sequence[str], y: str
) -> DataFrame:
    """Fit seasonal effects on days with a positive ``y`` and return one row per group.

    ``weekly`` holds the fitted weekday multipliers, Monday first, and ``raw`` the unadjusted
    weekday means on the same scale.
    """
    return _apply_per_group(
        _fit_group, _EFFECTS_SCHEMA, days, holiday_features, keys, y
    )


def decompose_by_group(
    days: DataFrame, holiday_features: DataFrame, keys: Sequence[str], y: str
) -> DataFrame:
    """Return the `Decomposition` components for each group's days with a positive ``y``."""
    components = Decomposition._fields
    output_ddl = ", ".join(
        ["day int", *(f"{name} double" for name in ("y", *components))]
    )
    return _apply_per_group(
        _decompose_group, output_ddl, days, holiday_features, keys, y
    ).select(
        *keys,
        F.date_from_unix_date("day").alias("date"),
        "y",
        *components,
        F.expr("trend * (1 + weekly + yearly + holiday) AS y_hat"),
    )


def weekday_profiles(effects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and weekday with the fitted and raw multipliers."""
    dow = F.col("dow")
    return effects.select(
        "*", F.posexplode("weekly").alias("dow", "weekly_multiplier")
    ).select(
        *keys,
        dow,
        F.get("n_days", dow).alias("n_days"),
        F.when(F.get("n_days", dow) > 0, F.get("raw", dow)).alias("raw_multiplier"),
        "weekly_multiplier",
    )


def annual_multiplier(
    yearly: Sequence[float], yearly_mean: float, date_col: str = "date"
) -> Column:
    """Evaluate the fitted yearly curve at a date, scaled to average 1 over a year."""
    angle = F.unix_date(date_col) * (2 * math.pi / DAYS_PER_YEAR)
    harmonics = F.sequence(F.lit(1), F.lit(YEARLY_HARMONICS))
    fourier = F.concat(
        F.transform(harmonics, lambda k: F.sin(k * angle)),
        F.transform(harmonics, lambda k: F.cos(k * angle)),
    )
    return F.exp(dot(fourier, double_array_literal(yearly))) / yearly_mean
