"""Calendar model that predicts revenue per vehicle from the date alone.

With W the weekday multiplier and H the holiday block multiplier, the base level is
``exp(intercept + beta_weekday ln W + beta_holiday ln H + beta_interaction ln W ln H)``. A negative
interaction means that long holidays flatten the weekly pattern. The result is then scaled by annual
seasonality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpanel.config import TARGET
from fleetpanel.functions.numeric import double_array_literal, has_multiple_values
from fleetpanel.models import seasonality
from fleetpanel.sources.model_store import load_model, save_model
from fleetpanel.sources.scratch import materialize

FLEET_SCOPE = "all"
DETRENDED = "detrended_rev_per_vehicle"
BETAS = ["beta_weekday", "beta_holiday", "beta_interaction"]

# Default multipliers and coefficients used for business planning; weekdays start on Monday.
DEFAULT_WEEKDAY_FACTORS = (
    0.930774,
    0.879771,
    0.868360,
    0.876122,
    0.961106,
    1.250882,
    1.232985,
)
DEFAULT_COEFFICIENTS = {
    "intercept": 10.788757745111797,
    "beta_weekday": 1.0211359015678163,
    "beta_holiday": 0.8709493703867706,
    "beta_interaction": -2.5627887775938483,
}
SHORT_HOLIDAY_FACTOR = 1.3
LONG_HOLIDAY_FACTOR = 1.5
LONG_HOLIDAY_DAYS = 3

# Tolerance for treating a variance or the determinant of a correlation matrix as 0.
_SINGULARITY_TOLERANCE = 1e-12


def with_factors(
    calendar_df: DataFrame, weekday_factors: Sequence[float] = DEFAULT_WEEKDAY_FACTORS
) -> DataFrame:
    """Add ``weekday_factor`` and ``holiday_factor`` to the output of `build_holiday_features`."""
    holiday_length = F.col("holiday_run")
    long_holiday_case = F.when(holiday_length >= LONG_HOLIDAY_DAYS, LONG_HOLIDAY_FACTOR)
    return calendar_df.withColumns(
        {
            "weekday_factor": F.get(
                double_array_literal(weekday_factors), F.weekday("date")
            ),
            "holiday_factor": long_holiday_case.when(
                holiday_length >= 1, SHORT_HOLIDAY_FACTOR
            ).otherwise(1.0),
        }
    )


def _regressors() -> list[Column]:
    log_weekday = F.log("weekday_factor")
    log_holiday = F.log("holiday_factor")
    return [log_weekday, log_holiday, log_weekday * log_holiday]


def with_base_factors(
    calendar_df: DataFrame,
    weekday_factors: Sequence[float] = DEFAULT_WEEKDAY_FACTORS,
    coefficients: dict[str, float] = DEFAULT_COEFFICIENTS,
) -> DataFrame:
    """Add both factors and ``base_factor``, expected KRW per vehicle before annual seasonality."""
    terms = [
        coefficients[name] * x for name, x in zip(BETAS, _regressors(), strict=True)
    ]
    base_level = F.exp(sum(terms, F.lit(coefficients["intercept"])))
    return with_factors(calendar_df, weekday_factors).withColumn(
        "base_factor", base_level
    )


def detrend_revenue(revenue_df: DataFrame) -> DataFrame:
    """Compute linearly detrended daily revenue per vehicle for the fleet and for each region.

    Detrended values are rescaled by the scope's mean so that they remain in KRW.
    """
    scope = F.when(F.grouping("region_code") == 1, FLEET_SCOPE).otherwise(
        F.col("region_code").cast("string")
    )
    revenue_per_vehicle = F.try_divide(F.sum("total_rev"), F.sum("inventory_est"))
    daily_df = (
        revenue_df.groupingSets(
            [["date"], ["date", "region_code"]], "date", "region_code"
        )
        .agg(scope.alias("scope"), revenue_per_vehicle.alias(TARGET))
        .dropna(subset=["scope", TARGET])
    )
    y = F.col(TARGET)
    day = F.unix_date("date")
    window = Window.partitionBy("scope")
    mean = F.avg(y).over(window)
    slope = F.coalesce(F.regr_slope(y, day).over(window), F.lit(0.0))
    trend = mean + slope * (day - F.avg(day).over(window))
    detrended = F.when(trend > 0, y / trend * mean)
    return daily_df.select(
        "scope", "date", y, trend.alias("trend"), detrended.alias(DETRENDED)
    )


def fit_interaction(daily_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Fit least-squares coefficients per scope of `detrend_revenue`; null if they are not unique.

    Covariances are computed in a single aggregation, and the three normal equations are solved
    with Cramer's rule as column expressions.
    """
    y = F.log(DETRENDED)
    x = [F.when(y.isNotNull(), regressor) for regressor in _regressors()]
    indices = range(3)
    moments_df = (
        daily_df.join(F.broadcast(factors_df), "date")
        .groupBy("scope")
        .agg(
            F.count(y).alias("n_days"),
            F.avg(y).alias("y_mean"),
            F.when(has_multiple_values(y), F.var_pop(y)).alias("y_variance"),
            *(F.avg(x[i]).alias(f"mean_{i}") for i in indices),
            *(F.covar_pop(x[i], y).alias(f"xy_{i}") for i in indices),
            *(
                F.covar_pop(x[i], x[j]).alias(f"xx_{i}{j}")
                for i in indices
                for j in range(i, 3)
            ),
        )
    )

    def cov(i: int, j: int) -> Column:
        return F.col("xx_{}{}".format(*sorted((i % 3, j % 3))))

    def cofactor(i: int, j: int) -> Column:
        return cov(i + 1, j + 1) * cov(i + 2, j + 2) - cov(i + 1, j + 2) * cov(
            i + 2, j + 1
        )

    determinant = sum(cov(0, j) * cofactor(0, j) for j in indices)
    is_full_rank = (
        F.least(cov(0, 0), cov(1, 1), cov(2, 2)) > _SINGULARITY_TOLERANCE**2
    ) & (determinant > _SINGULARITY_TOLERANCE * cov(0, 0) * cov(1, 1) * cov(2, 2))
    betas_df = moments_df.withColumn(
        "determinant", F.when(is_full_rank, determinant)
    ).withColumns(
        {
            beta: sum(cofactor(i, j) * F.col(f"xy_{j}") for j in indices)
            / F.col("determinant")
            for i, beta in enumerate(BETAS)
        }
    )

    def dot_with_betas(prefix: str) -> Column:
        return sum(F.col(beta) * F.col(f"{prefix}_{i}") for i, beta in enumerate(BETAS))

    elasticity = F.col("beta_weekday") + F.col("beta_interaction") * math.log(
        LONG_HOLIDAY_FACTOR
    )
    return betas_df.select(
        "scope",
        "n_days",
        (F.col("y_mean") - dot_with_betas("mean")).alias("intercept"),
        *BETAS,
        F.try_divide(dot_with_betas("xy"), "y_variance").alias("r_squared"),
        elasticity.alias("long_holiday_elasticity"),
    )


@dataclass(frozen=True)
class CalendarModel:
    """Fitted fleet-wide seasonal effects and interaction. Effects are neutral without data."""

    weekly: Sequence[float] = (1.0,) * 7
    yearly: Sequence[float] = (0.0,) * (2 * seasonality.YEARLY_HARMONICS)
    yearly_mean: float = 1.0
    holiday: Sequence[float] = (1.0,) * len(seasonality.HOLIDAY_OFFSETS)
    interaction: Sequence[float | None] = (None,) * 5

    _INTERACTION = ("intercept", *BETAS, "r_squared")

    @classmethod
    def fit(cls, daily_df: DataFrame, calendar_df: DataFrame) -> CalendarModel:
        """Fit on fleet-wide rows from `detrend_revenue` and dates from `build_holiday_features`."""
        fleet_df = materialize(daily_df.filter(F.col("scope") == FLEET_SCOPE))
        effect_rows = seasonality.fit_effects(
            fleet_df, calendar_df, ["scope"], DETRENDED
        ).collect()
        if not effect_rows:
            return cls()
        (effects,) = effect_rows
        interaction_row = fit_interaction(
            fleet_df, with_factors(calendar_df, effects.weekly)
        ).first()
        interaction = [interaction_row[name] for name in cls._INTERACTION]
        seasonal_params = (
            effects.weekly,
            effects.yearly,
            effects.yearly_mean,
            effects.holiday,
        )
        return cls(*seasonal_params, interaction)

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalendarModel:
        return cls(**load_model(spark, path)[0])

    def parameters(self) -> dict[str, float | None]:
        weekly = {f"weekly_{dow}": value for dow, value in enumerate(self.weekly)}
        return weekly | dict(zip(self._INTERACTION, self.interaction, strict=True))

    def score(self, calendar_df: DataFrame) -> DataFrame:
        """Add ``day_factor``: the default base level times the fitted ``annual_multiplier``."""
        annual_multiplier = seasonality.annual_multiplier(self.yearly, self.yearly_mean)
        factors_df = with_base_factors(calendar_df).withColumn(
            "annual_multiplier", annual_multiplier
        )
        return factors_df.withColumn(
            "day_factor", F.col("base_factor") * F.col("annual_multiplier")
        )
