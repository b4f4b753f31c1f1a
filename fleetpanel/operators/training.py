"""Select training data and assemble input features for forecasting models."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import (
    CATEGORICAL_FEATURES,
    HORIZON_DAYS,
    MIN_COVERAGE,
    NUMERIC_FEATURES,
    PANEL_KEY,
    SERIES_KEY,
    TARGET,
    TRAIN_CUTOFF,
)
from fleetpanel.operators.partitioning import LookupTable, prevent_broadcast
from fleetpanel.period import Period
from fleetpanel.sources.schemas import require_columns
from fleetpanel.sources.scratch import materialize

TRAIN, VALIDATION = "train", "validation"
INVENTORY_ATTRIBUTES = ["avg_vehicle_age_inv", "avg_standard_rate_inv"]
INPUT_COLUMNS = [
    name for name in CATEGORICAL_FEATURES + NUMERIC_FEATURES if name not in SERIES_KEY
]


def earns() -> Column:
    """Check whether revenue per vehicle is positive. Forecasts apply only to such days."""
    return F.col(TARGET) > 0


def actual() -> Column:
    """Return the ground truth for forecast evaluation, or null on days without revenue."""
    return F.when(earns(), F.col(TARGET)).alias("y_true")


def is_train() -> Column:
    return F.col("split") == TRAIN


def coverage(
    panel_df: DataFrame,
    cutoff: dt.date = TRAIN_CUTOFF,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Compute each series' revenue days as a fraction of the fleet's revenue period up to ``cutoff``."""
    series_stats = materialize(
        panel_df.filter(earns() & (F.col("date") <= cutoff))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
    )
    span_days = F.lit(Period.covering(series_stats, "first_date", "last_date").n_days)
    coverage_ratio = F.try_divide("n_days", span_days)
    return series_stats.withColumns(
        {
            "span_days": span_days,
            "coverage": coverage_ratio,
            "is_kept": coverage_ratio >= min_coverage,
        }
    )


@dataclass(frozen=True)
class TrainingSet:
    """Series that meet the coverage threshold and their revenue period, with a trailing holdout."""

    series: DataFrame
    period: Period
    holdout_days: int = HORIZON_DAYS

    @classmethod
    def select(
        cls,
        panel_df: DataFrame,
        cutoff: dt.date = TRAIN_CUTOFF,
        min_coverage: float = MIN_COVERAGE,
        holdout_days: int = HORIZON_DAYS,
    ) -> TrainingSet:
        eligible_series = coverage(panel_df, cutoff, min_coverage).filter("is_kept")
        period = Period.covering(eligible_series, "first_date", "last_date")
        return cls(eligible_series.select(*SERIES_KEY), period, holdout_days)

    @cached_property
    def _members(self) -> LookupTable:
        return LookupTable.of(self.series.select(*SERIES_KEY), SERIES_KEY)

    @property
    def n_series(self) -> int:
        return self._members.n_rows

    @property
    def last_train_day(self) -> Column:
        return F.date_sub(self.period.last, self.holdout_days)

    def time_index(self) -> Column:
        """Return the number of days since the first training date."""
        return F.datediff("date", self.period.first).alias("time_idx")

    def restrict(self, panel_df: DataFrame) -> DataFrame:
        """Filter to rows of the training series, regardless of date or revenue."""
        return self._members.join_to(panel_df, "semi")

    def rows(self, panel_df: DataFrame) -> DataFrame:
        """Return the training series' revenue days in the period, with ``time_idx`` and ``split``."""
        split = F.when(F.col("date") <= self.last_train_day, TRAIN).otherwise(
            VALIDATION
        )
        return self.restrict(panel_df.filter(earns() & self.period.contains())).select(
            *PANEL_KEY,
            self.time_index(),
            split.alias("split"),
            *(name for name in panel_df.columns if name not in PANEL_KEY),
        )


def profile_panel(panel_df: DataFrame) -> DataFrame:
    """Summarize a panel's date range, series count and row count in one row."""
    first_date = F.min("date")
    last_date = F.max("date")
    return panel_df.agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.coalesce(F.datediff(last_date, first_date) + 1, F.lit(0)).alias("n_days"),
        F.count_distinct(*SERIES_KEY).alias("n_series"),
        F.count("*").alias("n_rows"),
    )


def build_forecaster_inputs(
    feature_store: DataFrame, calendar: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return feature store rows with the target and all model input features.

    Adds four features that are not in the store: days until the next off-day, coupons per rented
    vehicle, and the mean age and standard rate of the vehicles in inventory.
    """
    require_columns(
        feature_store.columns,
        [*PANEL_KEY, "coupon_count", "vehicle_count"],
        "The store",
    )
    inputs = (
        feature_store.join(
            F.broadcast(calendar.select("date", "day_to_offday")), "date", "left"
        )
        .join(
            prevent_broadcast(attributes.select(*PANEL_KEY, *INVENTORY_ATTRIBUTES)),
            PANEL_KEY,
            "left",
        )
        .withColumn("coupon_per_vehicle", F.try_divide("coupon_count", "vehicle_count"))
    )
    require_columns(inputs.columns, [TARGET, *INPUT_COLUMNS], "The store")
    return inputs.select(*PANEL_KEY, TARGET, *INPUT_COLUMNS)
