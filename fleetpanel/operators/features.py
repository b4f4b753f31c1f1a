"""Feature engineering on the daily panel, and the feature store definition."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import (
    WEATHER_MEASURES,
    PANEL_KEY,
    SERIES_KEY,
    STATION_DAY_KEY,
    TARGET,
)
from fleetpanel.functions.dates import week_end
from fleetpanel.functions.labels import STATION_CODES
from fleetpanel.functions.numeric import MIN_STDDEV, snap_to_zero
from fleetpanel.operators import weather
from fleetpanel.operators.calendar import CALENDAR_COLUMNS
from fleetpanel.operators.panel import RENTAL_METRICS, Panel
from fleetpanel.operators.partitioning import LookupTable, repartition_by
from fleetpanel.sources.batches import BatchSource, replicate_template_days
from fleetpanel.sources.scratch import materialize

REGION_TYPE = ["region_code", "vehicle_type"]
REVENUE_LAGS = ["lag_1", "lag_7", "lag_28", "roll_mean_7", "roll_std_7"]
USAGE_LAGS = ["utilization_7", "coupon_flag_prev1", "coupon_count_lag7"]
LAG_COLUMNS = REVENUE_LAGS + USAGE_LAGS
WEATHER_COLUMNS = [*WEATHER_MEASURES, "weather_score", "rain_mm_lag1"]
REGION_TOTALS = ["region_total_rev", "region_vehicle_count", "region_rev_per_vehicle"]
REGION_COLUMNS = ["region_vehicle_mean_rev", *REGION_TOTALS]

STORE_COLUMNS = [
    *PANEL_KEY,
    *CALENDAR_COLUMNS,
    "inventory_est",
    *RENTAL_METRICS,
    *REVENUE_LAGS,
    "has_inventory",
    "rent_flag",
    *USAGE_LAGS,
    "region_code",
    *WEATHER_COLUMNS,
    "total_rev_log1p",
    TARGET,
    "rev_per_vehicle_log1p",
    *REGION_COLUMNS,
]

STORE_TYPES = {
    **dict.fromkeys(STORE_COLUMNS, "double"),
    **{
        "date": "date",
        "spot_id": "bigint",
        "vehicle_type": "string",
        "region_code": "int",
    },
    **dict.fromkeys(
        [*CALENDAR_COLUMNS, "has_inventory", "rent_flag", "coupon_flag_prev1"], "int"
    ),
    **dict.fromkeys(["is_holiday", "is_weekend", "is_offday"], "boolean"),
    **dict.fromkeys(
        ["inventory_est", "vehicle_count", "region_vehicle_count"], "bigint"
    ),
    **dict.fromkeys(["coupon_count", "coupon_count_lag7"], "bigint"),
}

# Sentinel join key for an unknown region, since a null key would match nothing.
_UNKNOWN_REGION = 0


class DuplicateKeyError(ValueError):
    """Raised when a table has multiple rows for the same series and date."""


def series_window() -> WindowSpec:
    """Return a per-series window ordered by date. Partition size is bounded by the period length."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def with_lags(days: DataFrame) -> DataFrame:
    """Add revenue lags, trailing 7-day statistics and coupon lags for each series.

    ``days`` must have no date gaps, so that a row offset equals a day offset.
    """
    window = series_window()
    trailing_week = window.rowsBetween(-7, -1)
    rolling_stddev = F.stddev_samp("total_rev").over(trailing_week)
    return days.withColumns(
        {
            **{f"lag_{n}": F.lag("total_rev", n).over(window) for n in (1, 7, 28)},
            "roll_mean_7": F.avg("total_rev").over(trailing_week),
            "roll_std_7": snap_to_zero(rolling_stddev, MIN_STDDEV),
            "utilization_7": F.try_divide(
                F.sum("rent_flag").over(trailing_week), "inventory_est"
            ),
            "coupon_flag_prev1": (F.lag("coupon_count", 1, 0).over(window) > 0).cast(
                "int"
            ),
            "coupon_count_lag7": F.lag("coupon_count", 7).over(window),
        }
    )


def build_lag_features(panel: Panel) -> DataFrame:
    """Compute ``with_lags(panel.days())`` without running the window over idle series.

    Idle series make up most of the panel and have identical values, so their daily rows are
    computed once and replicated.
    """
    template = with_lags(panel.blank().days()).drop(*SERIES_KEY)
    idle_series = repartition_by(panel.idle_series(), SERIES_KEY, panel.max_rows)
    idle_days = idle_series.withColumn("date", F.explode(panel.period.days()))
    idle_features = idle_days.join(F.broadcast(template), "date")
    return with_lags(panel.active().days()).unionByName(idle_features)


def region_type_means(days: DataFrame) -> DataFrame:
    """Compute the mean log revenue per known region and vehicle type over the given rows."""
    mean = F.avg("total_rev_log1p").alias("region_vehicle_mean_rev")
    return days.filter(F.col("region_code").isNotNull()).groupBy(*REGION_TYPE).agg(mean)


def with_region_type_means(days: DataFrame, means: DataFrame) -> DataFrame:
    """Replace the feature store's whole-period means with ``means`` to avoid target leakage."""
    return LookupTable.of(means, REGION_TYPE).join_to(
        days.drop("region_vehicle_mean_rev"), "left"
    )


def _whole_period_means(panel: Panel, rental_days: DataFrame) -> DataFrame:
    """Compute `region_type_means` for a whole panel.

    Days without a rental add 0 to the sum, so they only need to be counted.
    """
    row_counts = panel.series.groupBy(*REGION_TYPE).agg(
        (F.count("*") * panel.period.n_days).alias("n_rows")
    )
    sums = rental_days.groupBy(*REGION_TYPE).agg(
        F.sum("total_rev_log1p").alias("total"),
        F.count_if(F.isnull("total_rev_log1p")).alias("n_undefined"),
    )
    joined = (
        row_counts.dropna()
        .join(sums, REGION_TYPE, "left")
        .fillna(0, ["total", "n_undefined"])
    )
    mean = F.try_divide("total", F.col("n_rows") - F.col("n_undefined"))
    return joined.select(*REGION_TYPE, mean.alias("region_vehicle_mean_rev"))


def _build_region_aggregates(
    panel: Panel, directory: DataFrame
) -> tuple[Panel, DataFrame]:
    """Return the panel with region codes and region-type means, and the daily totals per region."""
    regions = directory.select("spot_id", "region_code").dropna()
    rental_days = panel.rental_days().join(regions, "spot_id")
    region_panel = panel.with_regions(regions)
    means = materialize(_whole_period_means(region_panel, rental_days))
    series = with_region_type_means(region_panel.series, means)
    totals = rental_days.groupBy(*STATION_DAY_KEY).agg(
        F.sum("total_rev").alias("region_total_rev"),
        F.sum("vehicle_count").alias("region_vehicle_count"),
    )
    return panel.of(materialize(series)), totals


def _join_region_days(
    days: DataFrame, region_days: DataFrame, totals: DataFrame
) -> DataFrame:
    """Left-join ``region_days`` and ``totals``. Both have at most one row per region and day."""
    default_total = F.when(F.col("region_code") != _UNKNOWN_REGION, 0)
    lookup = region_days.join(totals, STATION_DAY_KEY, "left").withColumns(
        {
            "region_total_rev": F.coalesce("region_total_rev", default_total),
            "region_vehicle_count": F.coalesce("region_vehicle_count", default_total),
            "region_rev_per_vehicle": F.try_divide(
                "region_total_rev", "region_vehicle_count"
            ),
        }
    )
    keyed_days = days.withColumn(
        "region", F.coalesce("region_code", F.lit(_UNKNOWN_REGION))
    )
    broadcast_lookup = F.broadcast(lookup.withColumnRenamed("region_code", "region"))
    return keyed_days.join(broadcast_lookup, ["region", "date"], "left").drop("region")


def _explode_regions(days: DataFrame) -> DataFrame:
    return days.withColumn(
        "region_code", F.explode(F.lit([*STATION_CODES, _UNKNOWN_REGION]))
    )


def with_region_features(panel: Panel, directory: DataFrame) -> DataFrame:
    """Return the panel's rows with region features, which are null for an unknown region."""
    region_panel, totals = _build_region_aggregates(panel, directory)
    region_days = _explode_regions(panel.period.spine(directory.sparkSession))
    return _join_region_days(region_panel.days(), region_days, totals)


def build_calendar_weather_features(
    calendar: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Build calendar and weather features for each region and day."""
    known_station_days = station_days.filter(F.col("region_code").isin(STATION_CODES))
    weather_features = weather.with_weather_scores(
        known_station_days, include_next_days=True
    )
    return _explode_regions(calendar).join(weather_features, STATION_DAY_KEY, "left")


def feature_table(
    panel: Panel,
    directory: DataFrame,
    calendar_weather: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the panel's rows with lag, region, calendar and weather features.

    The dense rows are never shuffled. They are generated per series and joined to one broadcast
    lookup table, whose size depends on the period and the known regions but not on the fleet.
    A subset of a larger panel must already have its region codes and means, and must be passed
    with that panel's ``totals``.
    """
    if totals is None:
        region_panel, totals = _build_region_aggregates(panel, directory)
        days = build_lag_features(region_panel)
    else:
        days = with_lags(panel.days())
    return _join_region_days(days, calendar_weather, totals).select(*STORE_COLUMNS)


def build_active_and_idle_features(
    panel: Panel, directory: DataFrame, calendar_weather: DataFrame
) -> tuple[DataFrame, BatchSource]:
    """Build all rows of `feature_table`, split into active and idle series.

    A region's idle series differ only in their keys and their vehicle type's mean. One template
    series is therefore computed per region, and tasks replicate its rows column-wise for all.
    """
    region_panel, totals = _build_region_aggregates(panel, directory)
    active, idle, totals = run_in_parallel(
        directory.sparkSession,
        [
            region_panel.active().counted,
            region_panel.of(region_panel.idle_series()).counted,
            partial(materialize, totals),
        ],
    )
    template_panel = Panel(
        idle.series.dropDuplicates(["region_code"]), idle.ledger.limit(0), idle.period
    )
    template = feature_table(template_panel, directory, calendar_weather, totals)
    idle_features = replicate_template_days(
        template,
        repartition_by(idle.series, SERIES_KEY, idle.max_rows),
        ["region_code"],
    )
    # Halve the rows per task: they are sorted for the lags, and again if Spark writes them.
    active = replace(active, max_series=2 * active.max_series)
    return feature_table(active, directory, calendar_weather, totals), idle_features


def check_unique_days(days: DataFrame) -> None:
    """Raise `DuplicateKeyError` if a series has duplicate dates.

    Each date sets one bit of a 64-day bitmap, so a bitmap with fewer set bits than rows indicates
    a duplicate. This shuffles 1/64 of the data that a count per key would.
    """
    epoch_day = F.unix_date("date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.zeroifnull(F.pmod(epoch_day, 64))
    )
    duplicate_counts = days.groupBy(*SERIES_KEY, F.shiftright(epoch_day, 6)).agg(
        (F.count("*") - F.bit_count(F.bit_or(day_bit))).alias("n_repeats")
    )
    duplicate = duplicate_counts.filter(F.col("n_repeats") > 0).first()
    if duplicate:
        raise DuplicateKeyError(
            f"Spot {duplicate.spot_id}, {duplicate.vehicle_type} has a date twice"
        )


def weekly(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll daily rows up to Monday-to-Sunday weeks, including any ``extra_aggs``."""
    revenue = F.sum("total_rev")
    mean_inventory = F.avg("inventory_est")
    return days.groupBy(week_end("date").alias("week_end"), *SERIES_KEY).agg(
        F.count("*").cast("int").alias("n_days"),
        revenue.alias("total_rev"),
        F.sum("coupon_count").alias("coupon_count"),
        mean_inventory.alias("mean_inventory"),
        F.try_divide(revenue, mean_inventory).alias(TARGET),
        *extra_aggs,
    )
