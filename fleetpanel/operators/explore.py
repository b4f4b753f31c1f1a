"""Exploratory analysis of revenue per vehicle: correlations, breakdowns and trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import (
    FORECAST_QUANTILES,
    NUMERIC_FEATURES,
    SERIES_KEY,
    STATION_DAY_KEY,
    TARGET,
)
from fleetpanel.functions.dates import age_in_years, week_end
from fleetpanel.functions.numeric import (
    MIN_STDDEV,
    clamp,
    snap_to_zero,
    has_multiple_values,
)
from fleetpanel.operators.features import series_window, with_lags
from fleetpanel.operators.inventory import deduplicate_vehicles
from fleetpanel.operators.moments import pairwise_correlations
from fleetpanel.operators.partitioning import LookupTable, number_rows
from fleetpanel.period import Period
from fleetpanel.sources.schemas import create_local_df

WEATHER_FACTORS = ["p", "rain_mm_lag1", "rh"]

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_SKETCH_BITS = 14


def feature_correlations(store: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the target and the numeric features in the store."""
    return pairwise_correlations(
        store, [name for name in [*NUMERIC_FEATURES, TARGET] if name in store.columns]
    )


def type_day_totals(store: DataFrame) -> DataFrame:
    """Pre-aggregate the sum and count of revenue per vehicle by type and day.

    The result is the input to `weekly_trend`, `type_by_weekday` and `holiday_means`.
    """
    return store.groupBy("vehicle_type", "date", "is_holiday").agg(
        F.sum(TARGET).alias("total"), F.count(TARGET).alias("n")
    )


def _pooled_mean() -> Column:
    return F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rpv")


def weekly_trend(totals: DataFrame, period: Period) -> DataFrame:
    """Compute mean revenue per vehicle for every week that overlaps the period."""
    days = totals.unionByName(
        period.spine(totals.sparkSession), allowMissingColumns=True
    )
    return days.groupBy(week_end("date").alias("week_end")).agg(_pooled_mean())


def type_by_weekday(totals: DataFrame) -> DataFrame:
    """Compute mean revenue per vehicle by type, pivoted by weekday (``0`` is Monday)."""
    by_type = (
        totals.filter("n > 0")
        .withColumn("dow", F.weekday("date"))
        .groupBy("vehicle_type")
    )
    return by_type.pivot("dow", list(range(7))).agg(_pooled_mean())


def holiday_means(totals: DataFrame) -> DataFrame:
    """Compute mean revenue per vehicle on holidays and non-holidays."""
    return totals.groupBy("is_holiday").agg(_pooled_mean())


def autocorrelation(days: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute the autocorrelation of each series' daily revenue at lags 1 to ``max_lag``."""
    window = series_window()
    lags = range(1, max_lag + 1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviation = F.col("deviation")
    lagged = days.withColumn(
        "deviation", F.col("total_rev") - F.avg("total_rev").over(full_window)
    ).withColumns({f"before_{n}": F.lag(deviation, n, 0.0).over(window) for n in lags})
    has_variance = F.max("total_rev") - F.min("total_rev") >= MIN_STDDEV
    sums = lagged.groupBy(*SERIES_KEY).agg(
        F.when(has_variance, F.sum(deviation * deviation)).alias("squares"),
        F.array(*(F.sum(deviation * F.col(f"before_{n}")) for n in lags)).alias(
            "products"
        ),
    )
    return sums.select(*SERIES_KEY, "squares", F.posexplode("products")).select(
        *SERIES_KEY,
        (F.col("pos") + 1).alias("lag_days"),
        F.try_divide("col", "squares").alias("acf"),
    )


def weather_effects(
    store: DataFrame, factors: Sequence[str] = WEATHER_FACTORS, bin_width: int = 10
) -> DataFrame:
    """Compute revenue per vehicle by weather factor bin, with lift over the off-day or workday mean."""
    by_weather = (
        store.filter(F.col(TARGET).isNotNull())
        .groupBy(*factors, "is_offday")
        .agg(F.sum(TARGET).alias("total"), F.count("*").alias("n"))
    )
    upper_bound = F.try_multiply(
        F.ceil(F.round("value", 6) / bin_width), F.lit(bin_width)
    )
    bins = (
        by_weather.unpivot(
            ["is_offday", "total", "n"], list(factors), "factor", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("factor", upper_bound.alias("band_top"), "is_offday")
        .agg(F.sum("n").alias("n_rows"), _pooled_mean(), F.sum("total").alias("total"))
    )
    baseline_window = Window.partitionBy("factor", "is_offday")
    baseline_mean = F.sum("total").over(baseline_window) / F.sum("n_rows").over(
        baseline_window
    )
    return bins.withColumn("lift", F.try_divide("mean_rpv", baseline_mean)).drop(
        "total"
    )


def coupon_effects(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute revenue per vehicle by prior-day coupon use, with lift over each series' own mean."""
    group_keys = ["is_offday", "coupon_flag_prev1"]
    per_series = (
        with_lags(days)
        .filter(F.col("inventory_est") > 0)
        .join(F.broadcast(calendar), "date")
        .groupBy(*SERIES_KEY, *group_keys)
        .agg(
            F.count("*").alias("n"),
            F.sum(TARGET).alias("total"),
            F.sum("rent_flag").alias("n_rented"),
        )
    )
    baseline_window = Window.partitionBy(*SERIES_KEY, "is_offday")
    baseline_mean = F.sum("total").over(baseline_window) / F.sum("n").over(
        baseline_window
    )
    return (
        per_series.withColumn("usual_total", F.col("n") * baseline_mean)
        .groupBy("vehicle_type", *group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            _pooled_mean(),
            (F.sum("n_rented") / F.sum("n")).alias("rented_share"),
            F.try_divide(F.sum("total"), F.sum("usual_total")).alias("lift"),
        )
    )


def earnings_by_age(
    rentals: DataFrame, stays: DataFrame, vehicles: DataFrame, period: Period
) -> DataFrame:
    """Compute revenue per vehicle-day in inventory, by type and whole years since registration."""
    vehicle_day_key = ["vehicle_id", "vehicle_type", "date"]
    inventory_days = period.spread(stays, "start_date", "end_date").select(
        *vehicle_day_key, F.lit(1).alias("n")
    )
    rental_days = period.spread(rentals, "rental_start", "rental_end").select(
        *vehicle_day_key, "daily_rev"
    )
    # Aggregate to one row per vehicle and day before the join, regardless of the rental count.
    days = (
        inventory_days.unionByName(rental_days, allowMissingColumns=True)
        .groupBy(*vehicle_day_key)
        .agg(F.sum("n").alias("n"), F.sum("daily_rev").alias("revenue"))
    )
    age = F.floor(age_in_years("date", "registered_on")).cast("int").alias("age_years")
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
    return (
        days.join(deduplicate_vehicles(vehicles), "vehicle_id")
        .filter(F.col("date") >= F.col("registered_on"))
        .groupBy("vehicle_type", age)
        .agg(
            F.count_distinct("vehicle_id").alias("n_vehicles"),
            F.sum("n").alias("vehicle_days"),
            revenue.alias("total_rev"),
            (revenue / F.sum("n")).alias(TARGET),
        )
    )


def active_vehicles(
    rentals: DataFrame, spot_directory: DataFrame, period: Period
) -> DataFrame:
    """Estimate distinct rented vehicles per region over the trailing 7 and 28 days.

    Each region-day is reduced to one HyperLogLog sketch, and the windows merge sketches, so
    vehicle IDs are never shuffled.
    """
    regions = LookupTable.of(
        spot_directory.select("spot_id", "region_code").dropna(), ["spot_id"]
    )
    rentals_with_region = regions.join_to(
        rentals.filter(F.col("vehicle_id").isNotNull())
    )
    sketches = (
        period.spread(rentals_with_region, "rental_start", "rental_end")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.hll_sketch_agg(F.xxhash64("vehicle_id"), _SKETCH_BITS).alias("plates"))
    )

    def estimate_distinct(n_days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < n_days, F.col("plates")))
        return F.hll_sketch_estimate(merged).alias(f"vehicles_{n_days}d")

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .withColumn("date", F.date_add("date", "age"))
        .filter(period.contains())
        .groupBy(*STATION_DAY_KEY)
        .agg(estimate_distinct(7), estimate_distinct(28))
    )


def monthly_quantiles(stocked_days: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate revenue-per-vehicle quantiles by type and month, within ``1 / accuracy`` in rank."""
    quantiles = list(FORECAST_QUANTILES.values())
    estimates = F.percentile_approx(TARGET, quantiles, accuracy)
    return stocked_days.groupBy(
        "vehicle_type", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        *(estimates[i].alias(f"p{100 * q:.0f}") for i, q in enumerate(quantiles)),
    )


def _pearson(x: str, y: str) -> Column:
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        snap_to_zero(clamp(r, -1.0, 1.0)),
    )


def spot_yield_correlations(
    days: DataFrame, spots: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman correlations between spot yield and columns of ``spots``.

    A spot's yield is its revenue per vehicle-day over the whole panel.
    """
    spot_yield = F.try_divide(F.sum("total_rev"), F.sum("inventory_est")).alias("y")
    yields = days.groupBy("spot_id").agg(spot_yield)
    factor_values = spots.select(
        "spot_id", *(F.col(name).cast("double") for name in factors)
    )
    pairs = (
        factor_values.unpivot("spot_id", list(factors), "factor", "x")
        .join(yields, "spot_id")
        .dropna()
    )
    # Round so that values differing only by floating-point summation order rank as ties.
    unpivoted = pairs.unpivot(
        ["factor", "spot_id"], ["x", "y"], "side", "value"
    ).withColumn("level", F.round("value", 6))
    rank_key = ["factor", "side", "level"]
    # Row numbers do not restart per factor and side; a constant offset does not affect correlation.
    numbered, _ = number_rows(unpivoted, [*rank_key, "spot_id"], "position")
    ranks = numbered.groupBy(*rank_key).agg(F.avg("position").alias("rank"))
    ranked = LookupTable.of(ranks, rank_key).join_to(numbered)
    per_spot = ranked.groupBy("factor", "spot_id").pivot("side", ["x", "y"])
    correlations = (
        per_spot.agg(F.max("value").alias("value"), F.max("rank").alias("rank"))
        .groupBy("factor")
        .agg(
            F.count("*").alias("n_spots"),
            _pearson("x_value", "y_value").alias("pearson"),
            _pearson("x_rank", "y_rank").alias("spearman"),
        )
    )
    requested_factors = create_local_df(
        days.sparkSession, zip(factors), "factor string"
    )
    return requested_factors.join(correlations, "factor", "left").fillna({"n_spots": 0})
