"""Vehicle inventory per spot, reconstructed from rentals.

The source systems do not track inventory. A vehicle is assumed to be at a spot for each rental
there, padded by a fixed number of days on both sides. Overlapping intervals merge into one *stay*.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import PAD_DAYS, PANEL_KEY, SERIES_KEY
from fleetpanel.functions.dates import DAYS_PER_YEAR
from fleetpanel.functions.numeric import finite_or_null
from fleetpanel.operators.partitioning import LookupTable, repartition_by
from fleetpanel.period import Period

STAY_KEY = ["vehicle_id", *SERIES_KEY]

# Rates are summed as decimals, so that a departure subtracts exactly what its arrival added.
# Rates that would overflow are scaled by a power of the unit, with a separate sum per exponent.
_TARIFF_DECIMAL = "decimal(28, 12)"
_TARIFF_UNIT = 1e15


def merge_intervals(
    intervals: DataFrame, owner: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping intervals (``start_date`` to ``end_date``, inclusive) per ``owner`` key.

    Adjacent intervals that do not share a day are not merged. The columns in ``sums`` are summed.
    """
    window = Window.partitionBy(*owner).orderBy("start_date", "end_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.coalesce(F.col("start_date") > prev_max_end, F.lit(True))
        )
        .withColumn("island", F.count_if("opens").over(window))
        .groupBy(*owner, "island")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("island")
    )


def stays(rentals: DataFrame, pad_days: int = PAD_DAYS) -> DataFrame:
    """Return each vehicle's stays per series, with the number of distinct rentals in each.

    Rentals that start at most twice the padding apart always overlap once padded. They are
    therefore pre-aggregated by date bucket, which reduces the shuffle and limits the window to a
    few rows per vehicle and year, regardless of how many rentals the vehicle has.
    """
    date_bucket = F.floor(F.unix_date("rental_start") / (2 * pad_days + 1)).alias(
        "slot"
    )
    intervals = (
        rentals.filter(F.col("vehicle_id").isNotNull())
        .groupBy(*STAY_KEY, date_bucket)
        .agg(
            F.date_sub(F.min("rental_start"), pad_days).alias("start_date"),
            F.date_add(F.max("rental_end"), pad_days).alias("end_date"),
            F.count_distinct("rental_start", "rental_end").alias("n_rentals"),
        )
    )
    return merge_intervals(intervals, STAY_KEY, sums=["n_rentals"])


def overlaps_period(period: Period, pad_days: int = PAD_DAYS) -> Column:
    """Return whether a padded rental overlaps the period. Others do not affect its inventory."""
    return period.widened(pad_days, pad_days).overlaps("rental_start", "rental_end")


def build_inventory_events(
    stays: DataFrame, period: Period, *extra_cols: Column
) -> DataFrame:
    """Clip stays to the period and emit two events each: +1 on the first day, -1 after the last."""
    arrival_date = F.greatest("start_date", period.first)
    departure_date = F.date_add(F.least("end_date", period.last), 1)
    events = F.array(
        F.struct(arrival_date.alias("date"), F.lit(1).alias("net_change")),
        F.struct(departure_date.alias("date"), F.lit(-1).alias("net_change")),
    )
    stays_in_period = stays.filter(period.overlaps("start_date", "end_date"))
    return stays_in_period.select(*SERIES_KEY, *extra_cols, F.inline(events))


def compute_net_changes(stays: DataFrame, period: Period) -> DataFrame:
    """Compute arrivals minus departures per series and day."""
    events = build_inventory_events(stays, period)
    return events.groupBy(*PANEL_KEY).agg(F.sum("net_change").alias("net_change"))


def deduplicate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return one row per vehicle, with its earliest registration date and highest finite rate."""
    return vehicles.groupBy("vehicle_id").agg(
        F.min("registered_on").alias("registered_on"),
        F.max(finite_or_null("standard_rate")).alias("standard_rate"),
    )


def compute_inventory_totals(
    stays: DataFrame, period: Period, measures: Mapping[str, Column]
) -> DataFrame:
    """Count the stays covering each series and day, and sum their exact numeric ``measures``.

    Totals only change at arrivals and departures, so they are computed as running sums of daily
    net changes. The cost scales with the stays and the output size, not with vehicle-days.
    """
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    signed_sums = (
        F.sum(F.col(name) * F.col("net_change")).alias(name) for name in measures
    )
    changes = (
        build_inventory_events(stays, period, *measure_cols)
        .groupBy(*PANEL_KEY)
        .agg(F.sum("net_change").alias("inventory_est"), *signed_sums)
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = repartition_by(changes, SERIES_KEY).select(
        *SERIES_KEY,
        F.col("date").alias("since"),
        F.date_sub(F.lead("date").over(window), 1).alias("until"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("inventory_est", *measures)
        ),
    )
    in_stock = intervals.filter("inventory_est > 0")
    in_stock = in_stock.withColumns(
        {name: F.col(name).cast("double") for name in measures}
    )
    return period.spread(in_stock, "since", "until").select(
        *PANEL_KEY, "inventory_est", *measures
    )


def compute_inventory_attributes(
    stays: DataFrame, vehicles: DataFrame, period: Period
) -> DataFrame:
    """Compute the count, mean age and mean rate of vehicles in inventory, per series and day.

    Each mean ignores vehicles with a missing value, and is null if all values are missing.
    """
    unique_vehicles = deduplicate_vehicles(vehicles)
    rate = F.col("standard_rate")
    exponent = F.greatest(F.floor(F.log(_TARIFF_UNIT, F.abs(rate))), F.lit(0))
    n_vehicles, exponents = unique_vehicles.agg(
        F.count("*"), F.collect_set(exponent)
    ).first()
    scales = {n: _TARIFF_UNIT**n for n in sorted(exponents)}
    measures = {
        "n_dated": F.col("registered_on").isNotNull().cast("int"),
        "registered": F.unix_date("registered_on"),
        "n_rated": rate.isNotNull().cast("int"),
        **{
            f"rate_{n}": F.when(exponent == n, rate / scale).cast(_TARIFF_DECIMAL)
            for n, scale in scales.items()
        },
    }
    enriched_stays = LookupTable(unique_vehicles, ["vehicle_id"], n_vehicles).join_to(
        stays, "left"
    )
    total_age_days = F.unix_date("date") * F.col("n_dated") - F.col("registered")
    total_rate = sum(
        (F.zeroifnull(f"rate_{n}") * scale for n, scale in scales.items()), F.lit(0.0)
    )
    return compute_inventory_totals(enriched_stays, period, measures).select(
        *PANEL_KEY,
        "inventory_est",
        (F.try_divide(total_age_days, "n_dated") / DAYS_PER_YEAR).alias(
            "avg_vehicle_age_inv"
        ),
        F.try_divide(total_rate, "n_rated").alias("avg_standard_rate_inv"),
    )
