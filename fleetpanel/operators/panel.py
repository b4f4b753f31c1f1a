"""The daily panel: revenue per available vehicle for every spot, vehicle type and day."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import PAD_DAYS, PANEL_KEY, SERIES_KEY, TARGET
from fleetpanel.operators import inventory
from fleetpanel.operators.partitioning import (
    explode_salts,
    salt,
    get_shuffle_partitions,
    repartition_by,
)
from fleetpanel.period import Period
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize

RENTAL_METRICS = ["total_rev", "vehicle_count", "coupon_count"]

_SERIES_SCHEMA = "spot_id bigint, vehicle_type string"


def vehicle_days(rentals: DataFrame, period: Period) -> DataFrame:
    """Aggregate revenue and coupons by vehicle, series and rental day within the period."""
    return (
        period.spread(rentals, "rental_start", "rental_end")
        .groupBy(*PANEL_KEY, "vehicle_id")
        .agg(
            F.sum("daily_rev").alias("total_rev"),
            F.count_if("coupon_flag").alias("coupon_count"),
        )
    )


def _rental_aggregations() -> list[Column]:
    return [
        F.coalesce(F.sum("total_rev"), F.lit(0.0)).alias("total_rev"),
        F.count("vehicle_id").alias("vehicle_count"),
        F.coalesce(F.sum("coupon_count"), F.lit(0)).alias("coupon_count"),
    ]


def summarize_days(vehicle_days_df: DataFrame) -> DataFrame:
    """Roll up `vehicle_days` to revenue, rented vehicles and coupons per series and day."""
    return vehicle_days_df.groupBy(*PANEL_KEY).agg(*_rental_aggregations())


def build_sparse_panel(
    rentals: DataFrame,
    period: Period,
    pad_days: int = PAD_DAYS,
    stays: DataFrame | None = None,
) -> DataFrame:
    """Build the run-length encoded panel, with one row per series and event ``day``.

    An event is a rental, an arrival or a departure. Rental metrics apply only to that day, while
    inventory is valid through ``until``, the day before the next row. On a series' first row,
    ``since`` extends back to the period start, so the runs cover the period without gaps.
    Pass precomputed ``stays`` to avoid an extra scan of the billing lines.
    """
    stays = inventory.stays(rentals, pad_days) if stays is None else stays
    inventory_events = inventory.build_inventory_events(stays, period)
    daily_events = (
        vehicle_days(rentals, period)
        .unionByName(inventory_events, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, F.col("date").alias("day"))
        .agg(
            *_rental_aggregations(),
            (F.count("coupon_count") > 0).alias("is_rented"),
            F.coalesce(F.sum("net_change"), F.lit(0)).alias("net_change"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = F.row_number().over(series_window) == 1
    return daily_events.withColumns(
        {
            "inventory_est": F.sum("net_change").over(cumulative_window),
            "since": F.when(is_first, period.first).otherwise(F.col("day")),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(series_window), 1), period.last
            ),
        }
    ).drop("net_change")


def build_series_grid(observed_series: DataFrame) -> DataFrame:
    """Return the Cartesian product of the spots and vehicle types in ``observed_series``.

    Spots are salted and the much smaller set of types is replicated for each salt, so no task
    processes all spots and neither side has to fit in memory.
    """
    n_salts = 4 * get_shuffle_partitions(observed_series)
    spots = (
        observed_series.select("spot_id")
        .distinct()
        .withColumn("salt", salt("spot_id", n_salts))
    )
    types = (
        observed_series.select("vehicle_type")
        .distinct()
        .withColumn("salt", explode_salts(n_salts))
    )
    return spots.join(types, "salt").drop("salt")


def with_targets(panel_df: DataFrame) -> DataFrame:
    """Add activity flags, revenue per vehicle and log-transformed model targets."""
    rev_per_vehicle = F.try_divide("total_rev", "inventory_est")
    return panel_df.withColumns(
        {
            "has_inventory": (F.col("inventory_est") > 0).cast("int"),
            "rent_flag": (F.col("total_rev") > 0).cast("int"),
            TARGET: rev_per_vehicle,
            "total_rev_log1p": F.log1p("total_rev"),
            "rev_per_vehicle_log1p": F.log1p(F.coalesce(rev_per_vehicle, F.lit(0.0))),
        }
    )


@dataclass(frozen=True)
class Panel:
    """A daily panel stored as series keys and a sparse panel (``ledger``), densified on demand.

    Most panel rows are empty because few spots stock every type. Dense rows are therefore
    generated after the last shuffle, already partitioned by series, and only for the selected
    series and dates. Extra columns in ``series`` propagate to every row of that series.
    ``max_series`` is the size of the full series grid and determines the partition count.
    """

    series: DataFrame
    ledger: DataFrame
    period: Period
    max_series: int = 0

    @classmethod
    def build(
        cls,
        rentals: DataFrame,
        period: Period,
        pad_days: int = PAD_DAYS,
        stays: DataFrame | None = None,
    ) -> Panel:
        """Build a panel from clean rentals for the spots and types rented within the period."""
        sparse_df = materialize(build_sparse_panel(rentals, period, pad_days, stays))
        rented_series = materialize(
            sparse_df.filter("is_rented").select(*SERIES_KEY).distinct()
        )
        n_spots, n_types = rented_series.agg(*map(F.count_distinct, SERIES_KEY)).first()
        return cls(
            build_series_grid(rented_series), sparse_df, period, n_spots * n_types
        )

    @property
    def max_rows(self) -> int:
        return self.max_series * self.period.n_days

    def of(self, series: DataFrame) -> Panel:
        """Return the panel for the given series, which must be distinct."""
        return replace(self, series=series)

    def active(self) -> Panel:
        """Return the panel without the series that are empty on every day."""
        return self.of(
            self.series.join(
                self.ledger.select(*SERIES_KEY).distinct(), SERIES_KEY, "semi"
            )
        )

    def counted(self) -> Panel:
        """Materialize and recount the series so that partitioning reflects their actual number."""
        series = materialize(self.series)
        return replace(self, series=series, max_series=series.count())

    def idle_series(self) -> DataFrame:
        """Return the series excluded by `active`."""
        return self.series.join(
            self.ledger.select(*SERIES_KEY).distinct(), SERIES_KEY, "anti"
        )

    def blank(self) -> Panel:
        """Return a panel with one empty placeholder series that represents any idle series."""
        placeholder_series = create_local_df(
            self.ledger.sparkSession, [(0, "")], _SERIES_SCHEMA
        )
        return Panel(placeholder_series, self.ledger.limit(0), self.period)

    def during(self, period: Period) -> Panel:
        """Restrict the panel to the dates that overlap ``period``."""
        overlap = self.period.within(period.start, period.end) if period else period
        return replace(self, period=overlap)

    def with_regions(self, spot_directory: DataFrame) -> Panel:
        """Add each spot's ``region_code``, which is null for unknown spots."""
        regions = spot_directory.select("spot_id", "region_code")
        return self.of(self.series.join(regions, "spot_id", "left"))

    def days(self) -> DataFrame:
        """Return the dense panel, with one row per series and day."""
        runs = self._runs(self.ledger, "left").withColumns(
            {
                "since": F.coalesce("since", self.period.first),
                "until": F.coalesce("until", self.period.last),
            }
        )
        return self._expand(runs, "since")

    def stocked_days(self) -> DataFrame:
        """Return the rows of `days` with inventory, for which revenue per vehicle is defined."""
        stocked_runs = self.ledger.filter(F.col("inventory_est") > 0)
        return self._expand(self._runs(stocked_runs, "inner"), "day")

    def rental_days(self) -> DataFrame:
        """Return days with a rental directly from the sparse panel, unfiltered by ``series``."""
        rented_df = self.ledger.filter(F.col("is_rented") & self.period.contains("day"))
        date = F.col("day").alias("date")
        return with_targets(
            rented_df.select(date, *SERIES_KEY, "inventory_est", *RENTAL_METRICS)
        )

    def _runs(self, sparse_df: DataFrame, how: str) -> DataFrame:
        runs = sparse_df.filter(self.period.overlaps("since", "until"))
        series, runs = (
            repartition_by(df, SERIES_KEY, self.max_rows) for df in (self.series, runs)
        )
        return series.join(runs.hint("merge"), SERIES_KEY, how)

    def _expand(self, runs: DataFrame, start_col: str) -> DataFrame:
        date, event_day = F.col("date"), F.col("day")
        dense_df = self.period.spread(runs, start_col, "until").select(
            *PANEL_KEY,
            *(name for name in self.series.columns if name not in SERIES_KEY),
            F.when(date >= event_day, F.col("inventory_est"))
            .otherwise(0)
            .alias("inventory_est"),
            *(
                F.when(date == event_day, F.col(name)).otherwise(0).alias(name)
                for name in RENTAL_METRICS
            ),
        )
        return with_targets(dense_df)
