"""Build or import the feature store, and incrementally refresh a stored daily panel."""

from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import WEATHER_MEASURES, PANEL_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.functions.dates import to_year_month
from fleetpanel.jobs.reporting import log, publish
from fleetpanel.operators import features, refresh, rentals
from fleetpanel.operators.panel import Panel
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.period import Period
from fleetpanel.sources.batches import BatchSource
from fleetpanel.sources.feather_scan import read_feather_batches, scan_feather
from fleetpanel.sources.scratch import materialize
from fleetpanel.sources.table import FILLER, MAIN, Table
from fleetpanel.sources.versions import new_data_folder


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet (e.g. an externally built store)."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


class FeatureStore:
    """Reader for the feature store at ``path``. Externally built stores require a full scan."""

    def __init__(self, fleet: Fleet, path: str) -> None:
        self.fleet = fleet
        self.path = path
        self._table = Table(fleet.spark, path)
        self._notes = self._table.notes()
        self._bounds = self._notes.get("period")

    @cached_property
    def period(self) -> Period:
        if self._bounds is None:
            return Period.covering(self.days())
        return Period.from_texts(self._bounds)

    def days(self, period: Period | None = None) -> DataFrame:
        """Return all rows, or only those in ``period``, pruning partitions by quarter."""
        if period is None:
            return read_store(self.fleet.spark, self.path)
        if self._bounds is None:
            return self.days().filter(period.contains())
        return self._read(period)

    def active_days(self, period: Period) -> DataFrame:
        """Return `days`, skipping files that hold only idle series (no vehicles or rentals)."""
        return self.days(period) if self._bounds is None else self._read(period, MAIN)

    def days_of(self, series: LookupTable, period: Period) -> DataFrame:
        """Return `days` for the given series, including idle-series files only if needed."""
        has_idle = (
            self._bounds
            and series.join_to(self._idle_on_last_day(period), "semi").count()
        )
        return series.join_to(
            self.days(period) if has_idle else self.active_days(period), "semi"
        )

    def eventful_days(self, period: Period) -> DataFrame:
        """Return `active_days` plus the last day of each idle series, so every series appears."""
        active_df = self.active_days(period)
        return (
            active_df.unionByName(self._idle_on_last_day(period))
            if self._bounds
            else active_df
        )

    def _idle_on_last_day(self, period: Period) -> DataFrame:
        last_day = self.period.within(period.start, period.end).end if period else None
        return self._read(Period(last_day, last_day), FILLER)

    def _read(self, period: Period, kind: str = "") -> DataFrame:
        quarter_bounds = [
            4 * day.year + (day.month + 2) // 3
            for day in (period.start, period.end)
            if day
        ]
        quarters = (
            range(quarter_bounds[0], quarter_bounds[1] + 1) if quarter_bounds else ()
        )
        return self._table.read(set(map(str, quarters)), kind).filter(period.contains())

    def stays(self) -> DataFrame:
        """Return the vehicle stays used for the store's inventory, falling back to the fleet's."""
        if "stays" not in self._notes:
            return self.fleet.stays
        return self.fleet.spark.read.parquet(f"{self.path}/{self._notes['stays']}")


def _quarter_partition_keys(days: pa.Table) -> pa.ChunkedArray:
    return pc.add(pc.multiply(pc.year(days["date"]), 4), pc.quarter(days["date"]))


def _store_table(spark: SparkSession, path: str) -> Table:
    quarter = 4 * F.year("date") + F.quarter("date")
    return Table(
        spark, path, part=quarter, gather=False, part_of=_quarter_partition_keys
    )


def build_feature_store(fleet: Fleet, out: str) -> DataFrame:
    """Publish the daily feature table to ``out`` after validating key uniqueness.

    Lines with an unparseable amount go to the ``out/quarantine`` table instead of failing the run.
    The version metadata references the stored vehicle stays, so models need not rescan the lines.
    """
    log.info(
        "Building the feature store from %s to %s", fleet.period.start, fleet.period.end
    )
    invalid_df = rentals.get_invalid_amount_lines(fleet.input("rentals"), fleet.blocked)
    stays_dir = f"stays/{new_data_folder()}"

    def write_stays_and_build_panel() -> Panel:
        stays_df = fleet.stays.drop("n_rentals")
        stays_df.write.parquet(f"{out}/{stays_dir}")
        stored_df = fleet.spark.read.schema(stays_df.schema).parquet(
            f"{out}/{stays_dir}"
        )
        return fleet.panel_from(stored_df)

    panel, calendar_weather_df, _ = run_in_parallel(
        fleet.spark,
        [
            write_stays_and_build_panel,
            lambda: materialize(
                features.build_calendar_weather_features(
                    fleet.calendar, fleet.station_days
                )
            ),
            lambda: publish(invalid_df, f"{out}/quarantine"),
        ],
    )
    active, idle = features.build_active_and_idle_features(
        panel, fleet.directory, calendar_weather_df
    )
    metadata = {"period": fleet.period.to_texts(), "stays": stays_dir}
    table = _store_table(fleet.spark, out)
    return table.replace(
        BatchSource.of(active), features.check_unique_days, idle, **metadata
    )


def import_feature_store(spark: SparkSession, feather: str, out: str) -> DataFrame:
    """Publish a Feather feature store to ``out`` after validating key uniqueness.

    ``feather`` is a file of any size, a directory or a glob. Weather column names may be
    uppercase, and counts may be stored as floats. NaN becomes null; other values are unchanged.
    An imported store has no stays, so the forecaster derives them from the billing lines.
    """
    column_renames = {name.upper(): name for name in WEATHER_MEASURES}
    period = Period.covering(
        scan_feather(spark, feather, {"date": "date"}, column_renames)
    )
    batches = read_feather_batches(spark, feather, features.STORE_TYPES, column_renames)
    table = _store_table(spark, out)
    return table.replace(batches, features.check_unique_days, period=period.to_texts())


def _panel_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, part=to_year_month("date"), gather=False)


def store_daily_panel(fleet: Fleet, out: str) -> DataFrame:
    """Publish the daily panel partitioned by month, for use with `refresh_daily_panel`."""
    return _panel_table(fleet.spark, out).replace(fleet.panel.days())


def refresh_daily_panel(fleet: Fleet, panel: str, extract: str) -> DataFrame:
    """Upsert the changes from ``extract`` into the stored panel, and return the changed rows.

    The fleet's rentals must be those used to build the stored panel plus the new extract. Only
    the affected monthly partitions are rewritten.
    """
    is_new = F.col("source_file") == extract
    if fleet.period and fleet.input("rentals").filter(is_new).isEmpty():
        raise ValueError(f"The rentals have no line from {extract}")
    table = _panel_table(fleet.spark, panel)
    new_rentals = fleet.clean_rentals.filter(is_new)
    changes = materialize(
        refresh.compute_panel_upserts(
            table.read(), fleet.clean_rentals, new_rentals, fleet.period
        )
    )
    get_unchanged = partial(refresh.unchanged, changes=changes, period=fleet.period)
    table.upsert(changes.drop("merge_action"), PANEL_KEY, unchanged=get_unchanged)
    return changes
