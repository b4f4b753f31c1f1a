"""Raw fleet inputs and the derived tables shared by most jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import TRAIN_CUTOFF
from fleetpanel.operators import bulletins, calendar, inventory, rentals, spots, weather
from fleetpanel.operators.panel import Panel
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.operators.training import TrainingSet
from fleetpanel.period import Period
from fleetpanel.sources import files
from fleetpanel.sources.schemas import INPUT_SCHEMAS, empty, read_input, require_columns


class Fleet:
    """Input tables for a job. Derived tables are built on first access and memoized.

    An input is read from ``folder/NAME.parquet`` unless it is passed by keyword, as a DataFrame or
    as the path of a Parquet table. ``cutoff`` is the last date that models may train on.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        cutoff: dt.date = TRAIN_CUTOFF,
        **inputs: DataFrame | str,
    ) -> None:
        if unknown := inputs.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"Unknown inputs: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.folder = folder
        self.cutoff = cutoff
        self._inputs = inputs

    def with_inputs(self, **inputs: DataFrame | str) -> Fleet:
        return Fleet(self.spark, self.folder, self.cutoff, **(self._inputs | inputs))

    def location(self, name: str) -> str:
        """Return the path of the named input under ``folder``."""
        if self.folder is None:
            raise ValueError(
                f"The input {name} was not given, nor a folder to find it in"
            )
        return f"{self.folder}/{name}.parquet"

    def input(self, name: str) -> DataFrame:
        source = self._inputs[name] if name in self._inputs else self.location(name)
        if isinstance(source, str):
            source = self._inputs[name] = read_input(self.spark, name, source)
        require_columns(source.columns, INPUT_SCHEMAS[name], name)
        return source

    def optional_input(self, name: str) -> DataFrame:
        """Like `input`, but return an empty DataFrame if it is neither passed nor in ``folder``."""
        if name in self._inputs or (
            self.folder and files.exists(self.spark, self.location(name))
        ):
            return self.input(name)
        return empty(self.spark, INPUT_SCHEMAS[name])

    @cached_property
    def period(self) -> Period:
        return rentals.get_reporting_period(self.input("rentals"))

    @cached_property
    def blocked(self) -> LookupTable:
        return rentals.build_blocklist(self.input("blocked_spots"))

    @cached_property
    def clean_rentals(self) -> DataFrame:
        return rentals.clean(self.input("rentals"), self.blocked)

    @cached_property
    def stays(self) -> DataFrame:
        return inventory.stays(self.clean_rentals)

    @cached_property
    def panel(self) -> Panel:
        loaders = [lambda: self.clean_rentals, lambda: self.period]
        return Panel.build(*run_in_parallel(self.spark, loaders))

    def panel_from(self, stays: DataFrame) -> Panel:
        """Return `panel`, building it from the materialized ``stays`` if it is not yet cached."""
        if "panel" not in vars(self):
            self.panel = Panel.build(self.clean_rentals, self.period, stays=stays)
        return self.panel

    @cached_property
    def directory(self) -> DataFrame:
        return spots.directory(self.input("spots"))

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.calendar(self.input("holidays"), self.period)

    @cached_property
    def station_days(self) -> DataFrame:
        return weather.station_days(self.input("station_weather"))

    def weather_outlook(self, origin: dt.date) -> DataFrame:
        """Return the weather forecast as of ``origin`` from any bulletins and observations."""
        observed = weather.station_days(self.optional_input("station_weather"))
        return bulletins.get_forecast_as_of(
            self.optional_input("weather_forecasts"), observed, origin
        )

    @cached_property
    def training(self) -> TrainingSet:
        return TrainingSet.select(self.panel.rental_days(), self.cutoff)

    @cached_property
    def training_rows(self) -> DataFrame:
        return self.training.rows(self.panel.rental_days())
