"""Storage for the tables and models that the built-in queries produce."""

import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import calendar, forecast, store
from fleetpanel.sources import files
from fleetpanel.sources.schemas import INPUT_SCHEMAS
from fleetpanel.sources.scratch import application_folder
from fleetpanel.sources.versions import Versions

FEATURE_STORE = "feature_store"
FORECASTER = "forecaster"
CALENDAR_MODEL = "calendar_model"

# Concurrent queries wait for a single build instead of each starting their own.
_BUILD_LOCK = threading.RLock()


class Workspace:
    """A folder under ``spark.checkpoint.dir`` for one application and one state of the inputs.

    Queries that work on a stored feature table or model find it here, and run the job that makes
    it if this application has not yet done so. Changed inputs get a new, empty workspace.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.fleet = Fleet(spark, data_dir)

    @cached_property
    def _root(self) -> str:
        fingerprint = files.fingerprint(
            self.spark, map(self.fleet.location, INPUT_SCHEMAS)
        )
        return f"{application_folder(self.spark)}/{fingerprint}"

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def feature_store(self) -> str:
        return self._published(FEATURE_STORE, store.build_feature_store)

    def features(self) -> DataFrame:
        return store.read_store(self.spark, self.feature_store())

    def calendar_model(self) -> str:
        return self._published(CALENDAR_MODEL, calendar.train_day_factor)

    def forecaster(self) -> str:
        def fit(fleet: Fleet, path: str) -> None:
            forecast.fit_forecaster(fleet, self.feature_store(), path, allow_empty=True)

        return self._published(FORECASTER, fit)

    def _published(self, name: str, build_fn: Callable[[Fleet, str], object]) -> str:
        path = self.path(name)
        with _BUILD_LOCK:
            if not Versions(self.spark, path).newest():
                build_fn(self.fleet, path)
        return path
