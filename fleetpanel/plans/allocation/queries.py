"""Allocation evaluation and optimization using the per-series model."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import HORIZON_DAYS, SERIES_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.period import Period
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.table import Table
