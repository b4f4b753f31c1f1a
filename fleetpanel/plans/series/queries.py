"""Training, backtesting and analysis of the per-series model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.config import FORECAST_QUANTILES, HORIZON_DAYS, SERIES_KEY
from fleetpanel.fleet import Fleet
from fleetpanel.period import Period
from fleetpanel.plans.workspace import Workspace
