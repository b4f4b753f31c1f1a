"""Baseline benchmarks and feature selection studies for the forecaster."""

from pyspark.sql import DataFrame, SparkSession
from fleetpanel.plans.workspace import Workspace
