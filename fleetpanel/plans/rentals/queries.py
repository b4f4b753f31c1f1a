"""Cleaning and data quality checks for the rental extracts and the spot list."""

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import ingest
from fleetpanel.operators import rentals, spots
from fleetpanel.plans.workspace import Workspace


def extract_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting period from the extract file names and count the missing months."""
    return rentals.describe_period(Fleet(spark, data_dir).input("rentals"))


def clean_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable personal rentals with their daily revenue, and quarantine the rest."""
    workspace = Workspace(spark, data_dir)
    return ingest.clean_rentals(workspace.fleet, workspace.path("rentals"))


def rental_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extract's billing lines by outcome, with duplicates, late arrivals and amounts."""
    fleet = Fleet(spark, data_dir)
    return rentals.audit_lines(fleet.input("rentals"), fleet.blocked)


def vehicle_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicle type labels in use to reveal any without a translation."""
    fleet = Fleet(spark, data_dir)
    return rentals.count_vehicle_labels(fleet.input("rentals"), fleet.input("vehicles"))


def spot_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one address and weather station per spot, and report data quality issues separately."""
    workspace = Workspace(spark, data_dir)
    ingest.check_spots(workspace.fleet, workspace.path("spots"))
    return workspace.fleet.directory


def spot_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null IDs, conflicting addresses and unknown regions in the spot list."""
    return spots.find_spot_issues(Fleet(spark, data_dir).input("spots"))
