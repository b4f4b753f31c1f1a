"""Build the parking spot directory and report its data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.functions.labels import get_station_code

ADDRESS_COLUMNS = ["region_name", "district", "lat", "lon"]


def _sortable_address() -> Column:
    """Return the address as a struct that sorts field by field, with nulls last."""
    sort_keys = [
        (F.isnull(name).alias(f"lacks_{name}"), F.col(name)) for name in ADDRESS_COLUMNS
    ]
    return F.struct(*(column for pair in sort_keys for column in pair))


def _aggregate_by_spot(spots: DataFrame) -> DataFrame:
    min_address = F.min(_sortable_address())
    max_address = F.max(_sortable_address())
    aggregated_df = spots.groupBy("spot_id").agg(
        *(min_address[name].alias(name) for name in ADDRESS_COLUMNS),
        F.count("*").alias("n_records"),
        (min_address != max_address).alias("has_conflict"),
    )
    return aggregated_df.withColumn("region_code", get_station_code("region_name"))


def directory(spots: DataFrame) -> DataFrame:
    """Deduplicate spots by ID, keeping the first address in sort order, and add the region code."""
    deduplicated_df = _aggregate_by_spot(spots.filter(F.col("spot_id").isNotNull()))
    return deduplicated_df.select(
        "spot_id", *ADDRESS_COLUMNS, "region_code", "n_records"
    )


def find_spot_issues(spots: DataFrame) -> DataFrame:
    """Return data quality issues to fix at the source, with one row per spot and ``issue``."""
    has_id = F.col("spot_id").isNotNull()
    issues = F.array(
        F.when(~has_id, "null_id"),
        F.when(has_id & F.col("has_conflict"), "conflicting_rows"),
        F.when(has_id & F.col("region_code").isNull(), "unknown_region"),
    )
    return _aggregate_by_spot(spots).select(
        F.explode(F.array_compact(issues)).alias("issue"),
        "spot_id",
        F.when(has_id, F.col("region_name")).alias("region_name"),
        "n_records",
    )


def get_stations_in_use(spot_directory: DataFrame) -> DataFrame:
    """Return the distinct station codes used by spots, at most one per known region."""
    return spot_directory.select("region_code").dropna().distinct()
