"""Schemas for all raw inputs, and helpers that enforce them when reading Parquet."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MEASURE_TYPES = {
    "t": "double",
    "rh": "double",
    "p": "double",
    "w": "double",
    "s": "double",
}
_RESPONSE_TYPES = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

INPUT_SCHEMAS = {
    "rentals": {
        "source_file": "string",
        "rental_start": "timestamp_ntz",
        "rental_end": "timestamp_ntz",
        "total_revenue": "string",
        "vehicle_id": "string",
        "spot_id": "bigint",
        "vehicle_type": "string",
        "is_business": "boolean",
        "insurance_fee": "string",
        "coupon_name": "string",
    },
    "spots": {
        "spot_id": "bigint",
        "region_name": "string",
        "district": "string",
        "lat": "double",
        "lon": "double",
    },
    "blocked_spots": {"spot_id": "bigint"},
    "vehicles": {
        "vehicle_id": "string",
        "vehicle_type": "string",
        "registered_on": "date",
        "standard_rate": "double",
    },
    "fleet_plans": {
        "plan_name": "string",
        "spot_id": "bigint",
        "vehicle_type": "string",
        "planned_count": "bigint",
        "edited_at": "timestamp_ntz",
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "station_weather": {"region_code": "int", "obs_date": "date", **_MEASURE_TYPES},
    "weather_forecasts": {
        "region_code": "bigint",
        "issued_at": "timestamp_ntz",
        "forecast_date": "date",
        **_MEASURE_TYPES,
    },
    "population": {
        "region_name": "string",
        "district": "string",
        "neighborhood": "string",
        "age_band": "string",
        "residents": "bigint",
    },
    "parcels": {"pnu": "string", "lat": "double", "lon": "double"},
    "weather_responses": {
        "response_id": "bigint",
        "region_code": "int",
        "obs_date": "date",
        **_RESPONSE_TYPES,
    },
    "price_responses": {
        "response_id": "bigint",
        "pnu": "string",
        "price_year": "int",
        **_RESPONSE_TYPES,
    },
    "parcel_responses": {
        "response_id": "bigint",
        "lat": "double",
        "lon": "double",
        **_RESPONSE_TYPES,
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in column_types.items()
    )


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the input ``name`` from Parquet with its declared schema.

    Spark would fill a missing column with nulls, which could silently reject every rental, so
    the stored columns are validated first.
    """
    require_columns(spark.read.parquet(path).columns, INPUT_SCHEMAS[name], path)
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)


def empty(spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    null_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
    ]
    return spark.range(0).select(*null_cols).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics as a local relation, which needs no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
