"""Persistence for fitted models: a small set of parameters plus tables that scale with fleet size."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.sources.versions import Versions, new_data_folder


def save_model(
    spark: SparkSession,
    path: str,
    parameters: dict,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Atomically publish the parameters and tables as a new model version."""
    folder, tables = new_data_folder(), tables or {}
    writes = [
        partial(df.write.parquet, f"{path}/{folder}/{name}")
        for name, df in tables.items()
    ]
    run_in_parallel(spark, writes)
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    Versions(spark, path).publish(
        {"parameters": parameters, "folder": folder, "tables": schemas}
    )


def load_model(spark: SparkSession, path: str) -> tuple[dict, dict[str, DataFrame]]:
    """Load the parameters and tables of the latest model version at ``path``."""
    manifest = Versions(spark, path).required()
    folder = f"{path}/{manifest['folder']}"
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{folder}/{name}")
        for name, schema in manifest["tables"].items()
    }
    return manifest["parameters"], tables
