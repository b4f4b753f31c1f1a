"""Helpers for reading file streams and running ``foreachBatch`` queries."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpanel.sources import files
from fleetpanel.sources.schemas import INPUT_SCHEMAS, to_ddl


def read_input_stream(
    spark: SparkSession, name: str, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the declared schema of the input ``name``."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # Spark only streams from folders and globs, so wrap a single file name in a glob.
        folder, _, filename = path.rpartition("/")
        path = f"{folder}/{{{filename}}}"
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start the query, resuming from the checkpoint stored alongside its tables in ``output_path``.

    ``interval`` is the trigger interval, such as ``"5 minutes"``. Without one, the query processes
    all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_path}/checkpoint").start()


def get_or_create_settings(spark: SparkSession, output_path: str, **settings) -> dict:
    """Return the settings saved on the first run. The tables depend on them, so they cannot change."""
    path = f"{output_path}/settings.json"
    if not files.exists(spark, path):
        files.create_text(spark, path, json.dumps(settings))
    return json.loads(files.read_first_line(spark, path))
