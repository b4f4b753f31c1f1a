"""Helpers for publishing a job's output tables and logging its summary metrics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.sources.table import Table

log = logging.getLogger("fleetpanel")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored rows."""
    return Table(rows.sparkSession, path).replace(rows)


def publish_all(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Publish independent tables in parallel, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return run_in_parallel(spark, write_tasks)


def report(summary_df: DataFrame, path: str) -> list[Row]:
    """Publish, collect and log a summary, which must have a small, fixed number of rows."""
    rows = publish(summary_df, path).collect()
    for row in rows:
        log.info("%s: %s", path.rpartition("/")[2], row.asDict())
    return rows
