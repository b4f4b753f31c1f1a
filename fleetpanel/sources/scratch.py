"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.sources import files

# Thread-local Spark property, inherited by child threads started to run Spark jobs.
_SCOPE_PROPERTY = "fleetpanel.scratch.scope"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpanel-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/fleetpanel-{spark.sparkContext.applicationId}"


def _scratch_parent(spark: SparkSession) -> str:
    return (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or f"{application_folder(spark)}/scratch"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the `scratch_scope` or the application exits."""
    return files.make_temporary_folder(spark, _scratch_parent(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.temporary_folder(spark, _scratch_parent(spark)) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    downstream column pruning and gives Spark accurate size statistics.
    """
    return _written(rows, scratch_folder(rows.sparkSession))


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _written(build(), folder)


class IterationCheckpointer:
    """Checkpoints each iteration of a long loop, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parent = _scratch_parent(spark)
        self._newest = ExitStack()

    def next(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` before deleting the previous checkpoint, which it may depend on."""
        with ExitStack() as stack:
            folder = stack.enter_context(
                files.temporary_folder(self._spark, self._parent)
            )
            checkpoint_df = _written(rows, folder)
            self.close()
            self._newest = stack.pop_all()
        return checkpoint_df

    def close(self) -> None:
        self._newest.close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
