"""Versioned Parquet tables with atomic replace, append and merge operations."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpanel.sources import files
from fleetpanel.sources.batches import PARTITION_COLUMN, BatchSource, Partitioner
from fleetpanel.sources.versions import Versions, new_data_folder

# File name prefixes for main data files (Spark's default prefix) and filler files.
MAIN, FILLER = "part", "filler"

_UNPARTITIONED = "all"

PartitionFolders = dict[str, list[str]]


class Table:
    """A versioned table at ``path`` that supports one writer at a time.

    For incremental writes, pass ``part``, a low-cardinality integer partition expression such as a
    month or a hash bucket, so that only affected partitions are rewritten. Streaming writers pass
    ``batch_id`` to make replays idempotent. If ``gather`` is false, rows are not shuffled by
    partition, and each task writes a file to every partition it has rows for. ``part_of`` is the
    Arrow equivalent of ``part``, which lets tasks write `BatchSource` batches as they are produced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        gather: bool = True,
        part_of: Partitioner | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._part = part
        self._gather = gather
        self._part_of = part_of
        self._versions = Versions(spark, path)

    def exists(self) -> bool:
        return bool(self._versions.newest())

    def read(
        self, partitions: Collection[str] | None = None, kind: str = ""
    ) -> DataFrame:
        """Read the latest version, optionally filtered by partition or file name prefix (``kind``)."""
        manifest = self._versions.required()
        selected = {
            p: f
            for p, f in manifest["parts"].items()
            if partitions is None or p in partitions
        }
        return self._scan(StructType.fromJson(manifest["schema"]), selected, kind)

    def notes(self) -> dict:
        """Return the metadata recorded by `replace`. Any later write discards it."""
        return self._versions.newest().get("notes", {})

    def replace(
        self,
        data: DataFrame | BatchSource,
        validate: Callable[[DataFrame], None] | None = None,
        filler: BatchSource | None = None,
        **notes,
    ) -> DataFrame:
        """Overwrite the table with ``data`` and return a DataFrame that reads the written files.

        ``validate`` runs on the written rows before they are published and can raise to abort.
        ``filler`` holds additional rows, written to separate files so that readers can skip them.
        """
        partitions = self._write(data, filler)
        written_df = self._scan(data.schema, partitions)
        if validate:
            validate(written_df)
        manifest = _build_manifest(data.schema, partitions, self._versions.newest())
        self._versions.publish(manifest | {"notes": notes})
        return written_df

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        manifest = self._versions.newest()
        if _is_batch_applied(manifest, batch_id):
            return
        partitions = dict(manifest.get("parts", {}))
        for partition, folders in self._write(df).items():
            partitions[partition] = partitions.get(partition, []) + folders
        self._versions.publish(
            _build_manifest(df.schema, partitions, manifest, batch_id), after=manifest
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        partition_filter: Callable[[int], bool] | None = None,
    ) -> None:
        """Rewrite the affected partitions with the result of ``merge_fn(existing_df, changes)``.

        ``partition_filter`` selects the affected partitions. By default, they are the partitions
        that the rows in ``changes`` belong to.
        """
        manifest = self._versions.newest()
        if _is_batch_applied(manifest, batch_id):
            return
        partitions = manifest.get("parts", {})
        if partition_filter is None:
            affected = self.parts_of(changes) if partitions else set()
        else:
            affected = {
                partition
                for partition in partitions
                if partition_filter(int(partition))
            }
        existing_df = self._scan(
            changes.schema, {p: f for p, f in partitions.items() if p in affected}
        )
        unaffected = {p: f for p, f in partitions.items() if p not in affected}
        partitions = unaffected | self._write(merge_fn(existing_df, changes))
        self._versions.publish(
            _build_manifest(changes.schema, partitions, manifest, batch_id),
            after=manifest,
        )

    def upsert(
        self,
        changes: DataFrame,
        key_cols: list[str],
        batch_id: int | None = None,
        unchanged: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert ``changes``, replacing existing rows that have the same key.

        To avoid the default anti join, pass ``unchanged`` to select the existing rows to keep.
        """
        select_unchanged = unchanged or (
            lambda old_df: old_df.join(changes, key_cols, "left_anti")
        )
        self.merge(
            changes,
            lambda old_df, new_df: new_df.unionByName(select_unchanged(old_df)),
            batch_id,
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        if self._part is None:
            return {_UNPARTITIONED}
        return {
            str(partition)
            for (partition,) in df.select(self._part).distinct().collect()
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted runs, for a retention job to delete."""
        partitions = self._versions.newest().get("parts", {})
        referenced = {
            folder.split("/")[1]
            for folders in partitions.values()
            for folder in folders
        }
        names = files.list_folder(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _scan(
        self, schema: StructType, partitions: PartitionFolders, kind: str = ""
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folders in partitions.values()
            for folder in folders
        ]
        df = self.spark.read.schema(schema).parquet(*paths, pathGlobFilter=f"{kind}*")
        # limit(0) marks the relation as empty so the optimizer can eliminate joins and shuffles.
        return df if paths else df.limit(0)

    def _write(
        self, data: DataFrame | BatchSource, filler: BatchSource | None = None
    ) -> PartitionFolders:
        folder = new_data_folder()
        target_path = f"{self.path}/{folder}"
        self._add_files(data, target_path, MAIN)
        if filler:
            self._add_files(filler, target_path, FILLER)
        if self._part is None:
            return {_UNPARTITIONED: [folder]}
        names = files.list_folder(self.spark, target_path)
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in names
        }

    def _add_files(
        self, data: DataFrame | BatchSource, target_path: str, kind: str
    ) -> None:
        """Write ``data``. Batches that Arrow cannot write fall back to Spark and get the `MAIN` prefix."""
        if isinstance(data, BatchSource):
            files.create(self.spark, f"{target_path}/_{kind}", b"")
            uri = files.qualify_path(self.spark, target_path)
            if (self._part is None or self._part_of) and files.arrow_finds(uri):
                data.write(uri, kind, self._part_of)
                return
            data = data.rows()
        if self._part is None:
            data.write.mode("append").parquet(target_path)
            return
        partitioned_df = data.withColumn(PARTITION_COLUMN, self._part)
        if self._gather:
            # Rebalance to avoid small files and split skewed partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        partitioned_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(
            target_path
        )


def _build_manifest(
    schema: StructType,
    partitions: PartitionFolders,
    previous_manifest: dict,
    batch_id: int | None = None,
) -> dict:
    last_batch_id = (
        previous_manifest.get("batch_id", -1) if batch_id is None else batch_id
    )
    return {
        "schema": schema.jsonValue(),
        "parts": partitions,
        "batch_id": last_batch_id,
    }


def _is_batch_applied(manifest: dict, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= manifest.get("batch_id", -1)
