"""A Spark data source for Feather (Arrow IPC) files of any size.

The footer indexes a file's record batches, so the file can be split across tasks. Each task seeks
to its own range of batches and loads one at a time. Only the requested columns are read and
decompressed.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpanel.sources import files
from fleetpanel.sources.batches import BatchSource
from fleetpanel.sources.schemas import to_ddl, require_columns

# Approximate maximum split size. Smaller splits are used if cores would otherwise be idle.
SPLIT_BYTES = 32 << 20

_ROWS_PER_BATCH = 10_000


def cast_losslessly(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast ``values`` to ``target_type``, converting NaN to null. Raise if the cast is lossy."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values)
    if pa.types.is_timestamp(values.type):
        values = pc.local_timestamp(values)
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    result = values.cast(target_type)
    if target_type != values.type:
        mismatches = values.filter(pc.not_equal(result.cast(values.type), values))
        if len(mismatches):
            raise pa.ArrowInvalid(f"{mismatches[0]} is no {target_type}")
    return result


@dataclass
class _FileSplit(InputPartition):
    """One of ``n_shares`` evenly sized ranges of a file's record batches, indexed by ``number``."""

    uri: str
    number: int
    n_shares: int

    def among(self, n_batches: int) -> range:
        return range(
            *(n_batches * n // self.n_shares for n in (self.number, self.number + 1))
        )


@dataclass
class _FeatherReader(DataSourceReader):
    schema: pa.Schema
    shares: dict[str, int]
    aliases: dict[str, str]

    def partitions(self) -> list[_FileSplit]:
        return [
            _FileSplit(uri, i, n) for uri, n in self.shares.items() for i in range(n)
        ]

    def read(self, split: _FileSplit) -> Iterator[pa.RecordBatch]:
        fs, path = files.resolve_arrow_path(split.uri)
        with fs.open_input_file(path) as file:
            names = [
                self.aliases.get(name, name)
                for name in pa.ipc.open_file(file).schema.names
            ]
            require_columns(names, self.schema.names, split.uri)
            field_indices = sorted(map(names.index, self.schema.names))
            options = pa.ipc.IpcReadOptions(
                included_fields=field_indices, use_threads=False
            )
            ipc_reader = pa.ipc.open_file(file, options=options)
            for batch in map(
                ipc_reader.get_batch, split.among(ipc_reader.num_record_batches)
            ):
                renamed_batch = batch.rename_columns(
                    [names[index] for index in field_indices]
                )
                for offset in range(0, len(renamed_batch), _ROWS_PER_BATCH):
                    yield self._typed(
                        renamed_batch.slice(offset, _ROWS_PER_BATCH), split.uri
                    )

    def _typed(self, batch: pa.RecordBatch, uri: str) -> pa.RecordBatch:
        columns = []
        for field in self.schema:
            try:
                columns.append(cast_losslessly(batch[field.name], field.type))
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
                raise ValueError(
                    f"Column {field.name} of {uri} does not fit: {error}"
                ) from error
        return pa.record_batch(columns, schema=self.schema)


class FeatherSource(DataSource):
    """Feather source with JSON options ``shares`` (splits per file) and ``aliases`` (column renames)."""

    @classmethod
    def name(cls) -> str:
        return "fleetpanel_feather"

    def reader(self, schema: StructType) -> DataSourceReader:
        options = (json.loads(self.options[name]) for name in ("shares", "aliases"))
        return _FeatherReader(to_arrow_schema(schema), *options)


def _count_splits(spark: SparkSession, path: str) -> dict[str, int]:
    sizes = files.sizes(spark, path)
    if not sizes:
        raise FileNotFoundError(f"There is no file at {path}")
    bytes_per_core = ceil(sum(sizes.values()) / spark.sparkContext.defaultParallelism)
    return {
        uri: size // (min(SPLIT_BYTES, bytes_per_core) + 1) + 1
        for uri, size in sizes.items()
    }


def scan_feather(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Read the columns in ``column_types`` from a Feather file, folder or glob.

    Columns are matched by exact name or through ``aliases``, in any order. NaN becomes null, and a
    midnight timestamp casts to the same date regardless of the session time zone. A missing column
    or a lossy cast raises an error.
    """
    split_counts = _count_splits(spark, path)
    spark.dataSource.register(FeatherSource)
    reader = spark.read.format(FeatherSource.name()).schema(to_ddl(column_types))
    return reader.load(
        shares=json.dumps(split_counts), aliases=json.dumps(dict(aliases))
    )


def read_feather_batches(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    aliases: Mapping[str, str],
) -> BatchSource:
    """Read and validate like `scan_feather`, but return a `BatchSource` for columnar writes."""
    schema = StructType.fromDDL(to_ddl(column_types))
    reader = _FeatherReader(
        to_arrow_schema(schema), _count_splits(spark, path), dict(aliases)
    )
    splits = reader.partitions()

    def read_splits(id_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in id_batches:
            for split_id in batch["id"].to_pylist():
                yield from reader.read(splits[split_id])

    return BatchSource(
        spark.range(len(splits), numPartitions=len(splits)), read_splits, schema
    )
