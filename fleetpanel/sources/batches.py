"""Generate Arrow batches in Spark tasks and write them directly to Parquet.

Spark's writer converts Arrow batches to rows, sorts them and encodes one value at a time. For a
wide table, that is many times more expensive than generating the batches.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetpanel.sources import files

PARTITION_COLUMN = "part"

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate number of bytes that a task buffers before flushing.
_MAX_BUFFER_BYTES = 64 << 20

_ROWS_PER_BATCH = 30_000

Partitioner = Callable[[pa.Table], pa.ChunkedArray]


@dataclass(frozen=True)
class BatchSource:
    """A dataset generated by applying ``make`` to each partition of ``seeds``.

    The contents and row order of each partition must be deterministic, so that a retried task
    overwrites the files of an earlier attempt with identical ones.
    """

    seeds: DataFrame
    make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Wrap ``df`` unchanged, to avoid the per-task sort in Spark's partitioned writes."""
        return cls(df, iter, df.schema)

    def rows(self) -> DataFrame:
        return (
            self.seeds
            if self.make is iter
            else self.seeds.mapInArrow(self.make, self.schema)
        )

    def write(
        self, uri: str, prefix: str, partitioner: Partitioner | None = None
    ) -> None:
        """Add Parquet files named ``prefix-*`` to ``uri``, or to its partition subdirectories."""
        generate_batches = self.make

        def write_batches(seeds: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (fs, root), partition_id = (
                files.resolve_arrow_path(uri),
                TaskContext.get().partitionId(),
            )
            for chunk_idx, chunk in enumerate(_buffer_batches(generate_batches(seeds))):
                for directory, table in (
                    _split_by_partition(chunk, root, partitioner)
                    if partitioner
                    else [(root, chunk)]
                ):
                    temp_path = f"{directory}/_{uuid.uuid4().hex}"
                    fs.create_dir(directory)
                    with fs.open_output_stream(temp_path) as sink:
                        pq.write_table(table, sink, store_schema=False)
                    fs.move(
                        temp_path,
                        f"{directory}/{prefix}-{partition_id:05d}-{chunk_idx:05d}.parquet",
                    )
                yield pa.record_batch({"n_rows": [len(chunk)]})

        self.seeds.mapInArrow(write_batches, "n_rows bigint").count()


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_partition(
    table: pa.Table, root: str, partitioner: Partitioner
) -> Iterator[tuple[str, pa.Table]]:
    partition_values = partitioner(table)
    for value in partition_values.unique():
        mask = (
            pc.equal(partition_values, value)
            if value.is_valid
            else partition_values.is_null()
        )
        yield f"{root}/{PARTITION_COLUMN}={value.as_py() if value.is_valid else _NULL_PARTITION}", table.filter(
            mask
        )


def replicate_template_days(
    template: DataFrame, entities: DataFrame, join_keys: Sequence[str] = ()
) -> BatchSource:
    """Replicate daily ``template`` rows for each entity with matching ``join_keys``.

    Entity columns override template columns. The template is sent to every task, as in a broadcast
    join. ``entities`` should already be hash-partitioned, with enough partitions for the output.
    """
    template_table = template.toArrow().sort_by(
        [(name, "ascending") for name in (*join_keys, "date")]
    )

    def extract_keys(table: pa.Table | pa.RecordBatch) -> list[tuple]:
        return [tuple(row.values()) for row in table.select(join_keys).to_pylist()]

    counts_by_key = Counter(extract_keys(template_table))
    offsets_by_key = dict(
        zip(counts_by_key, accumulate(counts_by_key.values(), initial=0), strict=False)
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offsets, counts = np.transpose(
                [
                    (offsets_by_key.get(k, 0), counts_by_key[k])
                    for k in extract_keys(batch)
                ]
            )
            template_values = template_table.drop_columns(batch.column_names)
            for chunk_start in range(
                0, counts.max(), n_days := _ROWS_PER_BATCH // len(batch) + 1
            ):
                day_idx, entity_idx = np.nonzero(
                    np.c_[chunk_start : chunk_start + n_days] < counts
                )
                chunk = template_values.take(
                    offsets[entity_idx] + chunk_start + day_idx
                )
                for name in batch.column_names:
                    chunk = chunk.append_column(name, batch[name].take(entity_idx))
                yield from chunk.select(template_table.column_names).to_batches()

    return BatchSource(
        entities.sortWithinPartitions(*join_keys, *entities.columns),
        replicate,
        template.schema,
    )
