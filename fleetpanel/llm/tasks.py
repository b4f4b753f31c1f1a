"""Handing bounded amounts of a DataFrame to numpy code, and splitting groups that are too large."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fleetpanel.llm import ragged
from fleetpanel.operators.partitioning import LookupTable, explode_salts, salt
from fleetpanel.sources.scratch import materialize

# Numpy's working arrays are some twenty times the size of the text that they describe.
SLICE_BYTES = 2 << 20

# The columns of some result rows, in the order of the schema.
Columns = Sequence


def column(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _parse_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return fields, to_arrow_schema(fields)


def _release_buffers() -> None:
    """Hand back what Arrow has freed. A reused worker would otherwise keep its peak for good."""
    pa.default_memory_pool().release_unused()


def make_batched_udf(compute: Callable[[pa.Array], pa.Array], returns: str) -> Callable:
    """A column function of texts or lists that gives ``compute`` a few megabytes at a time."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            measure = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for part in ragged.slice_by_weight(
                measure(values).fill_null(0).to_numpy() + 1, SLICE_BYTES
            ):
                yield compute(values[part]).cast(arrow_kind)
                _release_buffers()

    return F.arrow_udf(apply, kind)


def iter_text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, with a few megabytes of ``text`` at a time."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    return (batch[part] for part in ragged.slice_by_weight(sizes, SLICE_BYTES))


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """The rows that ``compute`` yields for each batch of ``rows``."""
    fields, arrow = _parse_schemas(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in compute(batch):
                yield from pa.table(list(columns), schema=arrow).to_batches()
        _release_buffers()

    return rows.mapInArrow(apply, fields)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """The rows that ``compute`` yields for each group. The caller bounds the groups' size."""
    fields, arrow = _parse_schemas(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(pa.Table.from_batches(batches)):
            yield from pa.table(list(columns), schema=arrow).to_batches()

    return rows.groupBy(*keys).applyInArrow(apply, fields)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """The rows that ``compute`` returns for the two sides of each key; one may be empty."""
    fields, arrow = _parse_schemas(schema)

    def apply(lefts: pa.Table, rights: pa.Table) -> pa.Table:
        return pa.table(list(compute(lefts, rights)), schema=arrow)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, fields)


def split_groups(
    rows: DataFrame, keys: list[str], item: str, load: Column, limit: int
) -> DataFrame:
    """Deal each group's rows by ``item`` to a ``part`` of ``n_parts``, up to about ``limit``."""
    loads = rows.groupBy(*keys).agg(
        F.ceil(F.sum(load) / limit).cast("int").alias("n_parts")
    )
    crowded = LookupTable.of(materialize(loads.where("n_parts > 1")), keys)
    counted = crowded.join_to(rows, "left").fillna(1, "n_parts")
    return counted.withColumn("part", salt(item, F.col("n_parts")))


def tile_groups(rows: DataFrame, keys: list[str], item: str, limit: int) -> DataFrame:
    """Repeat rows so that every two of a group meet in a tile (``low``, ``high``) of two parts.

    A group of up to ``limit`` rows is a single tile, and its rows are not repeated.
    """
    parts = split_groups(rows, keys, item, F.lit(1), limit)
    return parts.withColumn("other", explode_salts(F.col("n_parts"))).select(
        *rows.columns,
        "part",
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    )
