"""Vectorized sums of products over many columns.

As Spark aggregates, the hundreds of pairwise sums of even twenty columns are too wide for code
generation. Instead, each task multiplies its Arrow batches as matrices, and Spark merges the
partial sums, whose size depends only on the number of columns.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import clamp, snap_to_zero
from fleetpanel.sources.schemas import create_local_df


def as_vector(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Null doubles become NaN."""
    return column.to_numpy(zero_copy_only=False)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return as_vector(column.flatten()).reshape(len(column), -1)


def as_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column. Inverse of `as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into a binary value, which Spark transfers far faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = np.ascontiguousarray(matrix)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(data)]
    ).cast(pa.binary())


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Unpack a binary column into a matrix. Inverse of `pack_rows`."""
    row_size = width * np.dtype(dtype).itemsize
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = rows.cast(pa.binary(row_size))
    values = np.frombuffer(
        rows.buffers()[1] or b"", dtype, len(rows) * width, rows.offset * row_size
    )
    return values.reshape(len(rows), width)


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of doubles, in column-major order because values repeat within columns."""
    shape = np.array(matrix.shape, np.int64)
    values = np.asarray(matrix, float).tobytes("F")
    return shape.tobytes() + pa.compress(values, "zstd", asbytes=True)


def decompressed(value: pa.BinaryScalar) -> np.ndarray:
    """Decompress a binary value into a matrix. Inverse of `compress_matrix`."""
    buffer = value.as_buffer()
    shape = np.frombuffer(buffer, np.int64, 2)
    values = pa.decompress(buffer[shape.nbytes :], 8 * int(shape.prod()), "zstd")
    return np.frombuffer(values).reshape(shape, order="F")


def sum_over_batches(
    rows: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum an additive ``statistic`` of the given shape over all rows in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += statistic(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partials = rows.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def tree_reduce(
    partials: DataFrame,
    n_partitions: int,
    merge: Callable[[pa.Table], pa.Table],
    keys: Sequence[str] = (),
    fan_in: int = 32,
) -> DataFrame:
    """Reduce partial results to one row per key, merging ``fan_in`` partitions at a time.

    The ``part`` column must be less than ``n_partitions``. ``merge`` combines a group of rows into
    one row with the same schema. Merging in stages avoids sending all partitions to a single task.
    """
    while n_partitions > 1:
        bucketed = partials.withColumn("part", (F.col("part") / fan_in).cast("int"))
        partials = bucketed.groupBy(*keys, "part").applyInArrow(merge, bucketed.schema)
        n_partitions = -(-n_partitions // fan_in)
    return partials


def add_packed(rows: pa.Table) -> pa.Table:
    """Sum the packed doubles in the last column, ``sums``, keeping the first row's other values."""
    total = sum(np.frombuffer(sums.as_buffer()) for sums in rows["sums"])
    return (
        rows.slice(0, 1).drop_columns("sums").append_column("sums", [[total.tobytes()]])
    )


def sum_by_key(partials: DataFrame) -> dict[int, np.ndarray]:
    """Sum the packed doubles in ``sums`` by ``key``. Expects one row per key in each partition."""
    with_partition_id = partials.select(
        "key", F.spark_partition_id().alias("part"), "sums"
    )
    totals = tree_reduce(
        with_partition_id, partials.rdd.getNumPartitions(), add_packed, ["key"]
    )
    return {
        row["key"]: np.frombuffer(row["sums"]) for row in totals.toArrow().to_pylist()
    }


def _pairwise_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's centred moments per ordered column pair, using pairwise-complete rows."""
    shift = None
    for batch in batches:
        values = np.stack([as_vector(column) for column in batch.columns])
        is_valid = ~np.isnan(values)
        if shift is None:
            # Any shift near the mean avoids catastrophic cancellation in the sums of squares.
            shift = np.nansum(values, 1, keepdims=True) / is_valid.sum(
                1, keepdims=True
            ).clip(1)
            n, sums, squares, products = np.zeros((4, len(values), len(values)))
            mins = np.full_like(n, np.inf)
            maxs = np.full_like(n, -np.inf)
        centred = np.where(is_valid, values - shift, 0.0)
        weight = is_valid.astype(float)
        n += weight @ weight.T
        sums += centred @ weight.T
        squares += np.square(centred) @ weight.T
        products += centred @ centred.T
        # Min and max only detect constant columns, so most need no update after the first batch.
        for a in np.flatnonzero((mins >= maxs).any(1)):
            paired = np.where(is_valid, values[a], np.nan)
            mins[a] = np.fmin(mins[a], np.fmin.reduce(paired, 1, initial=np.inf))
            maxs[a] = np.fmax(maxs[a], np.fmax.reduce(paired, 1, initial=-np.inf))
    if shift is None:
        return
    mean = sums / n.clip(1)
    column_stats = {
        "mean": mean + shift,
        "squares": squares - sums * mean,
        "low": mins,
        "high": maxs,
    }
    pair_stats = {
        "pair": np.arange(n.size),
        "n": n,
        "product": products - sums * mean.T,
    }
    pair_stats |= {f"{name}_a": matrix for name, matrix in column_stats.items()}
    pair_stats |= {f"{name}_b": matrix.T for name, matrix in column_stats.items()}
    yield pa.record_batch({name: matrix.ravel() for name, matrix in pair_stats.items()})


def pairwise_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, using pairwise-complete rows.

    ``r`` is null where either column is constant on those rows.
    """
    stat_cols = [
        f"{name}_{side}" for side in "ab" for name in ("mean", "squares", "low", "high")
    ]
    schema = ", ".join(
        ["pair bigint", *(f"{name} double" for name in ["n", "product", *stat_cols])]
    )
    numeric_rows = rows.select(*(F.col(name).cast("double") for name in columns))
    n = F.col("n")
    pair_window = Window.partitionBy("pair")

    def mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def pool_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col) + n * F.col(f"offset_{left}") * F.col(f"offset_{right}")
        )

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    denominator = F.sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    r = F.when(both_vary, F.try_divide(pool_moment("product", "a", "b"), denominator))
    correlations = (
        numeric_rows.mapInArrow(_pairwise_moments, schema)
        .withColumns({"offset_a": mean_offset("a"), "offset_b": mean_offset("b")})
        .groupBy("pair")
        .agg(
            F.sum(n).cast("long").alias("n_rows"),
            snap_to_zero(clamp(r, -1.0, 1.0)).alias("r"),
        )
    )
    # Map (a, b) and (b, a) to the same pair index, so that the matrix is exactly symmetric.
    pair_rows = [
        (min(a, b) * len(columns) + max(a, b), columns[a], columns[b])
        for a, b in product(range(len(columns)), repeat=2)
    ]
    pairs = create_local_df(
        rows.sparkSession, pair_rows, "pair bigint, feature_a string, feature_b string"
    )
    return pairs.join(correlations, "pair", "left").fillna({"n_rows": 0}).drop("pair")
