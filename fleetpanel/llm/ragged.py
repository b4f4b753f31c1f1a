"""NumPy helpers for ragged arrays, stored as flat values plus offsets that delimit each run."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run to one value, or 0 if it is empty. Booleans are treated as integers."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    result[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, values, offsets)


def find_equal_runs(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at ``boundaries``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the sorted, disjoint intervals."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = find_equal_runs(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array; return each value's index and whether it was found."""
    indices = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    return indices, (
        sorted_array[indices] == values
        if len(sorted_array)
        else np.zeros(len(values), bool)
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with total weight at most ``limit`` or a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def whole(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, treating nulls as empty."""
    array = whole(column.cast(pa.large_binary())).fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run as one binary value, which Spark transfers much faster than an array."""
    buffers = [
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def joined(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each run."""
    data, byte_offsets = from_binary(values)
    return to_binary(data, byte_offsets[offsets])


def from_lists(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty."""
    array = whole(column)
    return array.flatten(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return from_lists(column)[0].to_numpy().reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
