"""PCA whitening for embeddings: project onto the top principal components with unit variance.

1. Compute a `Spectrum` for each partition using centred rank-one updates.
2. Merge the spectra with a tree reduction, also using rank-one updates.
3. Run a Rayleigh-Ritz pass over all vectors: compute their covariance in the leading subspace and
   diagonalize it to remove the rounding error accumulated by the updates.

Only one spectrum and one small matrix are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.spectrum import Spectrum
from fleetpanel.llm.tasks import column, make_batched_udf
from fleetpanel.operators.moments import as_matrix, tree_reduce, sum_over_batches
from fleetpanel.sources.model_store import load_model, save_model
from fleetpanel.sources.scratch import materialize, scratch_scope

# Number of spectra merged per task in the tree reduction.
FAN_IN = 8

# Extra dimensions in the refined subspace, in case of nearly equal eigenvalues.
_SPARE_DIRECTIONS = 8

_SPECTRUM_SCHEMA = "part int, n bigint, total binary, values binary, vectors binary"


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    elements = vector.cast("array<double>")
    # array_contains returns null if there is no match and the array contains a null.
    is_bounded = (F.array_min(elements) > -inf) & (F.array_max(elements) < inf)
    return is_bounded & ~F.array_contains(elements, nan)


def _valid_vector_or_null(vector: Column, n_dimensions: int) -> Column:
    is_valid = is_finite(vector) & (F.size(vector) == n_dimensions)
    return F.when(is_valid, vector.cast("array<double>"))


def _spectrum_to_batch(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    n, *arrays = spectrum
    columns = [
        pa.array([part], pa.int32()),
        [n],
        *([array.tobytes()] for array in arrays),
    ]
    return pa.record_batch(columns, ["part", *Spectrum._fields])


def _merge_spectra(table: pa.Table) -> Spectrum:
    def deserialize(row: dict) -> Spectrum:
        total, values, vectors = (
            np.frombuffer(row[name]) for name in Spectrum._fields[1:]
        )
        return Spectrum(row["n"], total, values, vectors.reshape(len(total), -1))

    return reduce(Spectrum.merged, map(deserialize, table.sort_by("total").to_pylist()))


def compute_spectrum(vectors_df: DataFrame, n_dimensions: int) -> Spectrum:
    """Compute the spectrum of a non-empty, single-column DataFrame of finite vectors."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch[0]) for batch in batches)
        spectrum = reduce(Spectrum.with_rows, matrices, Spectrum.empty(n_dimensions))
        if spectrum.n:
            yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            _spectrum_to_batch(table["part"][0].as_py(), _merge_spectra(table))
        )

    with scratch_scope(vectors_df.sparkSession):
        spectra_df = materialize(
            vectors_df.mapInArrow(summarize_partition, _SPECTRUM_SCHEMA)
        )
        (n_partitions,) = spectra_df.agg(F.max("part") + 1).first()
        return _merge_spectra(
            tree_reduce(spectra_df, n_partitions, merge_group, fan_in=FAN_IN).toArrow()
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: vector count, sum, and principal axes by descending variance.

    ``axes`` has one unit-norm column per component, with its largest-magnitude element positive.
    ``trace`` is the total variance across all dimensions. Variances are population variances.
    """

    n: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int, vector_column: str = "embedding"
    ) -> Whitening:
        """Fit up to ``n_components`` principal components in three passes over the input.

        Vectors are skipped if they are null or empty, contain a null or non-finite element, or
        differ from the most common length (ties go to the longest). Rows are not deduplicated, and
        other columns are ignored. Equal variances get an arbitrary orthonormal basis of their
        subspace. Empty input yields no components. Memory use is quadratic in the vector length.
        """
        if n_components < 1:
            raise ValueError("Whitening needs at least one component")
        vector = column(vector_column)
        lengths_df = (
            df.filter(is_finite(vector)).groupBy(F.size(vector).alias("length")).count()
        )
        most_common = lengths_df.orderBy(F.desc("count"), F.desc("length")).first()
        if not most_common:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        vectors_df = df.select(
            _valid_vector_or_null(vector, most_common.length).alias("vector")
        ).dropna()
        return cls._refined(
            vectors_df, compute_spectrum(vectors_df, most_common.length), n_components
        )

    @classmethod
    def _refined(
        cls, vectors_df: DataFrame, spectrum: Spectrum, n_components: int
    ) -> Whitening:
        basis = spectrum.vectors[:, -n_components - _SPARE_DIRECTIONS :]
        mean = spectrum.total / spectrum.n
        n_basis = basis.shape[1]

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            centred = as_matrix(batch[0]) - mean
            projected = centred @ basis
            return np.append(projected.T @ projected, np.vdot(centred, centred))

        means = (
            sum_over_batches(vectors_df, compute_moments, (n_basis * n_basis + 1,))
            / spectrum.n
        )
        variances, rotation = np.linalg.eigh(means[:-1].reshape(n_basis, n_basis))
        variances = variances[::-1][:n_components]
        axes = (basis @ rotation)[:, ::-1][:, :n_components]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(len(variances))])
        tolerance = len(mean) * np.finfo(float).eps
        noise_floor = max(tolerance * variances[0], tolerance**2 * (mean @ mean))
        variances = np.where(variances > noise_floor, variances, 0.0)
        return cls(
            spectrum.n, spectrum.total, axes * signs, variances, float(means[-1])
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.trace or 1.0)

    def transform(self, vector: Column) -> Column:
        """Whiten a vector column, returning null for vectors that `fit` would have skipped.

        Components with zero variance in the training data are set to 0.
        """
        mean = self.total / max(self.n, 1)
        stddevs = np.sqrt(self.variances)
        weights = self.axes / np.where(stddevs > 0, stddevs, inf)

        def whiten(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null().to_numpy(zero_copy_only=False)
            result = np.zeros((len(vectors), len(stddevs)))
            result[~is_null] = (
                ragged.to_matrix(vectors.drop_null(), len(mean)) - mean
            ) @ weights
            return ragged.from_matrix(result).take(
                pa.array(np.arange(len(result)), mask=is_null)
            )

        return make_batched_udf(whiten, "array<double>")(
            _valid_vector_or_null(vector, len(mean))
        )

    def identity_error(
        self, whitened: DataFrame, vector_column: str = "whitened"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Zero-variance components are excluded.
        """
        has_variance = self.variances > 0

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch[0])[:, has_variance]]
            )
            return augmented.T @ augmented

        vectors_df = whitened.select(column(vector_column).alias("vector")).dropna()
        sums = sum_over_batches(
            vectors_df, compute_moments, (has_variance.sum() + 1,) * 2
        )
        means = sums / max(sums[0, 0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(
            spark, path, {name: np.array(x).tolist() for name, x in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        params = load_model(spark, path)[0]
        total = np.array(params["total"])
        variances = np.array(params["variances"])
        axes = np.reshape(params["axes"], (len(total), len(variances)))
        return cls(params["n"], total, axes, variances, params["trace"])
