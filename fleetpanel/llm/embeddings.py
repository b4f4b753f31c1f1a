"""Near-duplicate embedding detection: filter on binary codes, then verify in double precision.

1. Deduplicate identical vectors and quantize the distinct ones (see `binary_codes`).
2. Bucket similar codes into cells with `LshBands`. Cell size stays constant as the table grows,
   and oversized cells are split into tiles.
3. Within each tile, prune nearly all pairs using similarity estimates and their confidence bounds.
4. Fetch vectors for the remaining candidate pairs only, and compute their exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.binary_codes import QuantizedVectors
from fleetpanel.llm.cells import LshBands
from fleetpanel.llm.components import (
    LINK_SUMMARY_SCHEMA,
    DuplicateGroups,
    summarize_links,
)
from fleetpanel.llm.fitting import bounded_sample
from fleetpanel.llm.tasks import Columns, column, map_batches, map_groups, tile_groups
from fleetpanel.operators.partitioning import repartition_by
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

# Target rows per LSH cell, and the row count at which a cell is split into tiles.
CELL_ROWS = 512
TILE_ROWS = 1024

_CODES_SCHEMA = (
    "signs binary, levels binary, factors float, steps float, residuals float"
)
_CELL_KEY = ["n_dimensions", "band", "cell"]


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return ragged.to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _binary_to_matrix(values: ragged.ArrowColumn, dtype: type = np.uint8) -> np.ndarray:
    return ragged.from_binary(values, dtype)[0].reshape(len(values), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to roughly unit length to avoid overflow. Powers of two keep this lossless."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Parameters of one similarity search and its three executor-side steps."""

    threshold: float
    deviations: float
    cells: LshBands
    seed: int

    def encode(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            vectors = _rescale_vectors(ragged.to_matrix(rows["vector"], dim))
            codes = QuantizedVectors.of(_l2_normalize(vectors), self.seed)
            yield (
                *rows.select(["key", "first_id", "copies"]).columns,
                np.full(len(rows), dim),
                ragged.from_matrix(self.cells.keys(codes, dim)),
                *map(_matrix_to_binary, (vectors, codes.signs, codes.levels)),
                *codes[2:],
            )

    def screen(self, tile: pa.Table) -> Iterator[Columns]:
        """Yield the tile's candidate rows, each with a bitmap of the rows to compare it with.

        A pair is emitted only for the first band in which it collides, so it is counted once.
        """
        levels = _binary_to_matrix(tile["levels"], np.int8)
        scalars = (tile[name].to_numpy() for name in QuantizedVectors._fields[2:])
        codes = QuantizedVectors(_binary_to_matrix(tile["signs"]), levels, *scalars)
        candidate_mask = codes.could_reach(self.threshold, self.deviations)
        np.fill_diagonal(candidate_mask, False)
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        candidate_mask = candidate_mask[np.ix_(rows, rows)]
        dim = tile["n_dimensions"][0].as_py()
        band = tile["band"][0].as_py()
        exclusion_keys = [
            *self.cells.keys(
                QuantizedVectors(*(field[rows] for field in codes)), dim, band
            ).T
        ]
        if tile["low"][0] != tile["high"][0]:
            exclusion_keys.append(tile["part"].to_numpy()[rows])
        for keys in exclusion_keys:
            candidate_mask &= keys[:, None] != keys
        remaining = np.flatnonzero(candidate_mask.any(axis=1))
        if len(remaining):
            bitmaps = _matrix_to_binary(
                np.packbits(candidate_mask[np.ix_(remaining, remaining)], axis=1)
            )
            row_keys = tile.select([*_CELL_KEY, "low", "high", "key"]).take(
                rows[remaining]
            )
            yield *row_keys.columns, np.arange(len(remaining)), bitmaps

    def confirm(self, tile: pa.Table) -> Iterator[Columns]:
        tile = tile.sort_by("slot")
        candidate_mask = np.unpackbits(
            _binary_to_matrix(tile["partners"]), axis=1, count=len(tile)
        )
        left, right = np.nonzero(np.triu(candidate_mask))
        vectors = _binary_to_matrix(tile["vector"], np.float64)
        gram = vectors @ vectors.T
        sq_norms = gram.diagonal()
        is_match = (
            gram[left, right] / np.sqrt(sq_norms[left] * sq_norms[right])
            >= self.threshold
        )
        group_columns = (
            tile[name].to_numpy() for name in ("key", "first_id", "copies")
        )
        yield summarize_links(*group_columns, left[is_match], right[is_match])


def _plan_lsh_bands(
    distinct_df: DataFrame,
    n_vectors: int,
    max_sample: int,
    threshold: float,
    recall: float,
    seed: int,
) -> LshBands:
    """Plan bands for the sample's most common dimension; use one cell if all vectors fit in two."""
    if n_vectors <= 2 * CELL_ROWS:
        return LshBands()
    sample = bounded_sample(
        distinct_df.select("key", "vector"), max_sample, ["key"]
    ).toArrow()
    vectors = ragged.whole(sample["vector"])
    dims = vectors.value_lengths().to_numpy()
    dim = np.bincount(dims).argmax()
    unit_vectors = _l2_normalize(
        _rescale_vectors(ragged.to_matrix(vectors.filter(dims == dim), dim))
    )
    return LshBands.plan(unit_vectors, n_vectors / CELL_ROWS, threshold, recall, seed)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    deviations: float = 4.0,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_sample: int = 4096,
) -> DataFrame:
    """Cluster near duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked only if their cosine similarity is at least ``threshold``. A pair exactly at
    the threshold shares an LSH cell with probability ``recall``; more similar pairs are more likely
    to. Confidence bounds are ``deviations`` standard errors wide; 4 misses fewer than one such pair
    in ten thousand. A component is identified by its smallest id, which is the one kept. The cells
    are planned on at most ``max_sample`` vectors, and every vector is then assigned to them.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped. Rows that
    share an id are all returned, in the same component. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    df = vectors.filter(column(id_column).isNotNull()).select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    df = df.withColumns(
        {
            "digest": F.when(is_finite & F.exists("vector", lambda x: x != 0), digest),
            "n_bytes": 8 * F.size("vector"),
        }
    )

    def build_components() -> DataFrame:
        groups = DuplicateGroups.of(df)
        distinct_df = (
            groups.thinned(df).select("digest", "vector").dropDuplicates(["digest"])
        )
        distinct_df = materialize(
            distinct_df.join(groups.classes, "digest").drop("digest")
        )
        bands = _plan_lsh_bands(
            distinct_df, distinct_df.count(), max_sample, threshold, recall, seed
        )
        search = _SimilaritySearch(threshold, deviations, bands, seed)
        encoded = materialize(
            map_batches(
                distinct_df.select("key", "first_id", "copies", "vector"),
                search.encode,
                "key bigint, first_id bigint, copies bigint, n_dimensions int,"
                f" cells array<bigint>, vector binary, {_CODES_SCHEMA}",
            )
        )
        cells = encoded.select(
            "key",
            *QuantizedVectors._fields,
            "n_dimensions",
            F.posexplode("cells").alias("band", "cell"),
        )
        tile_key = [*_CELL_KEY, "low", "high"]
        candidates = map_groups(
            tile_groups(cells, _CELL_KEY, "key", TILE_ROWS),
            tile_key,
            search.screen,
            "n_dimensions int, band int, cell bigint, low int, high int,"
            " key bigint, slot int, partners binary",
        )
        candidate_vectors = candidates.join(
            encoded.select("key", "first_id", "copies", "vector"), "key"
        )
        links = map_groups(
            repartition_by(candidate_vectors, tile_key),
            tile_key,
            search.confirm,
            LINK_SUMMARY_SCHEMA,
        )
        return groups.components(links).selectExpr(
            "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
        )

    return materialize_and_cleanup(vectors.sparkSession, build_components)
