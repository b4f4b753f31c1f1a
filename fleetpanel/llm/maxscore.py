"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
indexes one shard and runs one query block against it. Only the top k results per shard are merged.
"""

from itertools import accumulate
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.tasks import Columns, column, map_cogroups
from fleetpanel.operators.partitioning import explode_salts, salt, repartition_by
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

SHARD_POSTINGS = 1 << 19
BLOCK_POSTINGS = 1 << 15

# Inner products are computed in int64 when they are guaranteed to stay below this bound.
_SAFE_SCORE = 2.0**61

# Sentinel for scores of this magnitude or larger, checked after the shard results are merged.
_OVERFLOW = 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize a dense vector into term weights, mapping each position to floor(``scale`` * x).

    Returns null if the vector is null or has a null or non-finite component. Raises an error if a
    finite weight overflows a long.
    """

    def quantize_component(x: Column, position: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.concat(F.lit("A weight does not fit a long: "), scaled)
        )
        quantized = F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )
        return F.struct(position, quantized)

    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < inf)
    return F.when(
        is_finite, F.map_from_entries(F.transform(vector, quantize_component))
    )


def _unpack_sparse_vectors(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms and weights, and the row offsets into them."""
    terms, offsets = ragged.from_lists(table["terms"])
    return terms.to_numpy(), ragged.from_lists(table["weights"])[0].to_numpy(), offsets


class ShardIndex:
    """Inverted index for a shard, with row-ordered posting lists and per-term min/max weights."""

    def __init__(
        self,
        ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ):
        self.ids = ids
        self.row_offsets = offsets
        self.row_weights = weights
        self.terms, self.row_terms = np.unique(terms, return_inverse=True)
        order = self.row_terms.argsort(kind="stable")
        self.rows = ragged.run_indices(offsets)[order]
        self.weights = weights[order]
        self.offsets = ragged.find_equal_runs(self.row_terms[order])
        self.lowest = ragged.reduce_runs(np.minimum, self.weights, self.offsets)
        self.highest = ragged.reduce_runs(np.maximum, self.weights, self.offsets)
        self.reach = np.maximum(self.highest, -self.lowest.astype(float))

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self.offsets[term], self.offsets[term + 1])
        return self.rows[term_slice], self.weights[term_slice]

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each candidate row without scanning its posting list."""
        rows, weights = self._postings(term)
        if len(rows) == len(self.ids):
            return weights[candidates]
        indices, found = ragged.find(rows, candidates)
        return weights[indices] * found

    def _kth_score(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return the k-th highest full score in ``rows``, a lower bound on the final k-th score."""
        lengths = self.row_offsets[rows + 1] - self.row_offsets[rows]
        entries = ragged.concat_ranges(self.row_offsets[rows], lengths)
        indices, found = ragged.find(terms, self.row_terms[entries])
        products = self.row_weights[entries] * weights[indices] * found
        return int(
            np.sort(ragged.sums(products, ragged.lengths_to_offsets(lengths)))[-k]
        )

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows. The query terms must be sorted.

        Posting lists are traversed in descending order of upper bound. The top candidates are
        periodically scored in full to raise the pruning threshold. Once the remaining bounds sum to
        less than the threshold, the remaining lists are non-essential and are only probed for rows
        that could still reach the top k.

        Weights may be negative, so bounds are floored at 0, the contribution of a missing term.
        Queries whose scores could overflow fall back to Python's arbitrary-precision integers.
        """
        indices, found = ragged.find(self.terms, terms)
        terms, weights = indices[found], weights[found]
        if np.abs(weights.astype(float)) @ self.reach[terms] >= _SAFE_SCORE:
            weights = weights.astype(object)
        bounds = np.maximum(
            weights * self.highest[terms], weights * self.lowest[terms]
        ).clip(0)
        order = np.argsort(-bounds)
        remaining_bounds = [*accumulate(bounds[order[::-1]].tolist())][::-1]
        rows = np.flatnonzero(self.ids != excluded_id)
        scores = np.zeros(len(self.ids), weights.dtype)
        threshold = -inf
        n_essential = 0
        while n_essential < len(order) and remaining_bounds[n_essential] >= threshold:
            posting_rows, posting_weights = self._postings(terms[order[n_essential]])
            posting_rows = (
                slice(None) if len(posting_rows) == len(scores) else posting_rows
            )
            scores[posting_rows] += weights[order[n_essential], None] * posting_weights
            n_essential += 1
            if n_essential.bit_count() == 1 and len(rows) > 4 * k:
                top_candidates = rows[np.argpartition(-scores[rows], 4 * k)[: 4 * k]]
                threshold = max(
                    threshold, self._kth_score(top_candidates, terms, weights, k)
                )
        scores = scores[rows]
        for i, bound in zip(order[n_essential:], remaining_bounds[n_essential:]):
            competitive = np.flatnonzero(scores >= threshold - bound)
            rows = rows[competitive]
            scores = scores[competitive] + weights[i, None] * self._probe(
                terms[i], rows
            )
        id_order = self.ids[rows].argsort()
        top_indices = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        return self.ids[rows[top_indices]], scores[top_indices]


def _prepare_sparse_vectors(
    df: DataFrame, id_column: str, weights_column: str
) -> tuple[DataFrame, int]:
    """Return the valid rows with their terms sorted, and the total posting count."""
    entries = F.sort_array(
        F.map_entries(column(weights_column).cast("map<bigint, bigint>"))
    )
    df = df.select(
        column(id_column).cast("bigint").alias("id"), entries.alias("entries")
    )
    has_valid_weights = F.forall("entries.value", lambda weight: weight.isNotNull())
    vectors = materialize(
        df.select(
            "id",
            F.col("entries.key").alias("terms"),
            F.col("entries.value").alias("weights"),
            F.when(has_valid_weights, F.size("entries") + 1).alias("n_postings"),
        )
    ).dropna(subset=["id", "n_postings"])
    return vectors, vectors.agg(F.sum("n_postings")).first()[0] or 1


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    id_column: str = "id",
    weights_column: str = "weights",
) -> DataFrame:
    """Find the k corpus rows with the highest inner product for each query.

    Returns ``query_id``, ``rank``, ``match_id`` and ``score``.

    Both inputs need an integer id and a map from integer terms to integer weights. Every corpus row
    is a candidate, scoring 0 if it shares no terms with the query. Ties are broken by ascending id.

    Rows with a null id, map or weight are excluded. Empty maps, long maps and very large weights
    are used as is; an error is raised only if a returned score overflows a long. Duplicate corpus
    rows can each be returned, and queries with the same id share one ranking. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_shard(block: pa.Table, shard: pa.Table) -> Columns:
        index = ShardIndex(shard["id"].to_numpy(), *_unpack_sparse_vectors(shard))
        terms, weights, offsets = _unpack_sparse_vectors(block)
        hits = [np.empty((3, 0), np.int64)]
        for query_id, start, end in zip(block["id"].to_pylist(), offsets, offsets[1:]):
            excluded_id = query_id if skip_own_id else None
            ids, scores = index.search(
                terms[start:end], weights[start:end], k, excluded_id
            )
            scores = scores.clip(-_OVERFLOW, _OVERFLOW).astype(np.int64)
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return np.hstack(hits)

    def search_and_merge() -> DataFrame:
        query_df, n_query_postings = _prepare_sparse_vectors(
            queries, id_column, weights_column
        )
        corpus_df, n_corpus_postings = _prepare_sparse_vectors(
            corpus, id_column, weights_column
        )
        n_blocks = ceil(n_query_postings / BLOCK_POSTINGS)
        n_shards = ceil(n_corpus_postings / SHARD_POSTINGS)
        blocks = query_df.distinct().withColumn("block", salt("id", n_blocks))
        shards = corpus_df.withColumn("shard", salt("id", n_shards))
        tile_keys = ["block", "shard"]
        hits = map_cogroups(
            repartition_by(
                blocks.withColumn("shard", explode_salts(n_shards)), tile_keys
            ),
            repartition_by(
                shards.withColumn("block", explode_salts(n_blocks)), tile_keys
            ),
            tile_keys,
            search_shard,
            "query_id bigint, match_id bigint, score bigint",
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("score"), "match_id"
        )
        rank = F.row_number().over(rank_window).alias("rank")
        top_hits = hits.select("query_id", rank, "match_id", "score").filter(
            F.col("rank") <= k
        )
        overflow_message = F.format_string(
            "A score does not fit a long for query %d", "query_id"
        )
        score = F.when(F.abs("score") < _OVERFLOW, F.col("score"))
        return top_hits.withColumn(
            "score", score.otherwise(F.raise_error(overflow_message))
        )

    return materialize_and_cleanup(corpus.sparkSession, search_and_merge)
