"""Exact Jaccard self-join on word shingles, using set-relation skipping.

1. Deduplicate identical texts and compute each shingle's document frequency. Sort each set by
   ascending frequency, and prune sets with too many unique shingles to reach the threshold.
2. Group highly similar sets into bounded-size clusters around a pivot.
3. Build an inverted index over the clusters' prefixes and probe it block by block.
4. Derive overlaps within each cluster and each candidate cluster pair from the pivots' overlaps.

Clustering is only an optimization: the result does not depend on the cluster assignments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.components import (
    LINK_SUMMARY_SCHEMA,
    DuplicateGroups,
    summarize_links,
)
from fleetpanel.llm.exchange import ROW_BYTES, Shard, assign_shards, exchange_hashes
from fleetpanel.llm.set_relations import (
    SetCluster,
    cluster_sets,
    min_overlap,
    min_set_size,
    probe_blocks,
)
from fleetpanel.llm.tasks import (
    Columns,
    column,
    map_batches,
    map_groups,
    split_groups,
    tile_groups,
)
from fleetpanel.llm.words import WHITESPACE_CHARS, Words, rolling_hashes
from fleetpanel.operators.partitioning import get_shuffle_partitions
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

# Approximate size limits for a cluster, a posting list chunk and a single NumPy call.
MAX_CLUSTER_SETS = 1024
MAX_CLUSTER_TOKENS = 1 << 19
LIST_ENTRIES = 4096
PROBE_ENTRIES = 200_000


class _ShingleShard(Shard):
    """Shingle sets and local document frequencies for the distinct texts in a shard.

    32-bit keys suffice because a collision only inflates two shingles' frequencies, and does so
    consistently across shards.
    """

    key_type, value_type = np.uint32, np.uint32

    def __init__(self, table: pa.Table, width: int, threshold: Fraction):
        table = table.drop_null().sort_by("digest")
        codes = ragged.whole(table["digest"]).dictionary_encode().indices.to_numpy()
        table = table.take(ragged.find_equal_runs(codes)[:-1])
        self.digests = table["digest"]
        self.threshold = threshold
        words = Words(table["text"], fold_case=True)
        widths = np.clip(words.counts, 1, width)
        n_windows = words.counts - widths + 1
        starts = ragged.concat_ranges(words.offsets[:-1], n_windows)
        hashes = rolling_hashes(words.hashes(), starts, widths.repeat(n_windows))
        self.keys, codes = np.unique(hashes, return_inverse=True)
        postings, _ = ragged.counted(
            np.arange(len(table)).repeat(n_windows) << 32 | codes
        )
        self.texts = postings >> 32
        self.codes = postings & 0xFFFFFFFF
        self.routes, self.values = self.keys >> 32, np.bincount(self.codes)

    @staticmethod
    def answer(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ceil(log2(document frequency)) for each shingle."""
        doc_freqs = ragged.sums(values.astype(np.float64), offsets)
        return np.frexp(doc_freqs - 1)[1].repeat(np.diff(offsets))

    def finish(self, answers: np.ndarray) -> Columns:
        """Return each set's size, plus its anchor and shared shingles if it can have a match.

        The anchor is the first shingle in the same frequency bucket as the last prefix shingle.
        Edits are rarer and boilerplate is more frequent, so near-duplicates usually share an anchor.
        """
        freq_buckets = answers[self.codes].astype(np.int64)
        sizes = np.bincount(self.texts, minlength=len(self.digests))
        n_shared = np.bincount(self.texts[freq_buckets > 0], minlength=len(sizes))
        slack = n_shared - min_set_size(sizes, self.threshold)
        can_match = slack >= 0
        keep_mask = can_match[self.texts] & (freq_buckets > 0)
        postings = np.sort(
            self.texts[keep_mask] << 40
            | freq_buckets[keep_mask] << 32
            | self.codes[keep_mask]
        )
        tokens = self.keys[postings & 0xFFFFFFFF].view(np.int64)
        offsets = ragged.lengths_to_offsets(n_shared * can_match)
        prefix_ends = postings[(offsets[:-1] + slack)[can_match]]
        anchors = np.zeros(len(sizes), np.int64)
        anchors[can_match] = tokens[postings.searchsorted(prefix_ends >> 32 << 32)]
        anchors = pa.array(anchors, mask=~can_match)
        return self.digests, sizes, anchors, ragged.to_binary(tokens, offsets)


def _build_cluster_rows(sets: pa.Table, threshold: Fraction) -> Iterator[Columns]:
    """Yield one row per cluster, keyed by ``family``, with its members' prefix index entries."""
    sets = sets.sort_by("digest")
    metadata = [
        sets[name].to_numpy() for name in ("key", "first_id", "copies", "n_shingles")
    ]
    tokens, offsets = ragged.from_binary(sets["tokens"], np.int64)
    for cluster, members in cluster_sets(metadata, tokens, offsets):
        n_unshared = cluster.sizes - np.diff(offsets)[members]
        prefix_lengths = (
            cluster.sizes - min_set_size(cluster.sizes, threshold) + 1 - n_unshared
        )
        entries = (
            tokens[ragged.concat_ranges(offsets[members], prefix_lengths)],
            cluster.sizes.repeat(prefix_lengths),
            ragged.concat_ranges(n_unshared, prefix_lengths),
        )
        entries = pa.StructArray.from_arrays(entries, ["token", "size", "position"])
        serialized = [values.astype(np.int64).tobytes() for values in cluster]
        yield cluster.keys[:1], [serialized], ragged.to_lists(
            entries, np.array([0, len(entries)])
        )


def _build_clusters(
    sets: DataFrame, duplicate_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    weight = F.greatest("n_shingles", F.lit(MAX_CLUSTER_TOKENS // MAX_CLUSTER_SETS))
    parts = split_groups(
        sets.dropna(subset="anchor"), ["anchor"], "digest", weight, MAX_CLUSTER_TOKENS
    )
    return map_groups(
        parts.join(
            duplicate_groups.select("digest", "key", "first_id", "copies"), "digest"
        ),
        ["anchor", "part"],
        partial(_build_cluster_rows, threshold=threshold),
        "family bigint, sets array<binary>,"
        " entries array<struct<token: bigint, size: bigint, position: bigint>>",
    )


def _probe(entries: pa.Table, threshold: Fraction) -> Iterator[Columns]:
    sort_cols = ["token", "low", "high", "size", "position"]
    entries = entries.sort_by([(name, "ascending") for name in sort_cols])
    *tile_keys, sizes, positions = (entries[name].to_numpy() for name in sort_cols)
    cluster_ids, codes = np.unique(entries["family"].to_numpy(), return_inverse=True)
    list_ids = ragged.run_indices(ragged.find_equal_runs(*tile_keys))
    for probes, candidates in probe_blocks(list_ids, sizes, positions, threshold):
        left, right = codes[probes], codes[candidates]
        pairs = np.minimum(left, right) << 32 | np.maximum(left, right)
        pairs, _ = ragged.counted(pairs[left != right])
        yield cluster_ids[pairs >> 32], cluster_ids[pairs & 0xFFFFFFFF]


def _find_candidate_pairs(clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Probe the prefix index for pairs of distinct clusters that may contain matching sets."""
    entries = clusters.select("family", F.inline("entries"))
    index = entries.groupBy("token", "size", "family").agg(
        F.min("position").alias("position")
    )
    tiles = tile_groups(materialize(index), ["token"], "family", LIST_ENTRIES)
    n_groups = max(get_shuffle_partitions(tiles), tiles.count() // PROBE_ENTRIES)
    bucketed = tiles.withColumn(
        "group", F.pmod(F.xxhash64("token", "low", "high"), F.lit(n_groups))
    )
    probe = partial(_probe, threshold=threshold)
    return map_groups(
        bucketed, ["group"], probe, "family bigint, other bigint"
    ).distinct()


def _find_similar_pairs(
    tiles: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's set keys, ids, duplicate counts, matching index pairs and similarities."""

    def deserialize_cluster(sets: pa.ListScalar) -> SetCluster:
        return SetCluster(*(np.frombuffer(values, np.int64) for values in sets.as_py()))

    for left_sets, right_sets in zip(tiles["sets"], tiles["others"]):
        left = deserialize_cluster(left_sets)
        right = deserialize_cluster(right_sets) if right_sets.is_valid else left
        overlaps = left.overlaps(right)
        is_match = overlaps >= min_overlap(left.sizes[:, None], right.sizes, threshold)
        left_idx, right_idx = np.nonzero(
            np.triu(is_match, 1) if right is left else is_match
        )
        n_shared = overlaps[left_idx, right_idx]
        similarity = n_shared / (
            left.sizes[left_idx] + right.sizes[right_idx] - n_shared
        )
        metadata = left.keys, left.ids, left.copies
        if right is not left:
            metadata = map(np.append, metadata, (right.keys, right.ids, right.copies))
            right_idx = right_idx + len(left.keys)
        yield *metadata, left_idx, right_idx, similarity


@dataclass(frozen=True)
class JaccardJoin:
    """Exact-duplicate groups and the tiles (single clusters or cluster pairs) to verify."""

    copies: DuplicateGroups
    tiles: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> JaccardJoin:
        """Index ``docs``. See `near_duplicates` for the matching rules."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("The width must be positive and the threshold in (0, 1]")
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        text = column(text_column).cast("string")
        texts = docs.filter(column(id_column).isNotNull()).select(
            column(id_column).cast("bigint").alias("id"),
            F.when(
                text.rlike(f"[^{WHITESPACE_CHARS}]"), F.unhex(F.sha2(text, 256))
            ).alias("digest"),
            (F.octet_length(text) + ROW_BYTES).alias("n_bytes"),
            text.alias("text"),
        )
        duplicates = DuplicateGroups.of(texts)
        n_bytes = duplicates.classes.agg(F.sum("n_bytes")).first()[0] or 0
        df = duplicates.thinned(
            texts.filter(F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
        )
        schema = "digest binary, n_shingles bigint, anchor bigint, tokens binary"
        df = assign_shards(df, "digest", n_bytes)
        sets = materialize(
            exchange_hashes(
                df,
                n_bytes,
                _ShingleShard,
                schema,
                width=width,
                threshold=exact_threshold,
            )
        )
        clusters = materialize(
            _build_clusters(sets, duplicates.classes, exact_threshold)
        )
        right = clusters.select(
            F.col("family").alias("other"), F.col("sets").alias("others")
        )
        candidates = (
            _find_candidate_pairs(clusters, exact_threshold)
            .join(clusters, "family")
            .join(right, "other")
        )
        tiles = candidates.select("sets", "others").unionByName(
            clusters.select("sets"), allowMissingColumns=True
        )
        groups_with_counts = duplicates.classes.join(
            sets.select("digest", "n_shingles"), "digest"
        )
        return cls(
            replace(duplicates, classes=groups_with_counts), tiles, exact_threshold
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to the canonical ``first_id`` that represents its text in `pairs`."""
        members = self.copies.to_members(self.copies.classes)
        return members.selectExpr("id AS doc_id", "coalesce(first_id, id) AS first_id")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each matching pair of distinct texts.

        The output is quadratic in the size of a near-duplicate group; `components` avoids this.
        """
        threshold = self.threshold

        def emit_pairs(tiles: pa.RecordBatch) -> Iterator[Columns]:
            for _, ids, _, left, right, similarity in _find_similar_pairs(
                tiles, threshold
            ):
                yield *np.sort([ids[left], ids[right]], axis=0), similarity

        return map_batches(
            self.tiles, emit_pairs, "left_id bigint, right_id bigint, jaccard double"
        )

    def components(self) -> DataFrame:
        """Compute connected components for `near_duplicates`, pre-aggregating matches per tile."""
        threshold = self.threshold

        def summarize_tiles(tiles: pa.RecordBatch) -> Iterator[Columns]:
            summaries = (
                summarize_links(*links[:-1])
                for links in _find_similar_pairs(tiles, threshold)
            )
            for batch in batched(summaries, 256):
                yield [np.concatenate(values) for values in zip(*batch)]

        return self.copies.components(
            map_batches(self.tiles, summarize_tiles, LINK_SUMMARY_SCHEMA)
        ).selectExpr(
            "id AS doc_id",
            "zeroifnull(n_shingles) AS n_shingles",
            "component_id",
            "n_links",
        )


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each text is represented as a set of 64-bit hashes of its ``width``-word shingles, with A-Z
    lowercased. A shorter text is a single shingle. Two rows match if the Jaccard similarity of
    their sets is at least ``threshold``. ``component_id`` is the smallest id in the component.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated.
    Rows with a null id are dropped. Rows with the same id are all returned, are matched on their
    own texts and share a component, so a repeated row counts as an exact duplicate. Other columns
    are ignored.
    """
    return materialize_and_cleanup(
        docs.sparkSession,
        lambda: JaccardJoin.of(
            docs, width, threshold, id_column, text_column
        ).components(),
    )
