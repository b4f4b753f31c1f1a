"""Index-level and answer-level skipping for an exact set similarity join, within a single task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017). A set is represented by its size and the tokens it shares with any other set, in
ascending frequency order. Tokens unique to the set sort first and cannot contribute to an overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fleetpanel.llm import ragged

# Batch sizes for expanding index entries and delta tokens.
_ENTRIES_PER_BATCH = 1 << 20
_TOKENS_PER_BATCH = 2048


def min_set_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum size, and thus overlap, that another set needs to reach the threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for two sets of these sizes to reach the threshold."""
    return min_set_size(sizes + other_sizes, threshold / (1 + threshold))


def probe_blocks(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries in the same inverted list that pass the length and position filters.

    Entries must be sorted by list, set size and token position within the set. A block is a run of
    entries with the same list and size. Each entry probes only blocks of a compatible size, and
    skips the rest of a block once too few tokens remain to reach the required overlap.
    """
    block_offsets = ragged.find_equal_runs(list_ids, sizes)
    block_sizes = sizes[block_offsets[:-1]]
    block_keys = list_ids[block_offsets[:-1]] << 32 | block_sizes
    entry_keys = ragged.run_indices(block_offsets) << 32 | positions
    ratio = 1 + 1 / threshold
    max_sizes = np.minimum(
        sizes, (sizes - positions) * ratio.numerator // ratio.denominator - sizes
    )
    start_blocks = block_keys.searchsorted(
        list_ids << 32 | min_set_size(sizes, threshold)
    )
    end_blocks = np.maximum(
        start_blocks, block_keys.searchsorted(list_ids << 32 | max_sizes, "right")
    )
    for batch in ragged.slice_by_weight(
        block_offsets[end_blocks] - block_offsets[start_blocks], _ENTRIES_PER_BATCH
    ):
        n_blocks = end_blocks[batch] - start_blocks[batch]
        probes = np.arange(batch.start, batch.stop).repeat(n_blocks)
        block_ids = ragged.concat_ranges(start_blocks[batch], n_blocks)
        other_sizes = block_sizes[block_ids]
        max_positions = other_sizes - min_overlap(sizes[probes], other_sizes, threshold)
        stops = np.minimum(
            entry_keys.searchsorted(block_ids << 32 | max_positions, "right"), probes
        )
        n_entries = stops - block_offsets[block_ids]
        yield probes.repeat(n_entries), ragged.concat_ranges(
            block_offsets[block_ids], n_entries
        )


class SetCluster(NamedTuple):
    """A cluster of highly similar sets, delta-encoded against one pivot set."""

    keys: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    delta_members: np.ndarray
    delta_tokens: np.ndarray
    delta_signs: np.ndarray

    def overlaps(self, other: SetCluster) -> np.ndarray:
        """Return pairwise overlaps with the members of ``other``. Self-pair values are not valid.

        Only the pivots are intersected. This pivot's overlaps are derived from the other cluster's
        deltas, and each member's overlaps from the pivot's overlaps and its own delta.
        """
        counts = ragged.find(other.pivot, self.pivot)[1].sum() + other._gains(
            self.pivot
        )
        counts = counts + self._gains(other.pivot)[:, None]
        shared_tokens = np.intersect1d(self.delta_tokens, other.delta_tokens)
        for start in range(0, len(shared_tokens), _TOKENS_PER_BATCH):
            tokens = shared_tokens[start : start + _TOKENS_PER_BATCH]
            counts += (self._deltas(tokens) @ other._deltas(tokens).T).astype(np.int64)
        return counts

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens``, minus the pivot's overlap."""
        signs = self.delta_signs * ragged.find(tokens, self.delta_tokens)[1]
        return np.bincount(self.delta_members, signs, len(self.keys)).astype(np.int64)

    def _deltas(self, tokens: np.ndarray) -> np.ndarray:
        """Return a member-by-token matrix: 1 for a token added to the pivot, -1 for one removed."""
        indices, found = ragged.find(tokens, self.delta_tokens)
        matrix = np.zeros((len(self.keys), len(tokens)), np.float32)
        matrix[self.delta_members[found], indices[found]] = self.delta_signs[found]
        return matrix


def cluster_sets(
    metadata: list[np.ndarray], tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[SetCluster, np.ndarray]]:
    """Greedily cluster sets, yielding each cluster with the indices of its members.

    ``metadata`` holds the sets' keys, ids, copies and sizes. The first unassigned set becomes a
    pivot. A set joins its cluster if its delta from the pivot is less than half its own length.
    """
    lengths, unassigned = np.diff(offsets), np.arange(len(offsets) - 1)
    while len(unassigned):
        pivot = np.sort(tokens[offsets[unassigned[0]] : offsets[unassigned[0] + 1]])
        set_tokens = tokens[
            ragged.concat_ranges(offsets[unassigned], lengths[unassigned])
        ]
        set_offsets = ragged.lengths_to_offsets(lengths[unassigned])
        pivot_indices, in_pivot = ragged.find(pivot, set_tokens)
        delta_lengths = (
            lengths[unassigned] + len(pivot) - 2 * ragged.sums(in_pivot, set_offsets)
        )
        is_member = 2 * delta_lengths < lengths[unassigned]
        member_indices, in_cluster = (
            np.repeat(x, lengths[unassigned])
            for x in (is_member.cumsum() - 1, is_member)
        )
        is_missing = np.ones((is_member.sum(), len(pivot)), bool)
        is_missing[
            member_indices[in_cluster & in_pivot], pivot_indices[in_cluster & in_pivot]
        ] = False
        is_added, (missing_rows, missing_cols) = in_cluster & ~in_pivot, np.nonzero(
            is_missing
        )
        cluster = SetCluster(
            *(field[unassigned[is_member]] for field in metadata),
            pivot=pivot,
            delta_members=np.concatenate([member_indices[is_added], missing_rows]),
            delta_tokens=np.concatenate([set_tokens[is_added], pivot[missing_cols]]),
            delta_signs=np.repeat([1, -1], [is_added.sum(), len(missing_cols)]),
        )
        yield cluster, unassigned[is_member]
        unassigned = unassigned[~is_member]
