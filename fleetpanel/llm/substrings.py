"""Substring deduplication: remove passages that already occur earlier in a corpus.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Hashes are counted across the
corpus, and all occurrences of a window after the first are merged into maximal removal intervals.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpanel.llm import ragged
from fleetpanel.llm.exchange import Shard, assign_shards_by_id, exchange_hashes
from fleetpanel.llm.tasks import Columns, column
from fleetpanel.llm.words import Words, mix64, rolling_hashes

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_MAX_ID = np.iinfo(np.int64).max


class _WindowShard(Shard):
    """A shard's distinct windows, each mapped to the shard's first document that contains it."""

    key_type, value_type = np.uint64, np.int64

    def __init__(self, table: pa.Table, width: int, inseparable: str | None):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.words = Words(self.table["text"])
        self.width = width
        self.inseparable = inseparable
        self.starts, offsets = self.words.windows(width)
        hashes = self.words.hashes()
        keys = rolling_hashes(hashes, self.starts, width)
        order = keys.argsort()
        self.firsts = np.sort(
            ragged.reduce_runs(np.minimum, order, ragged.find_equal_runs(keys[order]))
        )
        self.keys = keys[self.firsts]
        self.routes = rolling_hashes(mix64(hashes), self.starts[self.firsts], width)
        self.values = self.table["id"].to_numpy().repeat(np.diff(offsets))[self.firsts]

    @staticmethod
    def answer(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag duplicate windows across shards, keeping the first entry with the smallest id."""
        min_ids = ragged.reduce_runs(np.minimum, values, offsets).repeat(
            np.diff(offsets)
        )
        min_indices = np.flatnonzero(values == min_ids)
        is_duplicate = np.ones(len(values), bool)
        is_duplicate[min_indices[min_indices.searchsorted(offsets[:-1])]] = False
        return is_duplicate

    def finish(self, responses: np.ndarray) -> Columns:
        words = self.words
        duplicate_starts = np.delete(self.starts, self.firsts[responses == 0])
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.width] -= 1
        is_removed = coverage_deltas.cumsum()[:-1] > 0
        if self.inseparable:
            self._extend_over_matches(is_removed)
        starts, ends = ragged.find_true_runs(is_removed, words.offsets)
        offsets = starts.searchsorted(words.offsets)
        row_indices = ragged.run_indices(offsets)
        intervals = pa.StructArray.from_arrays(
            [starts - words.offsets[row_indices], ends - words.offsets[row_indices]],
            ["start", "end"],
        )
        return (
            self.table["row"],
            self._without(starts, ends, offsets),
            words.counts,
            ragged.sums(ends - starts, offsets),
            ragged.to_lists(intervals, offsets),
        )

    def _extend_over_matches(self, is_removed: np.ndarray) -> None:
        """Extend removals in place to the end of any ``inseparable`` match they overlap."""
        words = self.words
        affected_rows = np.flatnonzero(ragged.sums(is_removed, words.offsets))
        has_match = pc.match_substring_regex(
            self.table["text"].take(affected_rows), self.inseparable
        )
        for row in affected_rows[has_match.to_numpy()]:
            pattern = re.compile(self.inseparable.encode())
            for match in pattern.finditer(words.data, *words.bounds[row : row + 2]):
                first_word = words.ends.searchsorted(match.start(), "right")
                match_mask = is_removed[
                    first_word : words.starts.searchsorted(match.end())
                ]
                np.logical_or.accumulate(match_mask, out=match_mask)

    def _without(
        self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return the texts with the given word intervals and their trailing whitespace removed."""
        words, n_bytes = self.words, len(self.words.data)
        text_ends = words.bounds[1:].repeat(np.diff(offsets))
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(np.append(words.starts, n_bytes)[ends], text_ends)
        byte_offsets = (
            words.bounds - ragged.lengths_to_offsets(byte_ends - byte_starts)[offsets]
        )
        cleaned = ragged.to_binary(
            words.data[~ragged.within(byte_starts, byte_ends, n_bytes)], byte_offsets
        )
        return pc.if_else(self.table["text"].is_valid(), cleaned, None)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    inseparable: str | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in ``docs``.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Words are compared without normalization, and duplicates are detected on the original input.
    The hash collision probability per window is about 1e-13, regardless of corpus size. A removal
    that would end inside a match of the ASCII pattern ``inseparable`` extends to the match's end.

    All rows are returned with ``n_words``, ``n_removed`` and the ``removed`` word intervals
    (0-based, end exclusive), replacing any columns of the same names. Whitespace in the remaining
    text is preserved, and null, empty or short texts are unchanged. Ties on id are broken by text
    in ascending order, so a duplicate row counts as a later occurrence. Null ids sort last, and
    any number of rows may have duplicate or null ids. Each text is processed in full within one
    task, regardless of length.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    rows = docs.select(
        F.coalesce(column(id_column).cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        column(text_column).cast("string").cast("binary").alias("text"),
        F.struct(*map(column, docs.drop(text_column).columns)).alias("row"),
    )
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("text binary"), *added_schema]
    )
    deduplicated = exchange_hashes(
        *assign_shards_by_id(rows),
        _WindowShard,
        schema,
        width=window,
        inseparable=inseparable
    )
    flattened = deduplicated.select(
        "row.*", F.col("text").cast("string").alias(text_column), *added_schema.names
    )
    return flattened.select(*map(column, docs.columns), *added_schema.names)
