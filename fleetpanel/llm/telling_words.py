"""Learn which words indicate a bad document from their frequencies in labelled texts.

Words are counted once per document after ASCII lowercasing. A word is discriminative if its share
of occurrences in bad documents exceeds that of all words combined. Dunning's log-likelihood ratio
(1993) measures its significance.

Scoring uses every discriminative word. The most frequent are shipped in the task closure, and the
rest are joined from a DataFrame. A bounded-size bitmap prefilters each text's words for that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.tasks import Columns, map_batches, iter_text_slices
from fleetpanel.llm.words import Words, count_hashes
from fleetpanel.operators.moments import as_vector
from fleetpanel.operators.partitioning import skew_join
from fleetpanel.sources.scratch import materialize

# Log-likelihood ratio threshold, corresponding to a two-sided p-value of about 0.005.
# Words above it get full weight; the evidence of less significant words is shrunk.
_HIGH_SIGNIFICANCE = 4.0

_BITMAP_BITS = 1 << 24

_COUNTS_SCHEMA = "word bigint, n_bad double, n_good double"
_EVIDENCE_COLUMNS = ("evidence", "sure_evidence")


def _count_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(texts, fold_case=True)
    hashes, counts, offsets = count_hashes(words.hashes(), words.offsets)
    return hashes.view(np.int64), counts, offsets


def _count_by_label(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in iter_text_slices(batch):
        hashes, _, offsets = _count_word_hashes(chunk["text"])
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        labels = chunk["label"].to_numpy().repeat(np.diff(offsets))
        yield unique_hashes, np.bincount(inverse, 1 - labels), np.bincount(
            inverse, labels
        )


def _significance(
    n_bad: np.ndarray, n_good: np.ndarray, bad_share: float
) -> np.ndarray:
    """Return the log-likelihood ratio for words overrepresented in bad texts, and 0 otherwise."""
    share = (n_bad / np.maximum(n_bad + n_good, 1)).clip(1e-12, 1 - 1e-12)
    llr = n_bad * np.log(share / bad_share) + n_good * np.log(
        (1 - share) / (1 - bad_share)
    )
    return np.where(share > bad_share, llr, 0)


def _excess_odds(
    n_bad: np.ndarray, n_good: np.ndarray, train_labels: np.ndarray, bad_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-occurrence contribution to ``evidence`` and ``sure_evidence``."""
    n_bad = n_bad - np.nan_to_num(1 - train_labels)
    n_good = n_good - np.nan_to_num(train_labels)
    excess = (1 + n_bad / bad_share) / (1 + n_good / (1 - bad_share)) - 1
    confidence = _significance(n_bad, n_good, bad_share) / _HIGH_SIGNIFICANCE
    return excess * np.minimum(confidence, 1) ** 2, excess * (confidence > 1)


def _build_bitmap(words_df: DataFrame) -> np.ndarray:
    """Build an int64-packed bitmap with a bit set at each word hash modulo the bitmap size."""
    bit_index = F.pmod("word", _BITMAP_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("word", 64).cast("int")
    )
    blocks = (
        words_df.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64 if len(blocks) else 1, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


@dataclass(frozen=True)
class DiscriminativeWords:
    """Bad and good document frequencies per word hash, and the bad share across all words."""

    common: pa.Table
    rare: DataFrame
    bad_share: float

    @classmethod
    def learn(
        cls, labelled_df: DataFrame, n_common: int = 50_000
    ) -> DiscriminativeWords:
        """Learn discriminative words from ``text`` and a ``label`` between 0 (bad) and 1 (good).

        ``n_common`` caps the number of words collected to the driver and does not affect scores.
        """
        counts_df = map_batches(
            labelled_df.dropna().select("text", "label"),
            _count_by_label,
            _COUNTS_SCHEMA,
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_bad", "n_good"))
        counts_df = materialize(counts_df.groupBy("word").agg(*sum_exprs))
        (bad_share,) = counts_df.selectExpr(
            "coalesce((sum(n_bad) + 0.5D) / (sum(n_bad + n_good) + 1), 0.5D)"
        ).first()
        # Leave one good text out, so that a text's own label cannot get the word filtered out.
        word_bad_share = F.expr("try_divide(n_bad, n_bad + greatest(n_good - 1, 0))")
        selected_df = counts_df.filter(word_bad_share > bad_share)
        common_df = materialize(
            selected_df.orderBy(F.expr("-(n_bad + n_good)"), "word").limit(n_common)
        )
        rare_df = materialize(
            selected_df.join(F.broadcast(common_df), "word", "left_anti")
        )
        return cls(common_df.toArrow().sort_by("word"), rare_df, bad_share)

    def with_evidence(
        self,
        df: DataFrame,
        extra_fields: Mapping[str, Callable[[pa.Array], pa.Array]] | None = None,
    ) -> DataFrame:
        """Replace ``text`` with scores for how bad it looks, 0 if it has no discriminative words.

        ``evidence`` is log1p of the words' summed excess odds, so one strong indicator stands out
        regardless of text length, and weak ones accumulate. ``sure_evidence`` uses only highly
        significant words. The input column ``taught`` holds the label that a text had in `learn`,
        or null. Training texts are scored leave-one-out, as if unseen. ``extra_fields`` maps DDL
        field definitions to functions of the texts, which are computed in the same scan.
        """
        passthrough_df, extra_fields = df.drop("text"), extra_fields or {}
        passthrough_columns = passthrough_df.columns
        bad_share = self.bad_share
        bitmap = _build_bitmap(self.rare)
        common_hashes, n_bad, n_good = map(as_vector, self.common.columns)

        def score_common_words(batch: pa.RecordBatch) -> Iterator[Columns]:
            for chunk in iter_text_slices(batch):
                hashes, counts, offsets = _count_word_hashes(chunk["text"])
                (indices, is_common), row_ids = ragged.find(
                    common_hashes, hashes
                ), ragged.run_indices(offsets)
                indices = indices[is_common]
                train_labels = as_vector(chunk["taught"])[row_ids[is_common]]
                excess_odds = _excess_odds(
                    n_bad[indices], n_good[indices], train_labels, bad_share
                )
                scores = (
                    np.bincount(row_ids[is_common], x * counts[is_common], len(chunk))
                    for x in excess_odds
                )
                candidates = np.flatnonzero(
                    bitmap[hashes // 64 % len(bitmap)] >> hashes % 64 & ~is_common
                )
                lookups = pa.StructArray.from_arrays(
                    [hashes[candidates], counts[candidates]], ["word", "uses"]
                )
                lookups = ragged.to_lists(lookups, candidates.searchsorted(offsets))
                extra_columns = (func(chunk["text"]) for func in extra_fields.values())
                yield *chunk.select(
                    passthrough_columns
                ).columns, *extra_columns, *scores, lookups

        def score_rare_words(batch: pa.RecordBatch) -> Iterator[Columns]:
            row_ids, counts, *odds_args = map(as_vector, batch.columns)
            yield row_ids, *(
                excess * counts for excess in _excess_odds(*odds_args, bad_share)
            )

        evidence_ddl = ", ".join(f"{name} double" for name in _EVIDENCE_COLUMNS)
        fields = [*map(" ".join, passthrough_df.dtypes), *extra_fields, evidence_ddl]
        fields.append("lookups array<struct<word: bigint, uses: bigint>>")
        scored_df = map_batches(df, score_common_words, ", ".join(fields))
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        candidates_df = scored_df.select("row", "taught", F.inline("lookups"))
        matched_df = skew_join(candidates_df, self.rare, ["word"], "row")
        matched_df = matched_df.select("row", "uses", "n_bad", "n_good", "taught")
        rare_scores_df = map_batches(
            matched_df, score_rare_words, f"row bigint, {evidence_ddl}"
        ).groupBy("row")
        rare_scores_df = rare_scores_df.agg(
            *(F.sum(name).alias(f"rare_{name}") for name in _EVIDENCE_COLUMNS)
        )
        totals = {
            name: F.log1p(F.col(name) + F.zeroifnull(f"rare_{name}"))
            for name in _EVIDENCE_COLUMNS
        }
        joined_df = scored_df.join(rare_scores_df.hint("merge"), "row", "left")
        return joined_df.withColumns(totals).drop("lookups", *rare_scores_df.columns)
