"""Pack tokenized documents into fixed-length sequences, keeping similar documents adjacent.

Each document's hashed words are projected to a low-dimensional point, which is mapped to a Hilbert
curve index. Documents are range-partitioned and sorted by that key, and the concatenated token
stream is split into sequences. Only the last sequence can be partially filled.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.fitting import sigmoid
from fleetpanel.llm.tasks import SLICE_BYTES, column, make_batched_udf, map_batches
from fleetpanel.llm.tokenizing import TextTokenizer
from fleetpanel.llm.words import Words, count_hashes
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

DIMENSIONS, BITS = 4, 15


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit & 1) == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # Interleave the bits and decode the resulting Gray code in the same pass.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def text_hilbert_keys(words: Words) -> np.ndarray:
    """Compute each text's Hilbert key from a random projection of its log-scaled word counts."""
    hashes, counts, offsets = count_hashes(words.hashes(), words.offsets)
    weights = 1 + np.log(counts)
    norms = np.sqrt(np.maximum(ragged.sums(weights**2, offsets), 1))
    signed_weights = (
        np.where(hashes >> axis & 1, weights, -weights) for axis in range(DIMENSIONS)
    )
    points = np.column_stack(
        [ragged.sums(terms, offsets) / norms for terms in signed_weights]
    )
    # The coordinates are roughly standard normal, so the sigmoid spreads them evenly over the grid.
    return hilbert_keys(sigmoid(1.7 * points) * ((1 << BITS) - 1), BITS)


def _tokenize_with_keys(
    texts: pa.Array, tokenizer: TextTokenizer, end_id: int
) -> pa.Array:
    """Return each text's Hilbert key, token count and token ids."""
    words = Words(texts)
    ids, offsets = tokenizer.encode(words)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    fields = text_hilbert_keys(words), np.diff(offsets), ragged.to_binary(ids, offsets)
    return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])


def _compute_token_offsets(documents: DataFrame) -> DataFrame:
    """Compute each ``row``'s ``position``: the number of tokens preceding it in Hilbert order.

    Running sums are computed per range partition, and only the partition totals are collected to
    the driver.
    """
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
    partitioned = documents.select(*sort_cols).repartitionByRange(*sort_cols)
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    totals = dict(sorted(partitioned.groupBy("range").sum("doc_tokens").collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets = create_local_df(
        documents.sparkSession, offsets, "range int, before bigint"
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    position = F.col("before") + running_total - F.col("doc_tokens")
    return partitioned.join(F.broadcast(offsets), "range").select(
        "row", position.alias("position")
    )


def pack_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each row has the document's ``doc_id``, ``curve_key`` and ``doc_tokens``, the piece's ``start``
    in the document, its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its
    token ``ids`` as little-endian uint32 values. The result does not depend on the partitioning.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Ties on the Hilbert key are broken by id. Duplicate rows and rows with a null id are packed
    normally. Other columns are ignored.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "The sequence length must be positive and the end id not negative"
        )
    tokenizer = TextTokenizer(tokenizer_file, end_id)
    tokenize_udf = make_batched_udf(
        partial(_tokenize_with_keys, tokenizer=tokenizer, end_id=end_id),
        "struct<curve_key: bigint, doc_tokens: bigint, ids: binary>",
    )
    text = column(text_column).cast("string")
    tokenized = docs.select(
        column(id_column).alias("doc_id"), tokenize_udf(text).alias("document")
    )
    documents = materialize(
        tokenized.select(
            "doc_id", "document.*", F.monotonically_increasing_id().alias("row")
        )
    )
    id_type = tokenizer.id_type

    def split_into_pieces(batch: pa.RecordBatch):
        for row_slice in ragged.slice_by_weight(
            batch["doc_tokens"].to_numpy(), SLICE_BYTES
        ):
            rows = batch[row_slice]
            starts = rows["position"].to_numpy()
            sizes = rows["doc_tokens"].to_numpy()
            n_pieces = (
                (starts + sizes - 1) // sequence_length - starts // sequence_length + 1
            )
            doc_idx = np.arange(len(rows)).repeat(n_pieces)
            seq_ids = ragged.concat_ranges(starts // sequence_length, n_pieces)
            piece_starts = np.maximum(starts[doc_idx], seq_ids * sequence_length)
            lengths = (
                np.minimum((starts + sizes)[doc_idx], (seq_ids + 1) * sequence_length)
                - piece_starts
            )
            token_ids = ragged.from_binary(rows["ids"], id_type)[0].astype("<u4")
            yield (
                *rows.select(["doc_id", "curve_key", "doc_tokens"])
                .take(doc_idx)
                .columns,
                piece_starts - starts[doc_idx],
                lengths,
                seq_ids,
                piece_starts % sequence_length,
                ragged.to_binary(token_ids, ragged.lengths_to_offsets(lengths)),
            )

    return map_batches(
        documents.join(
            materialize_and_cleanup(
                docs.sparkSession, lambda: _compute_token_offsets(documents)
            ),
            "row",
        ),
        split_into_pieces,
        f"doc_id {dict(documents.dtypes)['doc_id']}, curve_key bigint, doc_tokens bigint,"
        " start bigint, length bigint, sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Assemble the output of `pack_into_pieces` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and the concatenated token ``ids``.
    A sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    n_pads = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(sequence_length - n_tokens)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pads.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, F.concat(ids, padding).alias("ids")
    )
