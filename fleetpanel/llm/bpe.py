"""Byte-level BPE encoding and decoding, with a compiled lexicon of frequent words.

Spark counts the words in a corpus. The most frequent words and their token ids are compiled into a
minimal acyclic transducer, which is memory-mapped and shared by all workers on an executor. Words
missing from it fall back to exact BPE merging, so the lexicon affects speed but never the ids.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.llm import ragged
from fleetpanel.llm.byte_level import MergeRules, PreTokenizer, byte_characters
from fleetpanel.llm.tasks import (
    SLICE_BYTES,
    Columns,
    column,
    make_batched_udf,
    map_batches,
)
from fleetpanel.llm.transducer import Transducer, compile_transducer
from fleetpanel.sources import files
from fleetpanel.sources.scratch import application_folder

# Longer words are excluded from the lexicon to bound its size.
MAX_WORD_BYTES = 48


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )


class Vocabulary:
    """Tokens and merge rules loaded from a byte-level BPE file in ``tokenizers`` format."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = spec["model"]["vocab"]
        characters = byte_characters()
        self.merges = MergeRules(spec["model"])
        self.byte_ids = np.array([token_to_id[character] for character in characters])
        self.special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.splitter = PreTokenizer(list(self.special))
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, i in token_to_id.items()
        }
        id_to_bytes |= {i: token for token, i in self.special.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offset into it."""
        data, text_offsets = ragged.from_binary(texts)
        word_offsets = self.splitter.offsets(data, text_offsets)
        return ragged.to_binary(data, word_offsets), word_offsets.searchsorted(
            text_offsets
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-special words, returning token ids and each word's offset."""
        data, offsets = ragged.from_binary(words)
        return self.merges.apply(self.byte_ids[data], offsets)

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(sequences)
        ids = ids.fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        texts = ragged.joined(token_bytes, offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def count_words(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return each distinct pre-tokenized ``word`` in ``docs``, as bytes, with its count ``n``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        slices = ragged.slice_by_weight(
            np.diff(ragged.from_binary(batch[0])[1]), SLICE_BYTES
        )
        for slice_group in batched(slices, 8):
            words = pa.chunked_array(
                vocabulary.words(batch[0][row_slice])[0] for row_slice in slice_group
            )
            yield words.value_counts().flatten()

    texts = docs.select(column(text_column).cast("string").alias("text"))
    partial_counts = map_batches(texts, count_batch, "word binary, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _distribute_to_executors(spark: SparkSession, automaton: np.ndarray) -> str:
    """Distribute an array to all current and future executors, and return its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    buffer = io.BytesIO()
    np.save(buffer, automaton)
    path = f"{files.make_temporary_folder(spark, application_folder(spark))}/{name}"
    files.create(spark, path, buffer.getvalue())
    spark.sparkContext.addFile(path)
    return name


@dataclass(frozen=True)
class BpeCodec:
    """Column functions for encoding and decoding that match the ``tokenizers`` library.

    Special tokens in the text map to their ids, and none are added. Texts are never truncated,
    and null is treated as empty. Each row is processed independently of the rest of the table.
    """

    vocabulary: Vocabulary
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        lexicon_words: int = 100_000,
        text_column: str = "text",
    ) -> BpeCodec:
        """Compile a lexicon of the most frequent repeated words in ``docs``, which may be empty."""
        vocabulary = Vocabulary(tokenizer_file)
        counts = count_words(docs, vocabulary, text_column)
        repeated_df = counts.filter(
            (F.col("n") > 1) & (F.length("word") <= MAX_WORD_BYTES)
        )
        words = (
            repeated_df.orderBy(F.desc("n"), "word")
            .limit(lexicon_words)
            .toArrow()["word"]
        )
        ids = ragged.to_lists(*vocabulary.merge(words)).to_pylist()
        lexicon = dict(zip(words.to_pylist(), map(tuple, ids)))
        lexicon |= {token: (i,) for token, i in vocabulary.special.items()}
        return cls(
            vocabulary,
            _distribute_to_executors(docs.sparkSession, compile_transducer(lexicon)),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        lexicon = Transducer(np.load(SparkFiles.get(self.lexicon_file), mmap_mode="r"))
        words, text_offsets = self.vocabulary.words(texts)
        words = words.dictionary_encode()
        lexicon_ids, offsets = lexicon.look_up(*ragged.from_binary(words.dictionary))
        missing_indices = np.flatnonzero(np.diff(offsets) == 0)
        merged = self.vocabulary.merge(words.dictionary.take(missing_indices))
        encodings = pa.concat_arrays(
            [ragged.to_binary(lexicon_ids, offsets), ragged.to_binary(*merged)]
        )
        encoding_indices = np.arange(len(words.dictionary))
        encoding_indices[missing_indices] = len(encoding_indices) + np.arange(
            len(missing_indices)
        )
        ids, word_offsets = ragged.from_binary(
            encodings.take(encoding_indices).take(words.indices), np.int32
        )
        return ragged.to_lists(ids, word_offsets[text_offsets])

    def encode(self, text: Column) -> Column:
        """Encode text as token ids."""
        return make_batched_udf(self._encode, "array<int>")(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        return make_batched_udf(self.vocabulary.decode, "string")(
            ids.cast("array<int>")
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using a single UDF call."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self.vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return make_batched_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text.cast("string"))
