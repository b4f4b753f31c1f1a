"""Batch-encode texts to token ids using a Hugging Face ``tokenizers`` file.

Any tokenizer file is supported. BPE with an end-of-word suffix ignores whitespace, which allows a
fast path: each distinct word is encoded once per task, and merges are vectorized in numpy.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from fleetpanel.llm import ragged
from fleetpanel.llm.byte_level import MergeRules, PreTokenizer, byte_characters
from fleetpanel.llm.words import Words

# The normalizer and pre-tokenizer config expected of an end-of-word BPE tokenizer.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Size limit of the per-task word-to-ids cache. Frequent words tend to appear before it fills up.
_CACHE_BYTES = 16 << 20
_ENCODED_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})


def _is_word_end_bpe(config: dict) -> bool:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            t["normalized"] or re.search(r"\s", t["content"])
            for t in config["added_tokens"]
        )
    )


class _WordEndBpe:
    """Vectorized BPE encoder for whitespace-free words that do not match the ``unusual`` regex."""

    def __init__(self, config: dict, normalizer: Normalizer):
        model = config["model"]
        self.normalizer = normalizer
        self.splitter = PreTokenizer([])
        self.merges = MergeRules(model)
        self.inner_ids, self.last_ids = (
            np.array([model["vocab"][char + suffix] for char in byte_characters()])
            for suffix in ("", model["end_of_word_suffix"])
        )
        self.unusual = "|".join(
            [r"\x00", *(re.escape(t["content"]) for t in config["added_tokens"])]
        )

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"\0".join([*words, b""]).decode(errors="replace")
        data = np.frombuffer(self.normalizer.normalize_str(joined).encode(), np.uint8)
        word_offsets = np.append(0, np.flatnonzero(data == 0) - np.arange(len(words)))
        data = data[data != 0]
        starts, lengths = self.splitter.bare_words(data, word_offsets)
        data = data[ragged.concat_ranges(starts, lengths)]
        offsets = ragged.lengths_to_offsets(lengths)
        symbols = self.inner_ids[data]
        symbols[offsets[1:] - 1] = self.last_ids[data[offsets[1:] - 1]]
        ids, offsets = self.merges.apply(symbols, offsets)
        return ids, offsets[starts.searchsorted(word_offsets)]


class TextTokenizer:
    """Encodes without special tokens, truncation or padding, in the smallest viable ``id_type``."""

    def __init__(self, path: str, extra_id: int = 0):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.source = tokenizer.to_str()
        self.id_type = np.min_scalar_type(
            max(extra_id, *tokenizer.get_vocab().values())
        ).type
        config = json.loads(self.source)
        self.word_ends = (
            _WordEndBpe(config, tokenizer.normalizer)
            if _is_word_end_bpe(config)
            else None
        )
        self.remembered = _ENCODED_SCHEMA.empty_table()

    @cached_property
    def library(self) -> Tokenizer:
        """The Hugging Face tokenizer, loaded lazily because it takes tens of megabytes per task."""
        return Tokenizer.from_str(self.source)

    def _by_library(self, texts: list[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self.library.encode(text, add_special_tokens=False) for text in decoded
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _by_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, caching their token ids in an Arrow table to save memory."""
        cache_hits = self.remembered.filter(pc.is_in(self.remembered["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        needs_fallback = pc.match_substring_regex(cache_misses, self.word_ends.unusual)
        regular = cache_misses.filter(pc.invert(needs_fallback))
        fallback = cache_misses.filter(needs_fallback)
        ids, offsets = self.word_ends.encode(regular.to_pylist())
        new_entries = [
            pa.table(
                [regular, ragged.to_binary(ids.astype(self.id_type), offsets)],
                schema=_ENCODED_SCHEMA,
            ),
            pa.table(
                [fallback, self._by_library(fallback.to_pylist())],
                schema=_ENCODED_SCHEMA,
            ),
        ]
        if self.remembered.nbytes < _CACHE_BYTES:
            self.remembered = pa.concat_tables(
                [self.remembered, *new_entries]
            ).combine_chunks()
        encoded = pa.concat_tables([cache_hits, *new_entries])
        return ragged.whole(encoded["ids"].take(pc.index_in(words, encoded["word"])))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if self.word_ends:
            dict_array = words.spelled().dictionary_encode()
            ids_per_word = self._by_words(dict_array.dictionary).take(
                dict_array.indices
            )
            return ragged.from_binary(
                ragged.joined(ids_per_word, words.offsets), self.id_type
            )
        texts = ragged.to_binary(words.data, words.bounds).to_pylist()
        return ragged.from_binary(pa.array(self._by_library(texts)), self.id_type)
