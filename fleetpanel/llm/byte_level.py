"""Vectorized pre-tokenization and merging for byte-level BPE."""

import heapq
import re
from functools import cached_property

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fleetpanel.llm import ragged

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes, each of which forms a separate word with its leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.int32).max
# Most pairs consist of byte tokens and early merges, so their ranks use a dense lookup table.
_EARLY_IDS = 1024
# Each vectorized round scans all remaining symbols, and one merge in Python costs as much as
# scanning _SYMBOLS_PER_MERGE of them. After _MEAGRE_ROUNDS rounds below that break-even point,
# fall back to heap-based merging.
_SYMBOLS_PER_MERGE, _MEAGRE_ROUNDS = 300, 32


def byte_characters() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(fallback_codes))
        for b in range(256)
    ]


def _split_contractions(
    padded: np.ndarray, is_hard_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((padded[: len(is_split)] == ord("'")) & is_split)
    for suffix in _CONTRACTIONS:
        positions = apostrophes[:, None] + 1 + np.arange(len(suffix))
        positions = positions[
            ((padded[positions] == list(suffix)) & ~is_hard_boundary[positions]).all(
                axis=1
            )
        ]
        is_split[positions[:, 0]], is_split[positions[:, -1] + 1] = False, True


class PreTokenizer:
    """Splits texts into words at the same positions as the byte-level regex.

    A word is a run of letters, numbers or other symbols with an optional leading space,
    a contraction, a special token, or the remainder of a run of whitespace.
    """

    def __init__(self, special_tokens: list[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.known_kinds: dict[int, int] = {}
        self.ascii_kinds = bytes(self._kind(code) for code in range(128)) + bytes(128)

    def _kind(self, packed: int) -> int:
        """Classify a character according to the Unicode version used by ``tokenizers``."""
        if packed not in self.known_kinds:
            character = packed.to_bytes(4, "little").decode(errors="replace")[0]
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            class_matches = [len(split(example + character)) == 1 for example in "a1!"]
            self.known_kinds[packed] = [*class_matches, True].index(True)
        return self.known_kinds[packed]

    def _kinds(self, data: np.ndarray, padded: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self.ascii_kinds), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        packed = sum(
            (padded[lead_positions + i] * (i < widths)).astype(np.int64) << 8 * i
            for i in range(4)
        )
        characters, inverse = np.unique(packed, return_inverse=True)
        class_lookup = np.array(
            [self._kind(character) for character in characters.tolist()], np.uint8
        )
        char_classes.put(
            ragged.concat_ranges(lead_positions, widths),
            class_lookup[inverse].repeat(widths),
            mode="clip",
        )
        return char_classes

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        spans = [
            match.span()
            for text_span in text_spans
            for match in self.special.finditer(data, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets in UTF-8 ``data``, whose texts are delimited by ``text_offsets``."""
        padded = np.append(data, np.zeros(4, np.uint8))
        char_classes = self._kinds(data, padded)
        special_spans = self._special_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(padded), bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True
        is_split = is_hard_boundary[: len(data) + 1].copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)]
        )
        is_split[last_spaces + 1] = data[last_spaces] != ord(" ")
        for _ in range(2):
            last_spaces -= (data[last_spaces] & 0xC0 == 0x80) & ~is_hard_boundary[
                last_spaces
            ]
        is_split[last_spaces] = True
        _split_contractions(padded, is_hard_boundary, is_split)
        is_split[
            ragged.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_split)

    def bare_words(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word starts and lengths, dropping whitespace and splitting individual digits."""
        padded = np.append(data, np.zeros(4, np.uint8))
        char_classes = self._kinds(data, padded)
        is_hard_boundary = np.zeros(len(padded), bool)
        is_hard_boundary[text_offsets] = True
        is_split = is_hard_boundary[: len(data) + 1].copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_split[:-1] |= (char_classes == _NUMBER) & (data & 0xC0 != 0x80)
        _split_contractions(padded, is_hard_boundary, is_split)
        offsets = np.flatnonzero(is_split)
        is_word = char_classes[offsets[:-1]] != _SPACE
        return offsets[:-1][is_word], np.diff(offsets)[is_word]


class MergeRules:
    """BPE merge rules from a tokenizer file's ``model``. Lower ranks have higher priority."""

    def __init__(self, model: dict):
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [[model["vocab"][token] for token in (a, b, a + b)] for a, b in pairs]
        )
        pairs = rules[:, 0] << 32 | rules[:, 1]
        self.ranks = pairs.argsort()
        self.pairs = pairs[self.ranks]
        self.merged = rules[:, 2]
        dense_indices = np.flatnonzero(rules[:, :2].max(axis=1) < _EARLY_IDS)
        self.early_ranks = np.full(_EARLY_IDS**2, _NO_MERGE, np.int32)
        self.early_ranks[
            rules[dense_indices, 0] * _EARLY_IDS + rules[dense_indices, 1]
        ] = dense_indices

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.early_ranks.take(left * _EARLY_IDS + right, mode="clip")
        sparse_indices = np.flatnonzero(np.maximum(left, right) >= _EARLY_IDS)
        positions, found = ragged.find(
            self.pairs, left[sparse_indices] << 32 | right[sparse_indices]
        )
        ranks[sparse_indices] = np.where(found, self.ranks[positions], _NO_MERGE)
        return ranks

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def _merge_one_by_one(self, word: np.ndarray) -> None:
        """Merge a word in place using a min-heap of its pairs. Removed symbols are set to -1."""
        n = len(word)
        ranks = self._ranks(word[:-1], word[1:]).astype(np.int64)
        heap = np.sort((ranks * n + np.arange(n - 1))[ranks != _NO_MERGE]).tolist()
        links = np.arange(-1, n), np.arange(1, n + 1)
        symbols, merged, prev_pos, next_pos = map(
            memoryview, (word, self.merged, *links)
        )

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == n:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        while heap:
            rank, pos = divmod(heapq.heappop(heap), n)
            if rank != get_pair_rank(pos):
                continue
            symbols[pos], symbols[next_pos[pos]] = merged[rank], -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(pair_pos)) is not None:
                    heapq.heappush(heap, rank * n + pair_pos)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE merging. Each round applies every word's highest-priority rule.

        Very long, varied words would need thousands of rounds, so they fall back to a heap.
        """
        symbols, lengths, n_inefficient_rounds = (
            symbols.astype(np.int64),
            np.diff(offsets),
            0,
        )
        positions, ids = np.arange(len(symbols)), np.full(len(symbols), -1, np.int32)
        ranks, is_stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            word_offsets = ragged.lengths_to_offsets(lengths)
            if n_inefficient_rounds == _MEAGRE_ROUNDS:
                for word in np.split(symbols, word_offsets[1:-1]):
                    self._merge_one_by_one(word)
                ids[positions] = symbols
                break
            ranks[word_offsets[1:] - 1], is_stale[word_offsets[1:] - 1] = (
                _NO_MERGE,
                False,
            )
            stale_indices = np.flatnonzero(is_stale)
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            min_ranks = np.minimum.reduceat(ranks, word_offsets[:-1]).repeat(lengths)
            is_active = min_ranks != _NO_MERGE
            ids[positions[~is_active]] = symbols[~is_active]
            matches = np.flatnonzero((ranks == min_ranks) & is_active)
            # Matches overlap within a run of identical symbols, so take every other one.
            runs = ragged.find_equal_runs(matches - np.arange(len(matches)))
            matches = matches[ragged.concat_ranges(0, np.diff(runs)) % 2 == 0]
            symbols[matches], is_active[matches + 1] = (
                self.merged[ranks[matches]],
                False,
            )
            n_inefficient_rounds += len(matches) * _SYMBOLS_PER_MERGE < len(symbols)
            is_stale = np.zeros(len(symbols), bool)
            is_stale[matches - 1] = is_stale[matches] = True
            lengths, active_indices = ragged.sums(
                is_active, word_offsets
            ), np.flatnonzero(is_active)
            lengths = lengths[lengths > 0]
            symbols, positions, ranks, is_stale = (
                x[active_indices] for x in (symbols, positions, ranks, is_stale)
            )
        token_positions = np.flatnonzero(ids >= 0)
        return ids[token_positions], token_positions.searchsorted(offsets)
