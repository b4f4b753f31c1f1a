"""Vectorized whitespace tokenization and hashing of words and n-grams for batches of texts."""

import numpy as np
import pyarrow as pa

from fleetpanel.llm import ragged

# Word delimiters in regex character class syntax. A word is a maximal run of other characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute Rabin-Karp hashes modulo 2^64 for windows of ``values``, in O(1) per window.

    Each window's polynomial is the difference of two prefix sums, normalized to its start position.
    """
    powers = np.full(len(values), _GOLDEN, np.uint64).cumprod()
    inverse_powers = np.full(
        len(values), pow(_GOLDEN, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def count_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct hashes per text (truncated to 40 bits), their counts and per-text offsets."""
    keys, counts = ragged.counted(
        ragged.run_indices(offsets) << 40 | (hashes >> 24).view(np.int64)
    )
    key_offsets = keys.searchsorted(np.arange(len(offsets)) << 40)
    return (keys & (1 << 40) - 1).view(np.uint64), counts, key_offsets


class Words:
    """A tokenized batch of texts, with words stored as UTF-8 byte spans. Null texts have no words.

    ``bounds`` holds per-text byte offsets into ``data``; ``offsets`` holds per-text word offsets.
    """

    def __init__(self, texts: ragged.ArrowColumn, fold_case: bool = False):
        data, self.bounds = ragged.from_binary(texts)
        self.data = (
            data | (data - ord("A") < 26).view(np.uint8) * 32 if fold_case else data
        )
        self.starts, self.ends = ragged.find_true_runs(
            (data != 32) & (data - 9 > 4), self.bounds
        )
        self.offsets = self.starts.searchsorted(self.bounds)
        self.counts = np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return ragged.to_binary(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in eight-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(block + remaining_bytes.view(np.uint64) * _GOLDEN)

        result = hash_blocks(self.starts, self.ends)
        long_word_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_word_indices]
        ends = self.ends[long_word_indices]
        n_tail_blocks = (ends - starts - 1) // 8
        tail_hashes = hash_blocks(
            starts.repeat(n_tail_blocks) + 8 * ragged.concat_ranges(1, n_tail_blocks),
            ends.repeat(n_tail_blocks),
        )
        result[long_word_indices] += ragged.sums(
            tail_hashes, ragged.lengths_to_offsets(n_tail_blocks)
        )
        return result

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of ``window_size`` words, and per-text offsets."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return ragged.concat_ranges(
            self.offsets[:-1], counts
        ), ragged.lengths_to_offsets(counts)
