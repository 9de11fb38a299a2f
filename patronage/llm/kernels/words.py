"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

import numpy as np

from patronage.kernels.arrays import spans
from patronage.llm.kernels.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read a zero-padded 64-bit integer at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Convert ASCII letters to lowercase, leaving other bytes unchanged."""
    return data | ((data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text."""
    in_word = ~is_space(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1

    # Read words in 8-byte blocks, hashing each block with its distance from the end of the word.
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = sizes_to_offsets(n_blocks)
    word_idx = np.repeat(np.arange(len(starts)), n_blocks)
    positions = (starts - 8 * block_offsets[:-1])[word_idx] + 8 * np.arange(
        len(word_idx)
    )
    remaining = (ends[word_idx] - positions).view(np.uint64)
    blocks = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    sums = np.cumulative_sum(
        mix64(mix64(blocks) + remaining * GOLDEN_GAMMA), include_initial=True
    )
    return np.diff(sums[block_offsets]), np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and each text's offsets into them.

    A text with fewer than `width` words has a single shingle, and a text with no words has none.
    """
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[spans(starts[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(rolling_hashes[spans(starts[:-1], n_shingles)]), sizes_to_offsets(
        n_shingles
    )
