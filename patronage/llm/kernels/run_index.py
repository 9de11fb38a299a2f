"""A run-length Burrows-Wheeler index of one shard, with suffix array samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020).
"""

from typing import NamedTuple, Self

import numpy as np

from patronage.llm.kernels.batches import find_run_offsets
from patronage.llm.kernels.words import sliding_uint64

_INITIAL_DEPTH = 5


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last byte of `text` must be nonzero."""
    size = len(text)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied, prefix_len = suffix_array, _INITIAL_DEPTH
    keys = (sliding_uint64(text, ">u8")[:-1] >> (64 - 8 * prefix_len)).view(np.int64)
    while len(tied):
        keys, tied = _sort_key_value_pairs(keys, tied, size.bit_length())
        suffix_array[slots] = tied
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        new_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        ranks[tied] = new_ranks
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = new_ranks[still_tied] * (size + 1) + ranks.take(
            tied + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array


def _sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Sort pairs by key, packing each into one int64 if they fit, which is several times faster."""
    if int(keys.max()).bit_length() + bits < 64:
        packed = np.sort((keys << bits) | values)
        return packed >> bits, packed & ((1 << bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


class RunLengthBwtIndex(NamedTuple):
    """The symbol, length, and first and last suffix array samples of each BWT run.

    The suffix at position 0 has no preceding byte, so it forms its own run with the sentinel -1.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> Self:
        """Index a text whose last byte is nonzero. The index size is linear in the run count."""
        suffix_array = build_suffix_array(text)
        bwt = np.where(suffix_array > 0, text[suffix_array - 1].astype(np.int16), -1)
        bounds = find_run_offsets(bwt)
        heads, tails = bounds[:-1], bounds[1:] - 1
        return cls(
            bwt[heads], np.diff(bounds), suffix_array[heads], suffix_array[tails]
        )

    def matching_statistics(
        self, text: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each suffix's longest prefix match among the lexicographically smaller suffixes.

        Return the source positions and the match lengths, capped at `limit`. At a run head, the
        source is the previous run's last sample. From there the match advances with the text,
        shrinking by one byte per position until the next run head, so bytes are compared only once
        per run.
        """
        source_at = np.full(len(text), -1)
        source_at[self.first_samples] = np.append(len(text), self.last_samples[:-1])
        heads = np.flatnonzero(source_at >= 0)
        ends = np.append(heads[1:], len(text)) - 1
        shifts = source_at[heads] - heads
        match_ends = ends + _common_prefix_lengths(text, ends, ends + shifts, limit)
        positions = np.arange(len(text))
        interval = np.cumsum(source_at >= 0) - 1
        return positions + shifts[interval], np.minimum(
            match_ends[interval] - positions, limit
        )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = sliding_uint64(text)
    max_lengths = np.minimum(len(text) - np.maximum(left, right), limit)
    match_lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for offset in range(0, limit, 8):
        difference = words[left[pending] + offset] ^ words[right[pending] + offset]
        match_lengths[pending] += np.bitwise_count(~difference & (difference - 1)) >> 3
        pending = pending[(difference == 0) & (max_lengths[pending] > offset + 8)]
    return np.minimum(match_lengths, max_lengths)


def label_equal_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Label positions so that two share a label exactly when their next `length` bytes match."""
    sources, match_lengths = RunLengthBwtIndex.build(text).matching_statistics(
        text, length
    )
    labels = np.arange(len(text))
    pending = np.flatnonzero(match_lengths == length)
    labels[pending] = sources[pending]
    while len(pending):
        parents = labels[pending]
        labels[pending] = grandparents = labels[parents]
        pending = pending[grandparents != parents]
    return labels
