"""Parity sketches, pigeonhole blocking keys and exact Jaccard verification for shingle sets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa

from patronage.llm.kernels.batches import (
    byte_lengths,
    flatten_bytes,
    slice_by_size,
    find_run_offsets,
    rebatch_by_group,
)
from patronage.llm.kernels.key_blocks import HOT_KEY_MARKER, Entries
from patronage.llm.kernels.words import hash_shingles, hash_words, lower_ascii, mix64

# Ratio of the largest to the smallest set size within a size band.
BAND_RATIO = 1.5
# Extra segments beyond the pigeonhole minimum, so that a set can skip its most frequent keys.
SPARE_SHARE, SPARE_SEGMENTS = 0.25, 16

SKETCH_TYPE = "shingles binary, bands array<struct<needed: int, keys: array<bigint>>>"


@dataclass(frozen=True)
class SketchScheme:
    """The shingle size and the Jaccard similarity threshold at which two sets match."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for row_slice in slice_by_size(byte_lengths(texts)):
            data, bounds = flatten_bytes(texts[row_slice])
            words = hash_words(lower_ascii(data), bounds)
            shingles, bounds = hash_shingles(*words, self.shingle_words)
            for start, stop in pairwise(bounds.tolist()):
                sorted_shingles = np.sort(shingles[start:stop])
                yield sorted_shingles[find_run_offsets(sorted_shingles)[:-1]]

    def tolerance(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def band_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per size band, the number of keys a match must share and the segment keys.

        A pair is compared in the band of its smaller set, so a set also emits keys for the bands of
        its smallest possible matches. Empty segments are identical across sets, so they get keys
        only when there are too few non-empty ones.
        """
        size = len(shingles)
        if not size:
            return
        min_match_size = max(
            1, size * self.threshold.numerator // self.threshold.denominator
        )
        for band in range(
            int(log(min_match_size, BAND_RATIO)), int(log(size, BAND_RATIO)) + 1
        ):
            band_max_size = int(BAND_RATIO ** (band + 1)) + 1
            n_segments = (
                int(self.reach(band_max_size) * (1 + SPARE_SHARE)) + SPARE_SEGMENTS
            )
            max_diff = self.reach(min(size, band_max_size))
            parities = _xor_by_segment(shingles, shingles, n_segments)
            used = np.flatnonzero(parities)
            if len(used) <= max_diff:
                used = np.append(used, np.flatnonzero(parities == 0))[: max_diff + 1]
            yield len(used) - max_diff, mix64(
                parities[used] + (used + (band << 32)).view("u8")
            )


def _xor_by_segment(
    shingles: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    segments = np.zeros(n_segments, np.uint64)
    np.bitwise_xor.at(
        segments, (((shingles >> 32) * n_segments) >> 32).view(np.int64), values
    )
    return segments


def build_bit_sketch(shingles: np.ndarray, n_segments: int) -> np.ndarray:
    """Build a parity sketch of 64-bit segments by flipping one bit per shingle."""
    return _xor_by_segment(shingles, np.uint64(1) << (shingles & 63), n_segments)


def set_sizes(scheme: SketchScheme, texts: pa.Array) -> pa.Array:
    """Count the distinct shingles in each text."""
    return pa.array(map(len, scheme.sets(texts)), pa.int64())


def key_entries(
    scheme: SketchScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield each text's blocking keys, with the band's required shared-key count as the payload."""
    for batch in batches:
        for owner, shingles in zip(
            batch["owner"].to_pylist(), scheme.sets(batch["text"])
        ):
            for min_shared, keys in scheme.band_keys(shingles):
                yield Entries(
                    keys, np.full(len(keys), owner), np.full(len(keys), min_shared)
                )


def count_shared(entries: Entries, _bounds: np.ndarray) -> pa.Table:
    """Count one bucket's shared keys by `owner` and `needed`, ignoring hot-key markers."""
    table = pa.table({"owner": entries.owners, "needed": entries.notes})
    groups = table.filter(entries.notes != HOT_KEY_MARKER).group_by(
        table.column_names, use_threads=False
    )
    return groups.aggregate([([], "count_all")]).rename_columns({"count_all": "shared"})


def sketch(scheme: SketchScheme, texts: pa.Array) -> pa.Array:
    """Return each text's serialized shingle set and its blocking keys by band."""
    band_type = pa.struct({"needed": pa.int32(), "keys": pa.list_(pa.int64())})
    rows = (
        (
            shingles.tobytes(),
            [(n, keys.view(np.int64)) for n, keys in scheme.band_keys(shingles)],
        )
        for shingles in scheme.sets(texts)
    )
    return pa.array(
        rows, pa.struct({"shingles": pa.binary(), "bands": pa.list_(band_type)})
    )


class Tile:
    """A bounded group of similarly sized shingle sets, with their bit sketches."""

    def __init__(self, scheme: SketchScheme, shingles: pa.ChunkedArray):
        self.scheme = scheme
        self.sets = [
            np.frombuffer(packed, np.uint64) for packed in shingles.to_pylist()
        ]
        self.sizes = np.array([len(hashes) for hashes in self.sets])
        n_segments = scheme.reach(int(self.sizes.max())) + 1
        self.sketches = np.array(
            [build_bit_sketch(hashes, n_segments) for hashes in self.sets]
        )

    def plausible(self, i: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by sketch Hamming distance to set `i`, likeliest matches first."""
        distance = np.bitwise_count(self.sketches[candidates] ^ self.sketches[i]).sum(
            1, np.int64
        )
        excess = distance - self.scheme.tolerance(
            self.sizes[candidates] + self.sizes[i]
        )
        return candidates[excess <= 0][np.argsort(excess[excess <= 0])]

    def linked(self, i: int, j: int) -> bool:
        """Check whether the exact Jaccard similarity of sets `i` and `j` meets the threshold."""
        difference = np.setxor1d(self.sets[i], self.sets[j], assume_unique=True)
        return len(difference) <= self.scheme.tolerance(self.sizes[i] + self.sizes[j])


def connect(
    scheme: SketchScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each connected component within a tile with its smallest root.

    Sets that already share a root are not compared. `shingles` is returned only for rows where
    `goes_on` is true, and is null otherwise.
    """
    for table, bounds in rebatch_by_group(batches, "tile"):
        all_roots = table["root"].to_numpy().copy()
        for start, stop in pairwise(bounds):
            tile = Tile(scheme, table["shingles"][start:stop])
            roots = all_roots[start:stop]
            for i in range(1, len(roots)):
                for j in tile.plausible(i, np.flatnonzero(roots[:i] != roots[i])):
                    if roots[i] != roots[j] and tile.linked(i, j):
                        min_root, max_root = sorted(roots[[i, j]])
                        roots[roots == max_root] = min_root
        indices = pa.array(np.arange(len(table)), mask=~table["goes_on"].to_numpy())
        labeled = table.select(["leader", "node"]).append_column("root", [all_roots])
        yield from labeled.append_column(
            "shingles", table["shingles"].take(indices)
        ).to_batches()


def list_links(
    scheme: SketchScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge for every matching pair of nodes within a tile."""
    for table, bounds in rebatch_by_group(batches, "tile"):
        for start, stop in pairwise(bounds):
            tile = Tile(scheme, table["shingles"][start:stop])
            pairs = [
                (i, j)
                for i in range(stop - start)
                for j in tile.plausible(i, np.arange(i))
                if tile.linked(i, j)
            ]
            if pairs:
                low, high = np.sort(
                    table["node"][start:stop].to_numpy()[np.array(pairs)]
                ).T
                yield pa.record_batch({"low": low, "high": high})
