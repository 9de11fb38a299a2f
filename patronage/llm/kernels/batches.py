"""Helpers for iterating over Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
PORTION_BYTES = 1 << 17


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one byte array and return it with their offsets."""
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), sizes_to_offsets(
        byte_lengths(texts)
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int = PORTION_BYTES) -> Iterator[slice]:
    """Yield consecutive slices, each exceeding `limit` by less than the size of its last item."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by `key` into tables of complete groups, with their group offsets."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        offsets = find_run_offsets(table[key].to_numpy())[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
        if len(offsets):
            pending = table[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
