"""Pack hashed keys into binary blocks for shuffling, and find keys shared by distinct entries.

Most keys in a corpus are unique, and one row per key would cost several times the key size. An
entry consists of an unsigned 64-bit key, a 64-bit owner id and a payload (`notes`) from 0 to
2^31 - 1. The key's upper 32 bits select its bucket and only the lower 32 bits are shuffled, so
collisions can cause a few false positives, but never false negatives.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronage.llm.kernels.batches import sizes_to_offsets, find_run_offsets

BLOCK_SCHEMA = "bucket bigint, keys binary, owners binary, notes binary, buckets binary"
ENTRIES_PER_BATCH = 1 << 19
# Sentinel payload for an entry that has no owner and only flags its key as hot in some batch.
HOT_KEY_MARKER = -1


class Entries(NamedTuple):
    """Parallel arrays of keys, owner ids and payloads, with one element per entry."""

    keys: np.ndarray
    owners: np.ndarray
    notes: np.ndarray


_PACKED_TYPES = {"keys": "<u4", "owners": "<i8", "notes": "<i4"}
_BUCKET_TYPE = {"buckets": "<u4"}


def pack(
    chunks: Iterable[Entries], n_buckets: int, span: int = 1
) -> Iterator[pa.RecordBatch]:
    """Pack entries into blocks, each covering a range of `span` buckets."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.keys)
        if n_buffered >= ENTRIES_PER_BATCH:
            yield _partition_entries(
                Entries(*map(np.concatenate, zip(*buffer))), n_buckets, span
            )
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _partition_entries(
            Entries(*map(np.concatenate, zip(*buffer))), n_buckets, span
        )


def refine(blocks: Iterable[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Repartition blocks, already sorted by bucket range, into narrower ranges."""
    buffer, n_buffered = [], 0
    for batch in chain(blocks, [None]):
        if batch is not None:
            buffer.append(_unpack_blocks(batch, _PACKED_TYPES | _BUCKET_TYPE))
            n_buffered += len(buffer[-1][0])
        if n_buffered and (batch is None or n_buffered >= ENTRIES_PER_BATCH):
            *fields, buckets = map(np.concatenate, zip(*buffer))
            yield _blocks(Entries(*fields), buckets, span)
            buffer, n_buffered = [], 0


def _partition_entries(entries: Entries, n_buckets: int, span: int) -> pa.RecordBatch:
    """Bucket entries by key, salting hot keys to avoid skew.

    Each hot key gets a marker in both its original bucket and its salted bucket.
    """
    unique_keys, counts = np.unique(entries.keys, return_counts=True)
    hot_keys = unique_keys[counts > max(1, len(entries.keys) // (4 * n_buckets))]
    is_salted = np.append(
        np.isin(entries.keys, hot_keys), np.repeat([False, True], len(hot_keys))
    )
    markers = np.full(2 * len(hot_keys), HOT_KEY_MARKER)
    with_markers = Entries(
        *map(np.append, entries, (np.tile(hot_keys, 2), markers, markers))
    )

    salt = unique_keys.sum() >> np.uint64(32)
    return _blocks(
        with_markers, ((with_markers.keys >> 32) + is_salted * salt) % n_buckets, span
    )


def _blocks(entries: Entries, buckets: np.ndarray, span: int) -> pa.RecordBatch:
    """Serialize one block per bucket range, storing per-entry `buckets` only if `span` > 1."""
    range_ids = buckets // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    bounds = find_run_offsets(range_ids[order])
    blocks = {"bucket": range_ids[order[bounds[:-1]]].astype(np.int64)}
    for (name, dtype), values in zip(
        (_PACKED_TYPES | _BUCKET_TYPE).items(), [*entries, buckets]
    ):
        packed = (
            values.astype(dtype)[order]
            if span > 1 or name in _PACKED_TYPES
            else values[:0]
        )
        blocks[name] = [
            packed[start:stop].tobytes() for start, stop in pairwise(bounds)
        ]
    return pa.record_batch(blocks)


def _unpack_blocks(
    blocks: pa.Table | pa.RecordBatch, dtypes: dict[str, str]
) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtypes[name])
        for name in dtypes
    ]


def find_shared_entries(blocks: pa.Table) -> tuple[Entries, np.ndarray]:
    """Find the entries in one bucket whose key has multiple distinct (owner, payload) pairs.

    Return the entries grouped by key, and the group offsets.
    """
    keys, owners, notes = _unpack_blocks(blocks, _PACKED_TYPES)
    order = np.argsort(keys)
    keys = keys[order]
    owners = owners[order]
    notes = notes[order]
    bounds = find_run_offsets(keys)
    differs = (keys[1:] == keys[:-1]) & (
        (owners[1:] != owners[:-1]) | (notes[1:] != notes[:-1])
    )
    shared = np.logical_or.reduceat(np.append(differs, False), bounds[:-1])
    mask = np.repeat(shared, np.diff(bounds))
    return Entries(keys[mask], owners[mask], notes[mask]), sizes_to_offsets(
        np.diff(bounds)[shared]
    )
