"""Partition passages into index shards by anchor, and mark duplicate spans within each shard.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash
among its n-grams of the anchor length, so equal windows share an anchor, as do most adjacent ones.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.kernels.arrays import owners, spans
from patronage.llm.kernels.batches import (
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
    find_run_offsets,
    rebatch_by_group,
)
from patronage.llm.kernels.key_blocks import HOT_KEY_MARKER, Entries
from patronage.llm.kernels.run_index import label_equal_windows
from patronage.llm.kernels.words import GOLDEN_GAMMA, sliding_uint64, mix64

# Texts are processed in chunks of this many windows, so a window range fits in one entry payload.
WINDOWS_PER_CHUNK = 1 << 15
# Anchors from this many consecutive windows of a chunk share a partition key (`home`).
HOME_WINDOWS = 1 << 10
# Small shards are indexed together up to this size.
_INDEX_BYTES = 1 << 16

CUT_RESULT_TYPE = (
    "kept_bytes binary, removed_spans array<struct<start: bigint, end: bigint>>"
)


def anchor_entries(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield one entry for each run of windows in a chunk that share an anchor."""
    for batch in batches:
        for row_slice in slice_by_size(
            byte_lengths(batch["content"]), WINDOWS_PER_CHUNK
        ):
            data, bounds = flatten_bytes(batch["content"][row_slice])
            ngrams = _hash_ngrams(data, anchor_length)
            anchors = _sliding_minimum(ngrams, length - anchor_length + 1)
            splits = np.union1d(
                find_run_offsets(anchors),
                np.append(bounds[:-1], bounds[1:] - length + 1),
            )
            # A run can only contain an internal duplicate if its anchor recurs; split it in two.
            repeats = (
                np.flatnonzero(ngrams[len(ngrams) - len(anchors) + 1 :] == anchors[:-1])
                + 1
            )
            splits = np.union1d(
                splits, repeats[find_run_offsets(np.searchsorted(splits, repeats))[:-1]]
            )
            chunk_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
            payloads = (
                (splits[:-1] - bounds[chunk_idx]) * WINDOWS_PER_CHUNK
                + np.diff(splits)
                - 1
            )
            valid = splits[:-1] + length <= bounds[chunk_idx + 1]
            owner_ids = batch["owner"][row_slice].to_numpy()[chunk_idx]
            yield Entries(
                mix64(anchors[splits[:-1][valid]]), owner_ids[valid], payloads[valid]
            )


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    width = min(8, length)
    hashes = (
        sliding_uint64(data)[: len(data) - width + 1] << (64 - 8 * width)
    ) * GOLDEN_GAMMA
    while step := min(width, length - width):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_GAMMA + hashes[
            step:
        ]
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while step := min(width, length - width):
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def assign_homes(entries: Entries, bounds: np.ndarray) -> pa.Table:
    """Assign all entries with the same anchor one partition key (`home`): their minimum location.

    Adjacent anchors of a duplicated passage therefore get the same key, so the passage is shuffled
    as one row. A hot anchor spans several buckets, so the anchor itself is its partition key.
    """
    is_marker = entries.notes == HOT_KEY_MARKER
    starts = bounds[:-1]
    n_keys = WINDOWS_PER_CHUNK // HOME_WINDOWS
    locations = (entries.owners & -n_keys) + entries.notes // (
        WINDOWS_PER_CHUNK * HOME_WINDOWS
    )
    is_hot = np.logical_or.reduceat(is_marker, starts)
    partition_keys = np.where(
        is_hot, entries.keys[starts], np.minimum.reduceat(locations, starts)
    )
    partition_keys = np.repeat(partition_keys, np.diff(bounds))
    table = pa.table(
        {"owner": entries.owners, "note": entries.notes, "home": partition_keys}
    )
    return table.filter(~is_marker)


def cut_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each chunk's passages: maximal runs of windows with the same partition key."""
    for batch in batches:
        ranges = pc.list_flatten(batch["ranges"])
        row = owners(batch["ranges"])
        first, n_extra = np.divmod(ranges.field("note").to_numpy(), WINDOWS_PER_CHUNK)
        last = first + n_extra
        keys = ranges.field("home").to_numpy()
        same_run = (
            (row[1:] == row[:-1])
            & (keys[1:] == keys[:-1])
            & (first[1:] == last[:-1] + 1)
        )
        is_start = np.append(True, ~same_run)
        is_end = np.append(~same_run, True)
        passages = _extract_excerpts(
            batch, row[is_start], first[is_start], last[is_end] + length
        )
        yield passages.append_column("home", pa.array(keys[is_start]))


def _extract_excerpts(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    contents = source["content"].to_pylist()
    offsets = source["start"].to_numpy()[rows]
    slices = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return pa.record_batch(
        {
            "doc": source["doc"].take(rows),
            "variant": source["variant"].take(rows),
            "start": offsets + starts,
            "content": pa.array(
                [contents[row][a:b] for row, a, b in slices], pa.binary()
            ),
        }
    )


def mark_repeats(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passage spans whose windows also occur earlier in the shard, flagged `repeated`.

    If a passage's partition key is `split` across shards, its other spans are returned as well.
    """
    for table, bounds in rebatch_by_group(batches, "shard"):
        shard_sizes = np.diff(sizes_to_offsets(byte_lengths(table["content"]))[bounds])
        for shard_slice in slice_by_size(shard_sizes, _INDEX_BYTES):
            shard = table[
                bounds[shard_slice.start] : bounds[shard_slice.stop]
            ].combine_chunks()
            sort_keys = [(name, "ascending") for name in ("doc", "variant", "start")]
            yield from _mark_shard_repeats(
                shard.sort_by(sort_keys).to_batches()[0], length
            )


def _mark_shard_repeats(
    passages: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    doc, variant, start = (
        passages[name].to_numpy() for name in ("doc", "variant", "start")
    )
    is_new_doc = np.append(True, (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1]))
    offsets = (np.cumsum(is_new_doc) << 32) + start

    # Deduplicate passages before indexing; identical passages reuse the matches of one copy.
    encoded = passages["content"].dictionary_encode()
    data, bounds = flatten_bytes(encoded.dictionary)
    n_windows = np.maximum(byte_lengths(passages["content"]) - length + 1, 0)
    labels = label_equal_windows(np.append(data, np.uint8(1)), length)
    labels = labels[spans(bounds[encoded.indices.to_numpy()], n_windows)]
    window_offsets = spans(offsets, n_windows)
    min_offsets = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_offsets, labels, window_offsets)
    repeated = window_offsets > min_offsets[labels]

    row = np.repeat(np.arange(len(passages)), n_windows)
    run_bounds = find_run_offsets(2 * row + repeated)
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    is_new = np.append(
        True, (offsets[1:] != offsets[:-1]) | (n_windows[1:] != n_windows[:-1])
    )
    needs_recheck = passages["split"].to_numpy(zero_copy_only=False) & is_new
    selected = repeated[first] | needs_recheck[row[first]]
    first, last, rows = first[selected], last[selected], row[first[selected]]
    ranges = (
        window_offsets[first] - offsets[rows],
        window_offsets[last] - offsets[rows] + length,
    )
    yield _extract_excerpts(passages, rows, *ranges).append_column(
        "repeated", pa.array(repeated[first])
    )


def cut_out(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Remove the marked spans from each text, returning the remaining bytes and the merged spans.

    Each text's `marks` must be sorted by start offset.
    """
    flat_marks = pc.list_flatten(marks)
    row_offsets = owners(marks) << 32
    starts = row_offsets + flat_marks.field("start").to_numpy()
    max_ends = np.maximum.accumulate(row_offsets + flat_marks.field("end").to_numpy())
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    bounds = np.searchsorted(starts[is_boundary[:-1]], np.arange(len(texts) + 1) << 32)
    starts, ends = (
        starts[is_boundary[:-1]] & 0xFFFFFFFF,
        max_ends[is_boundary[1:]] & 0xFFFFFFFF,
    )

    def remove_spans(text: pa.Scalar, low: int, high: int) -> bytes:
        content = text.as_py()
        gaps = zip([0, *ends[low:high]], [*starts[low:high], None])
        return b"".join(content[start:end] for start, end in gaps)

    kept_bytes = pa.array(map(remove_spans, texts, bounds, bounds[1:]), pa.binary())
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed_spans = pa.ListArray.from_arrays(bounds, merged_spans)
    return pa.StructArray.from_arrays(
        [kept_bytes, removed_spans], ["kept_bytes", "removed_spans"]
    )
