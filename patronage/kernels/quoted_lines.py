"""Reassemble CSV records, including multiline records, from the lines of file splits.

A line is unbalanced if it has an odd number of quotes. A multiline record runs from one unbalanced
line to the next. Each input row has a `line` column, and its other columns identify the split.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def survey_splits(batches: Batches, max_bytes: int) -> Batches:
    """Yield each split's unbalanced line count (`n_odd`) and its boundary fragments.

    `head` ends with the first unbalanced line and `tail` starts with the last. A fragment longer
    than `max_bytes` cannot be part of a record and is set to null.
    """
    for split_info, runs in _iter_splits(batches):
        n_odd, head, tail = (
            0,
            b"" if split_info["split_start"][0].as_py() else None,
            None,
        )
        for lines in runs:
            odd_idx = np.flatnonzero(_has_odd_quote_count(lines))
            if n_odd == 0:
                head = _extend_fragment(
                    head, lines[: odd_idx[0] + 1] if len(odd_idx) else lines, max_bytes
                )
            prefix, tail_lines = (
                (b"", lines[odd_idx[-1] :]) if len(odd_idx) else (tail, lines)
            )
            n_odd, tail = n_odd + len(odd_idx), _extend_fragment(
                prefix, tail_lines, max_bytes
            )
        fragments = (pa.array([fragment], pa.binary()) for fragment in (head, tail))
        columns = [*split_info.columns, pa.array([n_odd]), *fragments]
        yield pa.record_batch(
            columns, [*split_info.column_names, "n_odd", "head", "tail"]
        )


def inner_records(batches: Batches, header: bytes, max_bytes: int) -> Batches:
    """Yield the records fully contained in each split, given its `starts_quoted` flag."""
    for split_info, runs in _iter_splits(batches):
        [split] = split_info.to_pylist()
        has_header = split["split_start"] == 0
        in_quotes = bool(split["starts_quoted"])
        pending_lines = None if in_quotes else []
        for lines in runs:
            if has_header:
                if _normalize_header(lines[0].as_py()) != _normalize_header(header):
                    raise ValueError(
                        f"{split['file_path']} does not have the header {header}"
                    )
                has_header, lines = False, lines[1:]
            is_quote_open = np.logical_xor.accumulate(
                np.append(in_quotes, _has_odd_quote_count(lines))
            )
            record_ends = np.flatnonzero(~is_quote_open[1:]) + 1
            in_quotes = is_quote_open[-1]
            if len(record_ends):
                records = _join_lines(lines, record_ends)
                if pending_lines is not None:
                    first = b"\n".join(
                        [*pending_lines, *lines[: record_ends[0]].to_pylist()]
                    )
                    records = pa.concat_arrays([pa.array([first]), records])
                yield split_info.take(np.zeros(len(records), int)).append_column(
                    "record", records
                )
                pending_lines = []
                lines = lines[record_ends[-1] :]
            if pending_lines is not None:
                pending_lines += lines.to_pylist()
                if sum(map(len, pending_lines)) > max_bytes:
                    raise ValueError(
                        f"{split['file_path']} has a quote that is not closed"
                    )


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Yield each split's metadata row and an iterator over its runs of consecutive lines."""
    for split_info, runs in groupby(_iter_line_runs(batches), itemgetter(0)):
        yield split_info, map(itemgetter(1), runs)


def _iter_line_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in filter(len, batches):
        keys = batch["file_path"], batch["split_start"]
        changes = pc.indices_nonzero(
            pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
        )
        for start, stop in pairwise(
            [0, *(changes.to_numpy() + 1).tolist(), len(batch)]
        ):
            yield batch.drop_columns("line").take([start]), batch["line"][start:stop]


def _has_odd_quote_count(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2 == 1


def _join_lines(lines: pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")


def _extend_fragment(
    fragment: bytes | None, lines: pa.Array, max_bytes: int
) -> bytes | None:
    if fragment is not None:
        fragment += _join_lines(lines, [0, len(lines)])[0].as_py() + b"\n"
    return fragment if fragment and len(fragment) <= max_bytes else None


def _normalize_header(header: bytes) -> bytes:
    return header.translate(None, b'"\r').lower()
