"""Split sorted candidates into blocks with summary statistics, and route targets to blocks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import lengths
from patronage.kernels.bounds import GroupSummary
from patronage.kernels.projection import Projector

# Approximate routing chunk size, counted as target ratings plus possible target-block pairs.
ROUTED_VALUES = 300_000


def cut_blocks(
    batches: Iterable[pa.RecordBatch],
    block_cells: int,
    n_partitions: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Assign a `block` id to each candidate in a partition, and add one summary row per block.

    Summary rows have a null candidate.
    """
    for block_idx, candidates in enumerate(_blocks(batches, block_cells)):
        keys = {
            name: candidates[name][0].as_py()
            for name in ("wave", "measure", "partition")
        }
        block_id = block_idx * n_partitions + keys.pop("partition")
        summary = keys | GroupSummary.of(candidates)._asdict() | {"block": block_id}
        with_block_id = candidates.append_column(
            "block", pa.array(np.full(len(candidates), block_id, np.int32))
        )
        tables = pa.Table.from_pylist([summary], schema), with_block_id
        combined = pa.concat_tables(tables, promote_options="default")
        yield from combined.select(schema.names).to_batches()


def _blocks(batches: Iterable[pa.RecordBatch], block_cells: int) -> Iterator[pa.Table]:
    """Yield blocks of consecutive rows with the same `wave` and `measure`.

    A block may exceed `block_cells`, but by less than the size of its last row.
    """
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        sizes = lengths(table["items"])
        keys = (
            (np.cumsum(sizes) - sizes) // block_cells,
            table["wave"],
            table["measure"],
        )
        is_boundary = np.any(
            [key[1:] != key[:-1] for key in map(np.asarray, keys)], axis=0
        )
        starts = [0, *(np.flatnonzero(is_boundary) + 1)]
        yield from (table[start:stop] for start, stop in pairwise(starts))
        buffer = table[starts[-1] :].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def route_tile(targets: pa.Table, summaries: pa.Table) -> Iterator[pa.Table]:
    """Yield targets with the `blocks` that may score above their `floor`; omit those with none."""
    for measure in summaries["measure"].unique().to_pylist():
        measure_targets, measure_summaries = (
            t.filter(t["measure"].to_numpy() == measure) for t in (targets, summaries)
        )
        block_ids = measure_summaries["number"].to_numpy()
        block_summaries = list(_read(measure_summaries))
        chunk_ids = (
            np.cumsum(lengths(measure_targets["items"]) + len(measure_summaries))
            // ROUTED_VALUES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(measure_targets)]
        ):
            yield _route_targets(
                measure, measure_targets[start:stop], block_ids, block_summaries
            )


def _route_targets(
    measure: str,
    targets: pa.Table,
    block_ids: np.ndarray,
    summaries: list[GroupSummary],
) -> pa.Table:
    projector = Projector(targets)
    thresholds = targets["floor"].fill_null(0.0).to_numpy()
    rows_by_block = [
        summary.within_reach(measure, projector, thresholds) for summary in summaries
    ]
    rows = np.concatenate(rows_by_block)
    blocks = np.repeat(block_ids, list(map(len, rows_by_block)))[np.argsort(rows)]
    unique_rows, counts = np.unique(rows, return_counts=True)
    block_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), blocks)
    return targets.take(unique_rows).append_column("blocks", block_lists)


def _read(summaries: pa.Table) -> Iterator[GroupSummary]:
    return map(
        GroupSummary, *(summaries[name].to_numpy() for name in GroupSummary._fields)
    )
