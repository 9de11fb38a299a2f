"""Run a kernel on a single tile."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from patronage.kernels.memory import release_memory

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

# Exactly one of these two struct columns is non-null in each row of a tile.
SIDES = "left", "right"
# Memory used by tiles up to this size is retained for reuse by the next tile.
SMALL_TILE_BYTES = 500_000


def run_tile(
    kernel: Kernel, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the kernel on a tile, yielding each result before computing the next."""
    left, right = _split_sides(batches)
    n_bytes = left.nbytes + right.nbytes
    if len(left) and len(right):
        yield from _conform_to_schema(kernel(left, right), schema)
    del left, right
    if n_bytes > SMALL_TILE_BYTES:
        release_memory()


def _split_sides(batches: Iterable[pa.RecordBatch]) -> list[pa.Table]:
    pairs = [
        [pa.RecordBatch.from_struct_array(batch[side].drop_null()) for side in SIDES]
        for batch in batches
    ]
    return [
        pa.Table.from_batches(filter(len, chunks), chunks[0].schema)
        for chunks in zip(*pairs)
    ]


def _conform_to_schema(
    results: Iterable[pa.Table], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    empty = schema.empty_table()
    for result in results:
        padded = pa.concat_tables([empty, result], promote_options="default")
        yield from filter(len, padded.select(schema.names).to_batches())
