"""Handing freed memory back when a task ends, since its Python worker outlives it."""

from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """The system pool is the C allocator, which NumPy and the tokenizers use as well."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def releasing_memory(
    kernel: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """The kernel, followed by `release_memory`."""

    def run(batches: Batches) -> Batches:
        yield from kernel(batches)
        release_memory()

    return run
