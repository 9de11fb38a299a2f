"""Release unused memory to the operating system after a kernel runs.

An executor keeps several Python workers per core. Without this, each worker would retain the peak
memory of its largest block, even while idle.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory from Arrow's default and system pools.

    The system pool is the C allocator, which NumPy also uses.
    """
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def releasing(kernel: Callable[..., Iterable], *arguments: object) -> Iterator:
    """Yield all of the kernel's output, then call `release_memory`."""
    yield from kernel(*arguments)
    release_memory()
