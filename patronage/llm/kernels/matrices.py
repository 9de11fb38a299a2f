"""Convert vectors to dense matrices, and serialize arrays as single binary values."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import flatten, lengths

PACKED_SCHEMA = "packed binary"


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Build a dense matrix with one row per vector, zero-padded to `width`."""
    sizes = lengths(vectors)
    if (max_size := sizes.max(initial=0)) > width:
        raise ValueError(
            f"a vector has {max_size} components, and the model only {width}"
        )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < sizes[:, None]] = flatten(vectors)
    return matrix


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest of int8, int16 and float32 that preserves every value, if any does."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next(
            (cast for cast in candidates if np.array_equal(cast, values)), values
        )


def pack_each(
    prepare: Callable[[pa.Array], Any], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `prepare` to each non-empty vector batch and yield the pickled result as one row."""
    return (_packed(prepare(batch.column(0))) for batch in batches if len(batch))


def add_each(
    term: Callable[[Any], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the sum of `term` over all packed rows, or nothing for empty input."""
    terms = (
        term(pickle.loads(row.as_buffer()))
        for batch in batches
        for row in batch["packed"]
    )
    if (first := next(terms, None)) is not None:
        yield _packed(sum(terms, first))


def _packed(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(value)]})
