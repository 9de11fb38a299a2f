"""Per-block partial products with a covariance matrix, without materializing the matrix.

A block stores its vectors as offsets from a common origin. This avoids precision loss for data far
from zero and keeps integer sums exact. `shift` is the mean of all offsets.
"""

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import to_list_array
from patronage.llm.kernels.matrices import to_matrix, downcast_lossless


def offsets_from(origin: np.ndarray, vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a block of offsets from `origin`."""
    return downcast_lossless(to_matrix(vectors, len(origin), float) - origin)


def sums_and_count(offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each dimension, followed by the vector count."""
    return np.append(offsets.sum(axis=0, dtype=float), len(offsets))


def scatter_times(
    shift: np.ndarray, directions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute `X'X Q` for the centered vectors `X` and the directions `Q`."""
    centered = offsets - shift
    return centered.T @ (centered @ directions)


def squares(
    shift: np.ndarray, projection: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the flattened projected scatter matrix, followed by the centered sum of squares."""
    centered = offsets - shift
    projected = centered @ projection
    return np.append(projected.T @ projected, np.square(centered).sum())


def project(
    origin: np.ndarray, shift: np.ndarray, projection: np.ndarray, vectors: pa.Array
) -> pa.Array:
    """Center each vector and multiply it by the projection matrix."""
    return to_list_array(
        (to_matrix(vectors, len(origin), float) - origin - shift) @ projection
    )
