"""Product quantization of integer vectors using distance lookup tables.

Each dimension of a block has low cardinality. Squared differences between its distinct values and
all centroids are precomputed, so a subvector's distances are the sum of one table row per
dimension. Codebooks are indexed by subspace, centroid and dimension within the subspace.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import to_list_array
from patronage.llm.kernels.batches import flatten_bytes
from patronage.llm.kernels.matrices import to_matrix

CODE_TYPE = "code binary, error bigint"
# Dictionary encoding per dimension: the distinct values and each row's index into them.
Dictionaries = list[tuple[np.ndarray, np.ndarray]]


def dictionaries_of(width: int, vectors: pa.Array) -> Dictionaries:
    """Dictionary-encode each dimension. Dictionaries are per block, which bounds their size."""
    matrix = to_matrix(vectors, width, np.int64)
    limit = isqrt((2**61 - 1) // max(width, 1))
    if matrix.min(initial=0) < -limit or matrix.max(initial=0) > limit:
        raise OverflowError(
            f"components beyond {limit} may give distances of over 64 bits"
        )
    columns = (np.unique(column, return_inverse=True) for column in matrix.T)
    return [
        (values, codes.astype(np.min_scalar_type(len(values))))
        for values, codes in columns
    ]


def _find_nearest_entries(
    codebooks: np.ndarray, block: Dictionaries
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's nearest centroid (the first on ties) and squared distance, per subspace."""
    dimensions = iter(block)
    for codebook in codebooks:
        distances = 0
        for centroid_coords, (values, codes) in zip(codebook.T, dimensions):
            distances += np.square(values[:, None] - centroid_coords).take(
                codes, axis=0
            )
        nearest = distances.argmin(axis=1)
        yield nearest, distances[np.arange(len(nearest)), nearest]


def assigned_sums(codebooks: np.ndarray, block: Dictionaries) -> np.ndarray:
    """Return the sum of the subvectors assigned to each centroid, followed by their count.

    The result holds Python integers, so aggregating across blocks cannot overflow.
    """
    n_subspaces, n_centroids, sub_dim = codebooks.shape
    sums = np.zeros((n_subspaces, n_centroids, sub_dim + 1), np.int64)
    dimensions = iter(block)
    for subspace, (nearest, _) in enumerate(_find_nearest_entries(codebooks, block)):
        sums[subspace, :, -1] = np.bincount(nearest, minlength=n_centroids)
        for dim, (values, codes) in zip(range(sub_dim), dimensions):
            np.add.at(sums[subspace, :, dim], nearest, values[codes])
    return sums.astype(object)


def encode(codebooks: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return each vector's `code` (one byte per subspace) and squared quantization `error`."""
    n_subspaces, _, sub_dim = codebooks.shape
    block = dictionaries_of(n_subspaces * sub_dim, vectors)
    codes = np.zeros((len(vectors), n_subspaces), np.uint8)
    errors = np.zeros(len(vectors), np.int64)
    for subspace, (nearest, distances) in enumerate(
        _find_nearest_entries(codebooks, block) if block else ()
    ):
        codes[:, subspace] = nearest
        errors += distances
    packed = pa.Array.from_buffers(
        pa.binary(n_subspaces), len(codes), [None, pa.py_buffer(codes)]
    )
    return pa.StructArray.from_arrays(
        [packed.cast(pa.binary()), errors], ["code", "error"]
    )


def decode(codebooks: np.ndarray, codes: pa.Array) -> pa.Array:
    """Reconstruct vectors by concatenating the centroids that each code references."""
    data, offsets = flatten_bytes(codes)
    if (np.diff(offsets) != len(codebooks)).any():
        raise ValueError(f"a code must have {len(codebooks)} bytes")
    return to_list_array(
        codebooks[np.arange(len(codebooks)), data.reshape(-1, len(codebooks))]
    )
