"""Cluster vectors into sectors by direction and bound their inner products with cones.

A cone has an `axis`, a `spread` (the maximum angle from a member to the axis) and `longest` (the
maximum member norm). A member's angle to a target is at least the axis's angle minus the spread.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import to_list_array, to_matrix

CONE_FIELDS = "axis array<double>, spread double, longest double"
CHUNK_VALUES = 500_000
_POWER_STEPS, _REFITS = 8, 3
# Added to every cosine in a bound to allow for floating-point error in the angles.
_BOUND_TOLERANCE = 1e-5


def fit_axes(sample: np.ndarray, n_axes: int) -> np.ndarray:
    """Fit up to `n_axes` centroid directions to the sample, keeping similar axes adjacent."""
    units = _unit_vectors_and_norms(sample)[0]
    clusters, inertias = [units], [_inertia(units)]
    while (
        len(clusters) < n_axes
        and inertias[worst := np.argmax(inertias)] > _BOUND_TOLERANCE
    ):
        halves = _bisect_cluster(clusters[worst])
        clusters[worst : worst + 1], inertias[worst : worst + 1] = halves, map(
            _inertia, halves
        )
    axes = _unit_vectors_and_norms(
        np.array([cluster.sum(axis=0) for cluster in clusters])
    )[0]
    for _ in range(_REFITS):
        sums = _BOUND_TOLERANCE * axes
        np.add.at(sums, _find_nearest_axis(axes, units), units)
        axes = _unit_vectors_and_norms(sums)[0]
    return axes


def assign_sectors(axes: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return the index of each vector's nearest axis by angular distance."""
    return pa.array(
        _find_nearest_axis(
            axes, _unit_vectors_and_norms(to_matrix(vectors, axes.shape[1]))[0]
        ),
        pa.int32(),
    )


def compute_bounding_cones(n_dims: int, table: pa.Table) -> pa.Table:
    """Compute one bounding cone for the `vector` values in each `sector`."""
    units, norms = _unit_vectors_and_norms(to_matrix(table["vector"], n_dims))
    sectors, cone_idx = np.unique(table["sector"].to_numpy(), return_inverse=True)
    sums, (spread, max_norms) = np.zeros((len(sectors), n_dims)), np.zeros(
        (2, len(sectors))
    )
    np.add.at(sums, cone_idx, units)
    axes = _unit_vectors_and_norms(sums)[0]
    np.maximum.at(
        spread,
        cone_idx,
        _cosines_to_angles((units * axes[cone_idx]).sum(axis=1)) * (norms > 0),
    )
    np.maximum.at(max_norms, cone_idx, norms)
    return pa.table(
        {"axis": to_list_array(axes), "spread": spread, "longest": max_norms}
    )


def reachable_blocks(targets: pa.Table, cones: pa.Table) -> Iterator[pa.Table]:
    """Yield the `blocks` whose upper bound reaches each target's `floor`, if there are any."""
    cones = cones.sort_by("candidate")
    blocks, starts = np.unique(cones["candidate"].to_numpy(), return_index=True)
    spread = cones["spread"].to_numpy()
    max_norms = cones["longest"].to_numpy()
    for chunk, norms, cosines in _iter_axis_cosines(targets, cones):
        min_angles = np.clip(_cosines_to_angles(cosines) - spread, 0, np.pi / 2)
        upper_bounds = np.outer(norms, max_norms) * (
            np.cos(min_angles) + _BOUND_TOLERANCE
        )
        is_pruned = upper_bounds < chunk["floor"].fill_null(-np.inf).to_numpy()[:, None]
        rows, columns = np.nonzero(~np.logical_and.reduceat(is_pruned, starts, axis=1))
        target_rows, offsets = np.unique(rows, return_index=True)
        block_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(rows)), blocks[columns]
        )
        yield pa.table(
            {"target": chunk["target"].take(target_rows), "blocks": block_lists}
        )


def likeliest_blocks(targets: pa.Table, cones: pa.Table) -> Iterator[pa.Table]:
    """Yield each target's best `block`, scoring each cone by its axis scaled to its max norm."""
    blocks = cones["candidate"].to_numpy()
    max_norms = cones["longest"].to_numpy()
    for chunk, _, cosines in _iter_axis_cosines(targets, cones):
        estimates = cosines * max_norms
        best = {
            "block": blocks[estimates.argmax(axis=1)],
            "promise": estimates.max(axis=1),
        }
        yield pa.table({"target": chunk["target"], **best})


def _iter_axis_cosines(targets: pa.Table, cones: pa.Table) -> Iterator[tuple]:
    """Yield chunks of targets with their vector norms and cosine similarities to all axes."""
    axes = to_matrix(cones["axis"], len(cones["axis"][0]))
    chunk_rows = max(CHUNK_VALUES // max(axes.shape), 1)
    for start in range(0, len(targets), chunk_rows):
        chunk = targets.slice(start, chunk_rows)
        units, norms = _unit_vectors_and_norms(
            to_matrix(chunk["vector"], axes.shape[1])
        )
        yield chunk, norms, units @ axes.T


def _bisect_cluster(units: np.ndarray) -> list[np.ndarray]:
    """Split the rows in two at the best threshold along their first principal component."""
    centred = units - units.mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_STEPS):
        projections = centred @ (
            centred.T @ (projections / np.linalg.norm(projections))
        )
    order = np.argsort(projections)
    n_left = np.arange(1, len(units))
    gains = np.square(np.cumsum(projections[order])[:-1]) / (n_left * n_left[::-1])
    return np.split(units[order], [gains.argmax() + 1])


def _inertia(units: np.ndarray) -> float:
    return np.square(units - units.mean(axis=0)).sum() if len(units) else 0.0


def _find_nearest_axis(axes: np.ndarray, units: np.ndarray) -> np.ndarray:
    chunks = np.array_split(units, len(units) * len(axes) // CHUNK_VALUES + 1)
    return np.concatenate([(chunk @ axes.T).argmax(axis=1) for chunk in chunks])


def _unit_vectors_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's unit vector and norm, scaling to avoid overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    scaled_norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.maximum(scaled_norms, 1), (scaled_norms * max_abs).ravel()


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
