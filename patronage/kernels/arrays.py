"""Helpers for converting between Arrow tables and flat NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def owners(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(lists)), lengths(lists))


def to_list_array(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow list array, with one list per index of the first axis."""
    width = np.prod(array.shape[1:])
    return pa.ListArray.from_arrays(np.arange(len(array) + 1) * width, array.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to the rows of a float64 matrix, truncated or zero-padded to `width`."""
    sizes = lengths(lists)
    columns = spans(np.zeros_like(sizes), sizes)
    in_bounds = columns < width
    matrix = np.zeros((len(lists), width))
    matrix[owners(lists)[in_bounds], columns[in_bounds]] = flatten(lists)[in_bounds]
    return matrix


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def top_k_per_row(
    rows: np.ndarray, order: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 0-based ranks of the top `limit` entries in each row.

    `order` must sort the entries by row, then by rank.
    """
    counts = np.bincount(rows)
    ranks = spans(np.zeros_like(counts), counts)
    return order[ranks < limit], ranks[ranks < limit]


def build_match_lists(
    targets: pa.Table, rows: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Group `fields` into one `matches` list per target in `rows`, which must be ascending."""
    unique_rows, starts = np.unique(rows, return_index=True)
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    matches = pa.ListArray.from_arrays(np.append(starts, len(rows)), entries)
    return (
        targets.select(["target", "block"])
        .take(unique_rows)
        .append_column("matches", matches)
    )
