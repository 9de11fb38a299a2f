"""Cosine and Pearson similarity search over candidates that all rated the same items.

Targets that rated the same subset of those items share a subspace. After projection onto it and L2
normalization, two profiles score above f only if they are within `sqrt(2 - 2f)` of each other.
Candidates are therefore split recursively at the median of their widest axis, as in a k-d tree, and
each target visits only the nodes that its cone intersects.
"""

from collections.abc import Iterator

import numpy as np

from patronage.kernels.similarity import CHUNK_VALUES, MIN_SPREAD, Hits

# A node with at most this many candidates, or this many pairs, is scored instead of split.
LEAF_PROFILES, LEAF_PAIRS = 8, 8_000


def score_item_set(
    measure: str, targets: np.ndarray, candidates: np.ndarray, floor: np.ndarray
) -> Iterator[Hits]:
    """Yield batches of pairs scoring above the target's `floor`. Unrated target items are NaN."""
    buffer, n_buffered = [], 0
    for hits in _score_by_common_items(measure, targets.T, candidates.T, floor):
        buffer.append(hits)
        if (n_buffered := n_buffered + len(hits[0])) > CHUNK_VALUES:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _score_by_common_items(
    measure: str, targets: np.ndarray, candidates: np.ndarray, floor: np.ndarray
) -> Iterator[Hits]:
    is_rated = ~np.isnan(targets)
    unit_vectors = _to_unit_vectors(measure, targets)
    eligible = np.flatnonzero(unit_vectors.any(axis=0) & (floor < 1))
    bitmasks = ((1 << np.arange(len(targets))) @ is_rated)[eligible]
    order = np.argsort(bitmasks)
    for rows in filter(
        len, np.split(eligible[order], np.flatnonzero(np.diff(bitmasks[order])) + 1)
    ):
        is_common = is_rated[:, rows[0]]
        thresholds = floor[rows]
        x = unit_vectors.take(rows, axis=1)[is_common]
        y = _to_unit_vectors(measure, candidates[is_common])
        for x_idx, y_idx in leaves(x, y, np.sqrt(2 - 2 * thresholds)):
            scores = y.take(y_idx, axis=1).T @ x.take(x_idx, axis=1)
            if len(pairs := np.flatnonzero(scores > thresholds[x_idx])):
                y_pos, x_pos = np.divmod(pairs, len(x_idx))
                n_common = np.full(len(pairs), len(x))
                yield rows[x_idx[x_pos]], y_idx[y_pos], scores.take(pairs), n_common


def leaves(
    x: np.ndarray, y: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the column indices of `x` and `y` for each leaf node.

    Together, the leaves cover every pair whose distance is within the `x` column's `radius`.
    """
    stack = [(np.arange(len(radius)), np.arange(y.shape[1]))]
    lower = x - radius
    upper = x + radius
    while stack:
        x_idx, y_idx = stack.pop()
        if len(y_idx) > LEAF_PROFILES and len(x_idx) * len(y_idx) > LEAF_PAIRS:
            points = y.take(y_idx, axis=1)
            axis = (points.max(axis=1) - points.min(axis=1)).argmax()
            sorted_idx = y_idx[points[axis].argsort()]
            mid = len(y_idx) // 2
            left, right = sorted_idx[:mid], sorted_idx[mid:]
            stack.append(
                (x_idx.compress(lower[axis].take(x_idx) <= y[axis, left[-1]]), left)
            )
            stack.append(
                (x_idx.compress(upper[axis].take(x_idx) >= y[axis, right[0]]), right)
            )
        elif len(x_idx):
            yield x_idx, y_idx


def _to_unit_vectors(measure: str, ratings: np.ndarray) -> np.ndarray:
    """Normalize each column to a unit vector, or to zeros where the measure is undefined."""
    is_rated = ~np.isnan(ratings)
    values, scale = np.where(is_rated, ratings, 0), 1
    if measure == "pearson":
        scale = np.maximum(is_rated.sum(axis=0), 1)
        values -= is_rated * (values.sum(axis=0) / scale)
    squared_norms = (values * values).sum(axis=0)
    return values / np.where(
        squared_norms >= scale * MIN_SPREAD**2, np.sqrt(squared_norms), np.inf
    )
