"""Similarity scores between targets and one page of candidates, based on their common items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.kernels.arrays import flatten, lengths, owners, spans
from patronage.kernels.projection import Projector

# Similarity is undefined for a vector whose norm or standard deviation is below this.
MIN_SPREAD = 1e-9
ROUNDING = 1e9

# Process targets in chunks small enough for their arrays to stay in the CPU cache.
CHUNK_VALUES = 120_000
# This many of a page's items account for most overlaps, and a matrix product counts those fastest.
POPULAR_ITEMS = 48
# Use dense matrices when the candidates have at most this many distinct items in total.
DENSE_ITEMS = {"cosine": 100, "pearson": 16}

# Target rows, candidate rows, scores and common item counts.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class _ItemIndex:
    """Inverted index that maps each target cell to the candidate cells with the same item."""

    def __init__(self, targets: pa.Table, candidates: pa.Table):
        self.width = len(candidates)
        self.rows = owners(targets["items"])
        items = flatten(candidates["items"])
        self.by_item = np.argsort(items, kind="stable")
        self.raters = owners(candidates["items"])[self.by_item]
        runs = np.unique(items[self.by_item], return_index=True, return_counts=True)
        distinct_items, self.run_starts, self.run_sizes = runs
        target_items = pc.list_flatten(targets["items"])
        self.run = (
            pc.index_in(target_items, pa.array(distinct_items)).fill_null(-1).to_numpy()
        )

    def take_out_popular_items(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove the most popular items from the index and return their indicator matrices.

        The first matrix is targets by items, and the second is items by candidates.
        """
        popular = np.sort(np.argsort(self.run_sizes)[-POPULAR_ITEMS:])
        is_popular = np.isin(self.run, popular)
        sizes = self.run_sizes[popular]
        target_matrix = np.zeros((self.rows[-1] + 1, len(popular)), np.float32)
        target_matrix[
            self.rows[is_popular], np.searchsorted(popular, self.run[is_popular])
        ] = 1
        candidate_matrix = np.zeros((len(popular), self.width), np.float32)
        raters = self.raters[spans(self.run_starts[popular], sizes)]
        candidate_matrix[np.repeat(np.arange(len(popular)), sizes), raters] = 1
        self.run = np.where(is_popular, -1, self.run)
        return target_matrix, candidate_matrix

    def overlaps(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row slice and common items for each chunk of targets.

        Each common item has a pair index, a target cell index and a candidate cell index.
        """
        n_raters = np.where(self.run < 0, 0, self.run_sizes[self.run])
        chunk_ids = (
            np.cumsum(np.bincount(self.rows, n_raters) + self.width) // CHUNK_VALUES
        )
        boundaries = np.flatnonzero(np.diff(chunk_ids[self.rows])) + 1
        for cells in np.split(np.arange(len(self.rows)), boundaries):
            rows = slice(self.rows[cells[0]], self.rows[cells[-1]] + 1)
            target_idx = np.repeat(cells, n_raters[cells])
            candidate_idx = spans(self.run_starts[self.run[cells]], n_raters[cells])
            yield rows, (self.rows[target_idx] - rows.start) * self.width + self.raters[
                candidate_idx
            ], target_idx, candidate_idx


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to the precision used for comparison and output."""
    return np.floor(scores * ROUNDING + 0.5) / ROUNDING


def score_page(
    measure: str, targets: pa.Table, candidates: pa.Table, floor: np.ndarray
) -> Iterator[Hits]:
    """Score all pairs with common items. Pairs below the target's `floor` may be omitted."""
    if measure == "jaccard":
        return _jaccard(targets, candidates, floor)
    distinct_items = pc.unique(pc.list_flatten(candidates["items"])).sort().to_numpy()
    if len(distinct_items) > DENSE_ITEMS[measure]:
        return _sparse_cosine(targets, candidates, measure == "pearson")
    matrices = (
        Projector(table).matrix_on(distinct_items) for table in (targets, candidates)
    )
    return _dense_cosine(measure, *matrices, floor)


def _jaccard(
    targets: pa.Table, candidates: pa.Table, floor: np.ndarray
) -> Iterator[Hits]:
    """Compute Jaccard similarity, pruning pairs whose overlap is too small to exceed `floor`.

    Sets of sizes a and b score above f only if they share more than (a + b) * f / (1 + f) items.
    """
    index = _ItemIndex(targets, candidates)
    target_popular, candidate_popular = index.take_out_popular_items()
    target_sizes = lengths(targets["items"])
    candidate_sizes = lengths(candidates["items"])
    # Relax the bound slightly so that float32 rounding cannot prune a valid pair.
    min_ratio = (0.999 * floor / (1 + floor)).astype(np.float32)[:, None]
    target_term = min_ratio * target_sizes.astype(np.float32)[:, None]
    for chunk, pair_idx, _, _ in index.overlaps():
        overlap = target_popular[chunk] @ candidate_popular
        np.add.at(overlap.ravel(), pair_idx, np.float32(1))
        min_overlap = (
            min_ratio[chunk] * candidate_sizes.astype(np.float32) + target_term[chunk]
        )
        rows, columns = np.divmod(np.flatnonzero(overlap > min_overlap), index.width)
        rows, n_common = rows + chunk.start, overlap[rows, columns].astype(int)
        union_sizes = target_sizes[rows] + candidate_sizes[columns] - n_common
        yield rows, columns, n_common / union_sizes, n_common


def _dense_cosine(
    measure: str, targets: np.ndarray, candidates: np.ndarray, floor: np.ndarray
) -> Iterator[Hits]:
    """Compute cosine similarity over common items with matrix products, for dense overlaps.

    Pearson correlation is the same cosine applied to the pairwise differences between ratings.
    """
    first, second = np.triu_indices(targets.shape[1], 1)

    def build_matrices(
        ratings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = (
            ratings[:, first] - ratings[:, second] if measure == "pearson" else ratings
        )
        is_missing = np.isnan(values)
        return (
            np.where(is_missing, 0, values),
            1.0 - is_missing,
            np.float32(~np.isnan(ratings)),
        )

    y, has_y, candidate_rated = build_matrices(candidates)
    step = max(CHUNK_VALUES // max(y.shape), 1)
    y_squared = y * y
    for start in range(0, len(targets), step):
        chunk = slice(start, start + step)
        x, has_x, target_rated = build_matrices(targets[chunk])
        xy, xx, yy = x @ y.T, x**2 @ has_y.T, has_x @ y_squared.T
        pairs = np.flatnonzero(xy * np.abs(xy) > xx * yy * floor[chunk, None] ** 2)
        rows, columns = np.divmod(pairs, len(y))
        n_common = (target_rated @ candidate_rated.T).take(pairs).astype(int)
        sums = (products.take(pairs) for products in (xy, xx, yy))
        scale = n_common**2 if measure == "pearson" else 1
        yield rows + start, columns, _cosine_from_sums(*sums, scale), n_common


def _sparse_cosine(
    targets: pa.Table, candidates: pa.Table, recentre: bool
) -> Iterator[Hits]:
    """Compute cosine similarity over common items, or Pearson correlation if `recentre` is set.

    Means are subtracted before squaring so that a constant vector has zero variance.
    """
    index = _ItemIndex(targets, candidates)
    target_values = flatten(targets["centred"])
    candidate_values = flatten(candidates["centred"])[index.by_item]
    for chunk, pair_idx, target_idx, candidate_idx in index.overlaps():
        counts = np.bincount(pair_idx)
        pairs = np.flatnonzero(counts > int(recentre))
        n_common, compact_idx = counts[pairs], np.full(len(counts), -1)
        compact_idx[pairs] = np.arange(len(pairs))
        pair_idx = compact_idx[pair_idx]
        valid = np.flatnonzero(pair_idx >= 0) if recentre else slice(None)
        pair_idx, x, y = (
            pair_idx[valid],
            target_values[target_idx[valid]],
            candidate_values[candidate_idx[valid]],
        )
        if recentre:
            x, y = (
                values - (np.bincount(pair_idx, values) / n_common)[pair_idx]
                for values in (x, y)
            )

        sums = (np.bincount(pair_idx, product) for product in (x * y, x * x, y * y))
        rows = pairs // index.width
        scores = _cosine_from_sums(*sums, n_common if recentre else 1)
        yield rows + chunk.start, pairs - rows * index.width, scores, n_common


def _cosine_from_sums(
    xy: np.ndarray, xx: np.ndarray, yy: np.ndarray, scale: np.ndarray | int
) -> np.ndarray:
    """Return the cosine, or 0 where either norm or standard deviation is below `MIN_SPREAD`.

    Dividing `xx` or `yy` by `scale` gives the squared norm or the variance.
    """
    is_defined = np.minimum(xx, yy) >= scale * MIN_SPREAD**2
    return np.divide(xy, np.sqrt(xx * yy), out=np.zeros(len(xy)), where=is_defined)
