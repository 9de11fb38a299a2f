"""Find the top-k most similar users within one tile of targets and candidates.

Ties go to the lower id, so a warm-up over the lowest candidate ids finalises most targets and gives
the rest a high score threshold (`floor`). Remaining candidates that share an item set with many
others are indexed in cone trees. The rest are scanned in pages, and a target skips any page whose
upper bound cannot beat its threshold.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.kernels import bounds, cone_tree
from patronage.kernels.arrays import (
    top_k_per_row,
    flatten,
    lengths,
    build_match_lists,
    owners,
)
from patronage.kernels.projection import Projector
from patronage.kernels.similarity import ROUNDING, Hits, round_scores, score_page

FIRST_PAGE, LARGEST_PAGE = 256, 4_096
# Targets without a top-k list are first scored against WARM_UP candidates in id order. That count
# doubles as long as each round finalises more than SETTLING_SHARE of the active targets.
WARM_UP, SETTLING_SHARE = 1_792, 0.25
# An item set gets a cone tree when its candidate and target-candidate pair counts exceed these.
TREE_PROFILES, TREE_PAIRS = 24, 200_000
# Maximum number of entries to buffer, rank or emit at a time.
CHUNK_ENTRIES = 200_000
# Approximate number of cells in each slice of targets searched.
SLICE_CELLS = 200_000
# Entries merged per step. The square of this count must fit in a sort key alongside a score.
MERGED_ENTRIES = 50_000

_SCORE_BITS = 30


class _TopKCandidates:
    """Running top-k candidates for each target. Candidates may be added in any order.

    Candidates are identified by column index, which increases with id. Each entry stores its
    `n_common` and a packed key that sorts by row, then score descending, then column.
    """

    def __init__(self, floor: np.ndarray, n_columns: int, limit: int):
        self.n_columns, self.limit = n_columns, limit
        self.floor = floor.copy()
        self.last = np.full(len(floor), -1)
        shape = len(floor), min(limit, n_columns)
        self._keys = np.empty(shape, np.int64)
        self._n_common = np.empty(shape, np.int32)
        self._sizes = np.zeros(len(floor), int)
        self._chunk_rows = max(CHUNK_ENTRIES // limit, 1)
        self._pending, self._n_pending = [], 0

    def needed(self, rows: np.ndarray, columns: np.ndarray | int) -> np.ndarray:
        """Return the threshold a rounded score must exceed. Ties go to the lower column index."""
        return self.floor[rows] - (columns < self.last[rows]) * (0.75 / ROUNDING)

    def offer(
        self, rows: np.ndarray, columns: np.ndarray, hits: Iterable[Hits]
    ) -> None:
        """Buffer the hits between `rows` and `columns` that exceed the current thresholds."""
        for row_idx, col_idx, scores, n_common in hits:
            row_idx = rows[row_idx]
            col_idx = columns[col_idx]
            scores = round_scores(scores)
            passing = np.flatnonzero(scores > self.needed(row_idx, col_idx))
            keys = _sort_keys(
                row_idx[passing], scores[passing], col_idx[passing], self.n_columns
            )
            self._pending.append((keys, n_common[passing].astype(np.int32)))
            self._n_pending += len(passing)
            self.settle(beyond=4 * self.limit * len(self.floor))

    def settle(self, beyond: int = 0) -> None:
        """Flush the buffer into the top-k lists and raise their thresholds, if it is big enough."""
        if self._n_pending <= min(beyond, CHUNK_ENTRIES):
            return
        keys, n_common = map(np.concatenate, zip(*self._pending))
        self._pending, self._n_pending, order = [], 0, np.argsort(keys)
        rows = self._rows_of(keys[order])
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for chunk_idx, indices in enumerate(
            np.split(order, starts[:: self._chunk_rows][1:])
        ):
            changed_rows = rows[
                starts[chunk_idx * self._chunk_rows :][: self._chunk_rows]
            ]
            self._rank(changed_rows, keys[indices], n_common[indices])

    def final(self) -> Iterator[Hits]:
        """Yield the top-k lists in row order, best match first, in chunks of whole lists."""
        self.settle()
        rows = np.arange(len(self.floor))
        for chunk in np.split(rows, rows[:: self._chunk_rows][1:]):
            keys, n_common = self._entries(chunk)
            yield *self._decoded(keys), n_common.astype(int)

    def _rank(self, changed_rows: np.ndarray, *offers: np.ndarray) -> None:
        keys, n_common = map(np.concatenate, zip(self._entries(changed_rows), offers))
        rows = self._rows_of(keys)
        top_idx, ranks = top_k_per_row(
            rows, np.argsort(keys, kind="stable"), self.limit
        )
        positions = rows[top_idx], ranks
        self._keys[positions], self._n_common[positions] = (
            keys[top_idx],
            n_common[top_idx],
        )
        self._sizes[changed_rows] = np.bincount(positions[0])[changed_rows]
        full_rows, columns, scores = self._decoded(
            keys[top_idx[ranks == self.limit - 1]]
        )
        self.floor[full_rows], self.last[full_rows] = scores, columns

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_filled = np.arange(self._keys.shape[1]) < self._sizes[rows, None]
        return self._keys[rows][is_filled], self._n_common[rows][is_filled]

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        return keys // (self.n_columns << _SCORE_BITS)

    def _decoded(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefixes, columns = np.divmod(keys, self.n_columns)
        return (
            prefixes >> _SCORE_BITS,
            columns,
            (~prefixes & 2**_SCORE_BITS - 1) / ROUNDING,
        )


def nearest_in_tile(
    targets: pa.Table, candidates: pa.Table, limit: int
) -> Iterator[pa.Table]:
    """Yield each target's top `limit` candidates among those that score above its `floor`."""
    for measure in pc.unique(targets["measure"]).to_pylist():
        target_rows = np.flatnonzero(pc.equal(targets["measure"], measure))
        eligible = candidates.filter(pc.equal(candidates["measure"], measure)).sort_by(
            "candidate"
        )
        ids = eligible["candidate"].to_numpy()
        for start, stop in _iter_target_slices(
            lengths(targets["items"])[target_rows], len(eligible)
        ):
            chunk = targets.take(target_rows[start:stop]).combine_chunks()
            for rows, columns, scores, n_common in _find_nearest(
                measure, chunk, eligible, limit
            ):
                fields = {
                    "candidate": ids[columns],
                    "score": scores,
                    "n_common": n_common,
                }
                yield build_match_lists(chunk, rows, **fields)


def merge_lists(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows for each `target` into one, keeping the top `limit` distinct entries.

    Each row has equal-length arrays of `candidate`, rounded `score` and `n_common`.
    """
    carryover = []
    step = max(MERGED_ENTRIES // limit, 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            merged = _merge_top_k(
                pa.Table.from_batches([*carryover, batch.slice(start, step)]), limit
            )
            yield from merged[:-1].to_batches()
            carryover = merged[-1:].to_batches()
    yield from carryover


def _merge_top_k(matches: pa.Table, limit: int) -> pa.Table:
    targets = matches["target"].combine_chunks().dictionary_encode()
    rows = targets.indices.to_numpy().astype(int)[owners(matches["candidate"])]
    ids, columns = np.unique(flatten(matches["candidate"]), return_inverse=True)
    keys = _sort_keys(rows, flatten(matches["score"]), columns, len(ids))
    unique_idx = np.unique(keys, return_index=True)[1]
    top_idx, ranks = top_k_per_row(rows[unique_idx], unique_idx, limit)
    offsets = np.append(np.flatnonzero(ranks == 0), len(top_idx))
    fields = (
        pa.ListArray.from_arrays(offsets, flatten(col)[top_idx])
        for col in matches.columns[1:]
    )
    return pa.table([targets.dictionary, *fields], schema=matches.schema)


def _sort_keys(
    rows: np.ndarray, scores: np.ndarray, columns: np.ndarray, n_columns: int
) -> np.ndarray:
    inverted_scores = 2**_SCORE_BITS - 1 - np.rint(scores * ROUNDING).astype(int)
    return ((rows << _SCORE_BITS) + inverted_scores) * n_columns + columns


def _iter_target_slices(sizes: np.ndarray, n_columns: int) -> Iterator[tuple[int, int]]:
    """Return target ranges that limit cell count and let row, score and column fit in one key."""
    max_rows = 2 ** (63 - _SCORE_BITS) // (n_columns + 1)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_CELLS + np.arange(
        len(sizes)
    ) // max_rows
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)])


def _find_nearest(
    measure: str, targets: pa.Table, candidates: pa.Table, limit: int
) -> Iterator[Hits]:
    top_k = _TopKCandidates(
        targets["floor"].fill_null(0.0).to_numpy(), len(candidates), limit
    )
    targets, candidates = (
        table.select(["items", "centred"]) for table in (targets, candidates)
    )
    rows = np.arange(len(targets))
    remaining = np.arange(len(candidates))
    is_warming_up = not top_k.floor.any()
    while is_warming_up and len(remaining):
        batch, remaining = np.split(remaining, [remaining[0] or WARM_UP])
        _search_pages(
            measure, targets, candidates, batch, top_k, batch[0] or FIRST_PAGE
        )
        n_active = len(rows)
        rows = np.flatnonzero(top_k.floor < 1)
        is_warming_up = len(rows) < (1 - SETTLING_SHARE) * n_active

    tree_groups = (
        []
        if measure == "jaccard"
        else list(_iter_large_item_sets(candidates, remaining, len(rows)))
    )
    scan_columns = np.setdiff1d(
        remaining, np.concatenate([remaining[:0], *tree_groups]), assume_unique=True
    )
    _search_pages(measure, targets, candidates, scan_columns, top_k, LARGEST_PAGE)
    projector = Projector(targets.take(rows)) if tree_groups else None
    for columns in tree_groups:
        _search_tree(measure, projector, rows, candidates.take(columns), columns, top_k)
        top_k.settle(beyond=limit * len(rows) // 4)
    return top_k.final()


def _search_pages(
    measure: str,
    targets: pa.Table,
    candidates: pa.Table,
    columns: np.ndarray,
    top_k: _TopKCandidates,
    page_size: int,
) -> None:
    rows, projector = np.arange(len(targets)), None
    while len(columns) and (is_active := top_k.needed(rows, columns[0]) < 1).any():
        if projector is None or is_active.mean() < 0.5:
            rows = rows[is_active]
            projector = Projector(targets.take(rows))
        page_columns, columns = np.split(columns, [min(page_size, LARGEST_PAGE)])
        page = candidates.take(page_columns)
        thresholds = top_k.needed(rows, page_columns[0])
        eligible = bounds.GroupSummary.of(page).within_reach(
            measure, projector, thresholds
        )
        if len(eligible):
            hits = score_page(
                measure, targets.take(rows[eligible]), page, thresholds[eligible]
            )
            top_k.offer(rows[eligible], page_columns, hits)
            top_k.settle()
        page_size = min(2 * page_size, LARGEST_PAGE)


def _iter_large_item_sets(
    candidates: pa.Table, columns: np.ndarray, n_targets: int
) -> Iterator[np.ndarray]:
    """Yield the candidate columns of each item set common enough to justify a cone tree.

    Sets with fewer items come first because they raise the score thresholds the most.
    """
    sizes = lengths(candidates["items"])[columns]
    cutoff = max(TREE_PROFILES, TREE_PAIRS / max(n_targets, 1))
    for size in np.flatnonzero(np.bincount(sizes)[: bounds.MAX_AXES + 1] > cutoff):
        same_size = columns[sizes == size]
        items = flatten(candidates["items"].take(same_size)).reshape(-1, size)
        order = np.lexsort(items.T)
        ends = np.flatnonzero((items[order[1:]] != items[order[:-1]]).any(axis=1))
        yield from (
            group
            for group in np.split(same_size[order], ends + 1)
            if len(group) > cutoff
        )


def _search_tree(
    measure: str,
    targets: Projector,
    rows: np.ndarray,
    members: pa.Table,
    columns: np.ndarray,
    top_k: _TopKCandidates,
) -> None:
    member_matrix = flatten(members["centred"]).reshape(len(members), -1)
    target_matrix = targets.matrix_on(members["items"][0].values.to_numpy())
    thresholds = top_k.needed(rows, columns[0])
    top_k.offer(
        rows,
        columns,
        cone_tree.score_item_set(measure, target_matrix, member_matrix, thresholds),
    )
