"""Sum the rating differences of selected item pairs over the users who rated both items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.kernels.arrays import flatten, lengths, owners, spans

# Number of rating pairs to materialize per chunk.
CHUNK_PAIRS = 100_000


def gaps_in_tile(users: pa.Table, wanted: pa.Table) -> Iterator[pa.Table]:
    """Yield the co-rating count (`n`) and sum of rating differences (`gaps`) per item pair.

    `wanted` defines the pairs: each `candidate` item with each of its `others`.
    """
    blocks = pc.unique(wanted["block"])
    for block in blocks:
        block_tables = (
            table.filter(pc.equal(table["block"], block)) for table in (users, wanted)
        )
        yield (
            _compute_block_differences(*block_tables)
            if len(blocks) > 1
            else _compute_block_differences(users, wanted)
        )


def _compute_block_differences(users: pa.Table, wanted: pa.Table) -> pa.Table:
    other_ids = pc.list_flatten(wanted["others"])
    pair_items = owners(wanted["others"])
    unique_other_ids = pc.unique(other_ids)
    rated_ids = pc.list_flatten(users["items"])
    # Reserve an extra slot so that unrequested items (index -1) cannot collide with a pair key.
    stride = len(unique_other_ids) + 1
    keys = pair_items * stride + _index_in(other_ids, unique_other_ids)
    item_idx = _index_in(rated_ids, wanted["candidate"])
    other_idx = _index_in(rated_ids, unique_other_ids)
    ratings = flatten(users["centred"])
    sizes = lengths(users["items"])
    starts = np.cumsum(sizes) - sizes
    user_idx = owners(users["items"])

    positions = np.flatnonzero(item_idx >= 0)
    positions = positions[np.argsort(item_idx[positions], kind="stable")]
    splits = (
        np.flatnonzero(np.diff(np.cumsum(sizes[user_idx[positions]]) // CHUNK_PAIRS))
        + 1
    )
    counts = np.zeros(len(keys), int)
    diff_sums = np.zeros(len(keys))
    for chunk in filter(len, np.split(positions, splits)):
        rows = user_idx[chunk]
        items = item_idx[chunk].astype(int)
        item_pos = np.repeat(chunk, sizes[rows])
        other_pos = spans(starts[rows], sizes[rows])
        start, stop = np.searchsorted(pair_items, [items[0], items[-1] + 1])
        chunk_keys = np.repeat(items * stride, sizes[rows]) + other_idx[other_pos]
        pair_idx = _index_in(pa.array(chunk_keys), pa.array(keys[start:stop]))
        matches = np.flatnonzero(pair_idx >= 0)
        differences = ratings[item_pos[matches]] - ratings[other_pos[matches]]
        counts[start:stop] += np.bincount(pair_idx[matches], minlength=stop - start)
        diff_sums[start:stop] += np.bincount(
            pair_idx[matches], differences, stop - start
        )
    id_columns = {
        "item_id": wanted["candidate"].take(pair_items),
        "other_id": other_ids,
    }
    return pa.table(id_columns | {"n": counts, "gaps": diff_sums}).filter(counts > 0)


def _index_in(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
