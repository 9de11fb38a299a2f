"""Impact-ordered inverted index over one shard of integer vectors, with score-at-a-time search."""

import pickle
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.kernels.arrays import to_matrix
from patronage.kernels.directions import CONE_FIELDS, compute_bounding_cones
from patronage.llm.kernels.batches import sizes_to_offsets, find_run_offsets
from patronage.llm.kernels.matrices import downcast_lossless

SHARD_SCHEMA = f"place int, index binary, cones array<struct<{CONE_FIELDS}>>"
# `overflow` is the sign of the score if it does not fit in 64 bits, and 0 otherwise.
HITS = "target", "query_id", "vec_id", "score", "overflow"
HITS_SCHEMA = ", ".join(f"{name} bigint" for name in HITS)
# Number of early-termination checks while traversing a query's postings.
_N_WAVES = 12
# Traversal stops once all but this fraction of the shard has been pruned.
_RESCORED_SHARE = 1 / 32
# Bounds are sums of doubles; this fraction of the largest possible sum covers rounding error.
_ROUNDING_TOLERANCE = 1e-9


class ImpactIndex:
    """Indexes each dimension's non-zero components, with one segment per quantized value.

    `n_read` is the total number of postings read by all searches so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_levels: int):
        self.ids = ids
        self.vectors = vectors
        self.n_read = 0
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        step_sizes = np.abs(vectors).max(0, initial=0) // n_levels + 1
        segment_keys = (
            dimensions * (2 * n_levels + 3) + values // step_sizes[dimensions]
        )
        order = np.argsort(segment_keys, kind="stable")
        offsets = find_run_offsets(segment_keys[order])
        self.sizes = np.diff(offsets)
        self.dimensions = dimensions[order[offsets[:-1]]]
        self.lowest = np.minimum.reduceat(values[order], offsets[:-1]).astype(float)
        self.highest = np.maximum.reduceat(values[order], offsets[:-1]).astype(float)
        self.rows = rows[order].astype(np.min_scalar_type(len(ids)))

    @cached_property
    def postings(self) -> np.ndarray:
        """The posting list (row indices) of each segment."""
        segments = np.split(self.rows.astype(np.intp), np.cumsum(self.sizes)[:-1])
        return np.fromiter(segments, object, len(self.sizes))

    def to_bytes(self) -> bytes:
        """Serialize the index to a compact form that can be loaded without re-sorting."""
        state = {
            name: value for name, value in vars(self).items() if name != "postings"
        }
        return pickle.dumps(state | {"vectors": downcast_lossless(self.vectors)})

    @classmethod
    def from_bytes(cls, serialized: bytes | pa.Buffer) -> Self:
        """Deserialize an index produced by `to_bytes`."""
        index = cls.__new__(cls)
        state = pickle.loads(serialized)
        vars(index).update(state, vectors=state["vectors"].astype(float))
        return index

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and exact scores at or above `min_score`, excluding `query_id`."""
        min_score = np.nextafter(min_score, -np.inf)
        candidates = self.possible_members(query, self.ids != query_id, k, min_score)
        ids = self.ids[candidates]
        scores = _exact_dot_products(self.vectors[candidates], query)
        ids = ids[scores >= min_score]
        scores = scores[scores >= min_score]
        id_order = np.argsort(ids)
        top_k = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        return ids[top_k], scores[top_k]

    def possible_members(
        self,
        query: np.ndarray,
        allowed_mask: np.ndarray,
        k: int,
        min_score: float = -np.inf,
    ) -> np.ndarray:
        """Return candidate rows, guaranteed to include every top-`k` row that reaches `min_score`.

        A segment's impact is the upper bound on its contribution to a score. Positive impacts are
        read first, in descending order, then negative ones. A row's accumulated impacts, plus each
        dimension's largest unread positive impact, give an upper bound on its score. The row is
        pruned once that bound is below `min_score`, or below the exact scores of `k` other rows.
        """
        candidates = np.flatnonzero(allowed_mask)
        if len(candidates) <= k:
            return candidates
        weights = query[self.dimensions]
        impacts = np.maximum(weights * self.lowest, weights * self.highest)
        order = np.flatnonzero(weights)
        order = order[np.lexsort((-np.abs(impacts[order]), impacts[order] < 0))]
        impacts = impacts[order]
        sizes = self.sizes[order]
        dimensions = self.dimensions[order]
        tolerance = _ROUNDING_TOLERANCE * np.abs(impacts).sum()
        offsets = sizes_to_offsets(sizes)
        batch_bounds = np.unique(
            np.searchsorted(offsets, np.linspace(0, offsets[-1], _N_WAVES + 1))
        )

        accumulators = np.where(allowed_mask, 0.0, -np.inf)
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            rows = np.concatenate(self.postings[order[start:stop]])
            np.add.at(
                accumulators, rows, np.repeat(impacts[start:stop], sizes[start:stop])
            )
            self.n_read += len(rows)
            max_remaining = np.zeros(len(query))
            np.maximum.at(max_remaining, dimensions[stop:], impacts[stop:])
            if stop < len(order) and max_remaining.sum() > max(
                accumulators.max(), min_score
            ):
                continue
            min_score = max(
                min_score,
                (self.vectors[np.argpartition(accumulators, -k)[-k:]] @ query).min(),
            )
            candidates = np.flatnonzero(
                accumulators >= min_score - max_remaining.sum() - tolerance
            )
            if len(candidates) <= max(2 * k, _RESCORED_SHARE * len(accumulators)):
                break
        return candidates


def index_shards(
    shard_rows: int, width: int, n_levels: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split rows into shards in input order, and yield each shard's index and bounding cones."""
    for shard_number, shard in enumerate(_shards(batches, shard_rows)):
        index = ImpactIndex(
            shard["vec_id"].to_numpy(), to_matrix(shard["vector"], width), n_levels
        )
        cones = compute_bounding_cones(width, shard).to_struct_array().combine_chunks()
        yield pa.record_batch(
            {
                "place": pa.array([shard_number], pa.int32()),
                "index": [index.to_bytes()],
                "cones": pa.ListArray.from_arrays([0, len(cones)], cones),
            }
        )


def _shards(batches: Iterable[pa.RecordBatch], shard_rows: int) -> Iterator[pa.Table]:
    """Yield shards of `shard_rows` rows; the last may be up to 50% larger to avoid a tiny shard."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) > 1.5 * shard_rows:
            yield pending[:shard_rows]
            pending = pending[shard_rows:]
    if pending is not None:
        yield pending


def search_tile(k: int, queries: pa.Table, shards: pa.Table) -> Iterator[pa.Table]:
    """Yield each query's top `k` hits scoring at least its `floor` in the shard for its `block`."""
    for block, serialized in zip(shards["block"], shards["index"]):
        index = ImpactIndex.from_bytes(serialized.as_buffer())
        block_queries = queries.filter(pc.equal(queries["block"], block))
        query_keys = zip(
            block_queries["target"].to_pylist(), block_queries["vec_id"].to_pylist()
        )
        vectors = to_matrix(block_queries["vector"], index.vectors.shape[1])
        min_scores = block_queries["floor"].fill_null(-np.inf).to_numpy()
        hits = [np.zeros((len(HITS), 0), np.int64)]
        for (target, query_id), query, min_score in zip(
            query_keys, vectors, min_scores
        ):
            ids, scores = index.search(query, query_id, k, min_score)
            overflow = (scores >= 2**63).astype(int) - (scores < -(2**63))
            scores = np.where(overflow, 0, scores).astype(np.int64)
            hits.append(
                np.stack(np.broadcast_arrays(target, query_id, ids, scores, overflow))
            )
        yield pa.table(list(np.hstack(hits)), HITS)


def _exact_dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact dot products, using doubles below 2^53 and falling back to Python integers."""
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < 2**53:
        return (vectors @ query).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(vectors) @ to_python_int(query)
