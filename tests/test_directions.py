import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from patronage.kernels import directions
from patronage.kernels.arrays import to_list_array

SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=20)
MATRICES = arrays(np.int64, SHAPES, elements=st.integers(-9, 9))


def sectors_as_blocks(vectors, n_sectors):
    """Return each vector's sector and the bounding cones, using one block per sector."""
    sectors = directions.assign_sectors(
        directions.fit_axes(vectors, n_sectors), to_list_array(vectors)
    )
    table = pa.table({"vector": to_list_array(vectors), "sector": sectors})
    cones = directions.compute_bounding_cones(vectors.shape[1], table)
    return sectors.to_numpy(), cones.append_column(
        "candidate", pa.array(np.unique(sectors))
    )


def reachable(vectors, min_scores, cones):
    targets = {
        "target": range(len(vectors)),
        "vector": to_list_array(vectors),
        "floor": min_scores,
    }
    candidates = pa.concat_tables(directions.reachable_blocks(pa.table(targets), cones))
    return dict(zip(*candidates.to_pydict().values()))


@settings(deadline=None, max_examples=200)
@given(MATRICES, st.integers(1, 8), st.sampled_from([1.0, 1e-200, 1e200]))
def test_blocks_meeting_min_score_are_never_pruned(matrix, n_sectors, scale):
    vectors = matrix * scale
    blocks, cones = sectors_as_blocks(vectors, n_sectors)
    for query in matrix[0] * 1.0, matrix[0] * -1.0:
        candidates = reachable(
            np.tile(query, (len(vectors), 1)), vectors @ query, cones
        )
        assert all(block in candidates[row] for row, block in enumerate(blocks))


def test_prunes_blocks_outside_target_cluster():
    rng = np.random.default_rng(0)
    vectors = np.repeat(np.eye(12), 50, axis=0) + rng.normal(0, 0.05, (600, 12))
    blocks, cones = sectors_as_blocks(vectors, 12)
    assert len(set(blocks)) == 12
    assert reachable(vectors, np.full(600, 0.7), cones) == {
        n: [b] for n, b in enumerate(blocks)
    }


def test_empty_sample_yields_single_sector():
    axes = directions.fit_axes(np.zeros((0, 3)), 4)
    assert directions.assign_sectors(axes, pa.array([[1.0], []])).to_pylist() == [0, 0]
