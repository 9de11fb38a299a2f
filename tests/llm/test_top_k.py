from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from patronage.llm.kernels.impact_index import ImpactIndex
from patronage.llm.top_k import ShardedIndex, search_top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"
SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=40)
MATRICES = arrays(np.int64, SHAPES, elements=st.integers(-99, 99))
INVALID_VECTORS = [*enumerate([None, [None, 1.0], [nan], [-inf]], 800), (None, [1.0])]


def brute_force(queries, rows, k):
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(floor(1024 * a) * floor(1024 * b) for a, b in zip(query, vector)),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@settings(deadline=None, max_examples=300)
@given(MATRICES, st.integers(1, 5), st.sampled_from([1, 4, 32]))
def test_impact_index_returns_exact_top_k(vectors, k, n_levels):
    ids, scores = ImpactIndex(np.arange(len(vectors)), vectors, n_levels).search(
        vectors[0], 0, k
    )
    expected = sorted(
        (-int(vector @ vectors[0]), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id
    )
    assert list(zip(-scores, ids)) == expected[:k]


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(0).normal(0, 100, (5000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(5000), vectors, 32)
    assert len(index.possible_members(vectors[0], index.ids != 0, 10)) < 200


@settings(deadline=None, max_examples=200)
@given(MATRICES, st.integers(1, 5))
def test_deserialized_index_returns_top_k_meeting_min_score(vectors, k):
    index = ImpactIndex.from_bytes(
        ImpactIndex(np.arange(len(vectors)), vectors, 4).to_bytes()
    )
    min_score = int(vectors[-1] @ vectors[0])
    ids, scores = index.search(vectors[0], 0, k, min_score)
    ranked = sorted(
        (-int(vector @ vectors[0]), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id
    )
    assert list(zip(-scores, ids)) == [
        (neg_score, vec_id)
        for neg_score, vec_id in ranked[:k]
        if -neg_score >= min_score
    ]


def test_dense_vector_search_skips_a_quarter_of_postings():
    vectors = np.random.default_rng(0).normal(0, 100, (5000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(5000), vectors, 32)
    for query_id in range(20):
        index.search(vectors[query_id], query_id, 10)
    assert index.n_read < 0.75 * 20 * len(index.rows)


def test_queries_prune_shards_of_other_clusters(spark, monkeypatch):
    vectors = np.tile(np.eye(16), (50, 1)) + np.random.default_rng(0).normal(
        0, 0.05, (800, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, SCHEMA)
    visit_counts = []
    original_visit = ShardedIndex._visit

    def record_visit(index, routed_df, *args):
        visit_counts.append(routed_df.count())
        return original_visit(index, routed_df, *args)

    monkeypatch.setattr(ShardedIndex, "_visit", record_visit)
    index = ShardedIndex(df, block_cells=400)
    assert_same_rows(
        index.search(df.filter("vec_id < 40")), brute_force(rows[:40], rows, 10)
    )
    assert sum(visit_counts) < 0.2 * 40 * index.n_shards


def test_search_matches_brute_force_across_shards(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (300, 8)).tolist()
    rows = [*enumerate(vectors), *((n, vectors[0]) for n in range(300, 450))]
    rows += [
        (500, [0.0] * 8),
        (510, []),
        (520, [1.0, -1.0]),
        (530, [2e6]),
        rows[10],
        rows[11],
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows + INVALID_VECTORS, SCHEMA))
    result_df = search_top_k(
        df.filter("vec_id % 10 = 0 OR vec_id > 800"), df, block_cells=300
    )
    assert_same_rows(
        result_df, brute_force([row for row in rows if row[0] % 10 == 0], rows, 10)
    )


def test_large_magnitude_vectors_raise_only_if_a_top_k_score_overflows(spark):
    rows = [
        *enumerate([[1.0, 0.0], [3e6, 0.0], [2.0, 1e30], [-1e30, 0.0], [8e12, 0.0]])
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(search_top_k(df.limit(1), df, k=3), brute_force(rows[:1], rows, 3))
    with pytest.raises(Exception, match="score of 0 and 3 exceeds 64 bits"):
        search_top_k(df.limit(1), df, k=4).collect()


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, []), (2, [])], [(1, [1.0]), (2, [-1.0])]]
)
def test_fewer_rows_than_k(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(search_top_k(df, df), brute_force(rows, rows, 10))
