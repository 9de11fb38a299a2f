from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm.components import find_connected_components
from patronage.llm.jaccard_join import JaccardJoin
from patronage.llm.kernels.parity import SketchScheme, build_bit_sketch
from patronage.llm.kernels.words import mix64
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, percent):
    """Return the index pairs of similar rows, each row's shingles, and each row's component."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (n_common := len(a & b)) >= percent * (len(a) + len(b) - n_common)
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in links:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    return links, shingle_sets, components


def smallest_id(rows, component):
    return min((rows[i][0] for i in component if rows[i][0] is not None), default=None)


def make_overlapping_rows():
    """Build a large near-threshold cluster, a chain, prefixes, a shared passage and short texts."""
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        apply_random_edits(base_text, seed, seed % 4) for seed in range(120)
    ] + chain[::-1]
    texts += [" ".join(generate_text(4, 90).split()[:n]) for n in range(1, 90, 3)]
    texts += [f"{generate_text(seed + 10, seed % 14)} {passage}" for seed in range(50)]
    texts += [
        "One two",
        "one\tTWO ",
        "one",
        "É a b",
        "é a b",
        "a a a a a a",
        "a a a a a a a a",
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 20_000), (5, 80, 1 << 20)]
)
def test_components_match_brute_force(spark, width, percent, block):
    rows = make_overlapping_rows() + make_edge_case_documents()
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, rows)), width, percent / 100, block
    )
    _, shingle_sets, components = brute_force(rows, width, percent)
    expected = [
        (row[0], len(s), smallest_id(rows, c))
        for row, s, c in zip(rows, shingle_sets, components)
    ]
    assert_same_rows(join.components(), expected)


def test_links_between_distinct_texts_match_brute_force(spark):
    rows = list(enumerate(dict.fromkeys(text for _, text in make_overlapping_rows())))
    join = JaccardJoin(documents(spark, rows), 3, 0.9, block_shingles=20_000)
    assert_same_rows(join.links(), brute_force(rows, 3, 90)[0])


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    rows = [
        (n, apply_random_edits(generate_text(n // 3, 200), n, n % 3)) for n in range(12)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = JaccardJoin(docs).deduplicated()
    assert deduped.columns == docs.columns
    components, deduped = (
        set(map(frozenset, brute_force(rows, 5, 80)[2])),
        deduped.collect(),
    )
    assert_same_rows(
        [row[:1] for row in deduped], [(smallest_id(rows, c),) for c in components]
    )
    assert set(deduped) <= set(docs.collect())


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 12).split()
    rows = [(1, " ".join(words[:11])), (2, " ".join(words)), (3, " ".join(words[2:]))]
    result = JaccardJoin(documents(spark, rows), 3, 0.9).components()
    assert_same_rows(result, [(1, 9, 1), (2, 10, 1), (3, 8, 3)])


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().isEmpty() and join.deduplicated().isEmpty()


@given(
    st.integers(1, 400), st.integers(50, 100), st.floats(0, 1), st.integers(1, 2**40)
)
def test_similar_sets_share_enough_band_keys(n_common, percent, left_fraction, seed):
    n_different = n_common * (100 - percent) // percent
    hashes = mix64(np.arange(seed, seed + n_common + n_different, dtype=np.uint64))
    n_left = int(left_fraction * n_different)
    left = hashes[: n_left + n_common]
    right = hashes[n_left:]
    scheme = SketchScheme(3, Fraction(percent, 100))
    assert (
        np.bitwise_count(build_bit_sketch(left, 7) ^ build_bit_sketch(right, 7)).sum()
        <= n_different
    )
    assert any(
        len(np.intersect1d(left_keys, right_keys))
        >= max(left_min_matches, right_min_matches)
        for left_min_matches, left_keys in scheme.band_keys(left)
        for right_min_matches, right_keys in scheme.band_keys(right)
    )


def test_component_root_is_smallest_node_in_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (700, 700),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]
    assert_same_rows(roots, expected)
