from collections import Counter, defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm.bin_packing import OpenBins, best_fit_decreasing, even_fit_decreasing
from patronage.llm.sharding import assign_shards
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 60), max_size=80)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        assignments.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [] if candidates else [capacity]
        free_space[assignments[-1]] -= size
    return assignments


def compute_shard_sizes(spark, rows, **shard_options):
    docs = with_conflicting_columns(documents(spark, rows))
    assigned = assign_shards(
        docs, F.length("text"), docs.text, docs.doc_id, **shard_options
    ).collect()
    shards = defaultdict(list)
    for row in sorted(assigned, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert Counter(row[:2] for row in assigned) == Counter(rows)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    assert len({(row.text, row.shard) for row in assigned}) == len(
        {row.text for row in assigned}
    )
    return [
        sum(row.n_chars or 0 for row in shards[shard_id])
        for shard_id in range(len(shards))
    ]


@given(SIZES, st.integers(1, 100))
def test_run_length_packing_matches_per_item_packing(sizes, capacity):
    runs = best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity)
    assert [
        run.bin for run in runs for _ in range(run.n_items)
    ] == reference_bin_packing(sizes, capacity)


@given(SIZES, st.integers(1, 9))
@example([100] * 49, 8)
@example([1] * 17, 8)
def test_even_fit_balances_loads_and_minimizes_empty_bins(sizes, n_bins):
    runs = even_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), sum(sizes), n_bins
    )
    assignments = [run.bin for run in runs for _ in range(run.n_items)]
    loads = [0] * n_bins
    for bin_id, size in zip(assignments, sorted(sizes, reverse=True), strict=True):
        loads[bin_id] += size
    assert max(loads) - min(loads) <= max(sizes, default=0) + 1
    assert loads.count(0) == max(n_bins - len(sizes), 0)


def test_equal_sized_rows_use_all_shards_and_pack_by_exact_size(spark):
    rows = [(n, f"{n:2049}") for n in range(17)]
    assert sorted(compute_shard_sizes(spark, rows, n_shards=8)) == [2 * 2049] * 7 + [
        3 * 2049
    ]
    assert compute_shard_sizes(spark, rows, capacity=4098) == [4098] * 8 + [2049]


def test_open_bins_tree_stays_balanced():
    bins = OpenBins()
    for n in range(2000):
        bins.add(n, n)
    assert [bins.take_tightest(500)[0] for _ in range(1000)] == list(range(500, 1500))
    assert bins.root.height <= 14 and bins.take_tightest(2000) is None


@pytest.mark.usefixtures("as_if_large")
def test_oversized_groups_do_not_skew_other_shards(spark):
    rows = (
        [(n, generate_text(n % 500, n % 50)) for n in range(800)]
        + [(5, "hot " * 50)] * 400
        + make_edge_case_documents()
    )
    largest_size, hot_key_size, *other_sizes = compute_shard_sizes(
        spark, rows, n_shards=8
    )
    assert largest_size > hot_key_size == 80_000
    assert len(other_sizes) == 6 and max(other_sizes) < 1.01 * min(other_sizes)


def test_fixed_capacity_uses_minimum_shard_count(spark):
    rows = [(n, generate_text(n, n % 70)) for n in range(400)]
    sizes = compute_shard_sizes(spark, rows, capacity=5000)
    assert max(sizes) <= 5000 and len(sizes) == -(-sum(sizes) // 5000)


def test_empty_input_and_fewer_rows_than_shards(spark):
    assert compute_shard_sizes(spark, [], n_shards=8) == []
    assert compute_shard_sizes(spark, [(1, "abc"), (2, "de")], n_shards=8) == [3, 2]
