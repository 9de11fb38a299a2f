import random
from math import hypot
from statistics import correlation, fmean, pstdev

import numpy as np
import pyarrow as pa
import pytest

from patronage.kernels import bounds, cone_tree, index_blocks, nearest
from patronage.kernels import similarity as scorers
from patronage.kernels.projection import Projector
from patronage.models import neighbor_index, neighbor_search, popularity
from patronage.models.neighbors import MEASURES, build_neighbor_index, nearest_neighbors
from patronage.models.profiles import Profiles
from patronage.operators import top_matches
from patronage.operators.top_matches import MatchSearch
from patronage.plans import popular_sql
from patronage.plans.popular import popular_top_n
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_cells_df,
    measure_peak_memory_mb,
    collect_sorted_rows,
)

WORKED_EXAMPLE = {
    1: {1: 5, 2: 3, 3: 2},
    2: {1: 4, 2: 3, 3: 1, 4: 2},
    3: {1: 1, 2: 2, 4: 7},
    4: {2: 5, 3: 1, 4: 4},
}


def similarity(measure, left, right):
    common = left.keys() & right.keys()
    if measure == "jaccard" or not common:
        return len(common) / len(left.keys() | right.keys())
    x, y = (
        [ratings[item] - fmean(ratings.values()) for item in common]
        for ratings in (left, right)
    )
    if measure == "pearson":
        return (
            correlation(x, y) if len(x) > 1 and min(pstdev(x), pstdev(y)) >= 1e-9 else 0
        )
    norms = hypot(*x), hypot(*y)
    return (
        sum(a * b for a, b in zip(x, y)) / norms[0] / norms[1]
        if min(norms) >= 1e-9
        else 0
    )


def brute_force(ratings, measures, limit=None):
    rows = []
    for measure in measures:
        for user, profile in ratings.items():
            scores = {
                other: round(similarity(measure, profile, other_profile), 9)
                for other, other_profile in ratings.items()
                if other != user
            }
            ranked = sorted(
                (-score, other) for other, score in scores.items() if score > 0
            )
            rows += [
                (
                    measure,
                    user,
                    rank,
                    other,
                    -score,
                    len(profile.keys() & ratings[other].keys()),
                )
                for rank, (score, other) in enumerate(ranked[:limit], start=1)
            ]
    return rows


def generate_ratings(n_users, n_items, sizes):
    """Generate ratings where about a third of users are identical and some have zero variance."""
    rng = random.Random(n_items)
    ratings = {}
    for user in rng.sample(range(-50, 10 * n_users), n_users):
        items = {0, *rng.sample(range(n_items), rng.choice(sizes))} - {user % 5 or None}
        values = [3.33] if user % 7 == 0 else [0, 1.25, 2, 6.67, 10]
        profile = {item: rng.choice(values) for item in items}
        ratings[user] = {0: 1, 1: 4, 2: 5} if user % 3 == 0 else profile
    return ratings


@pytest.fixture
def waves(monkeypatch):
    """Record the number of distinct targets searched in each wave."""
    target_counts = []
    score_tiles = MatchSearch.score_tiles

    def score_tiles_spy(search, tiles):
        target_counts.append(tiles.targets.select("target").distinct().count())
        return score_tiles(search, tiles)

    monkeypatch.setattr(MatchSearch, "score_tiles", score_tiles_spy)
    return target_counts


def make_tile(ratings, measure):
    rows = [
        {
            "target": user,
            "candidate": user,
            "block": 0,
            "measure": measure,
            "floor": 0.0,
            "items": sorted(profile),
            "centred": [
                profile[item] - fmean(profile.values()) for item in sorted(profile)
            ],
        }
        for user, profile in ratings.items()
    ]
    return pa.Table.from_pylist(rows)


def find_tile_neighbors(ratings, measure, limit):
    tile, results = make_tile(ratings, measure), []
    for row in next(nearest.nearest_in_tile(tile, tile, limit + 1)).to_pylist():
        neighbors = [
            match for match in row["matches"] if match["candidate"] != row["target"]
        ][:limit]
        results += [
            (measure, row["target"], rank, *m.values())
            for rank, m in enumerate(neighbors, 1)
        ]
    return results


@pytest.mark.parametrize("dense_items", [0, 1_000], ids=["sparse", "dense"])
@pytest.mark.parametrize("measure", MEASURES)
def test_tile_search_is_exact_with_small_pages_and_chunks(
    monkeypatch, measure, dense_items
):
    for name, value in {"FIRST_PAGE": 1, "LARGEST_PAGE": 8, "WARM_UP": 7}.items():
        monkeypatch.setattr(nearest, name, value)
    overrides = {
        "CHUNK_VALUES": 40,
        "POPULAR_ITEMS": 2,
        "DENSE_ITEMS": {measure: dense_items},
    }
    for name, value in overrides.items():
        monkeypatch.setattr(scorers, name, value)
    ratings = generate_ratings(60, 12, [1, 2, 6]) | {
        -99: {50: 1.0},
        999: {60: 1.0, 61: 2.0},
    }
    assert_same_rows(
        find_tile_neighbors(ratings, measure, 3), brute_force(ratings, [measure], 3)
    )
    mismatched_tiles = make_tile(ratings, measure), make_tile(ratings, "another")
    assert not next(nearest.nearest_in_tile(*mismatched_tiles, limit=4))


def make_four_item_ratings(values):
    """Generate ratings over four items; fewer distinct `values` produce more ties."""
    rng = random.Random(0)
    item_sets = (rng.sample(range(4), rng.randint(1, 4)) for _ in range(110))
    return dict(
        enumerate({item: rng.choice(values) for item in items} for items in item_sets)
    )


parametrize_ties = pytest.mark.parametrize(
    "values", [[0, 3.33, 5], range(999)], ids=["tied", "untied"]
)


@parametrize_ties
@pytest.mark.parametrize("warm_up", [1, 30])
@pytest.mark.parametrize("measure", ["cosine", "pearson"])
def test_cone_tree_is_exact_with_single_profile_leaves(
    monkeypatch, measure, warm_up, values
):
    for name, value in {
        "WARM_UP": warm_up,
        "TREE_PROFILES": 2,
        "TREE_PAIRS": 0,
    }.items():
        monkeypatch.setattr(nearest, name, value)
    for name, value in {
        "CHUNK_VALUES": 40,
        "LEAF_PROFILES": 1,
        "LEAF_PAIRS": 1,
    }.items():
        monkeypatch.setattr(cone_tree, name, value)
    ratings = make_four_item_ratings(values)
    assert_same_rows(
        find_tile_neighbors(ratings, measure, 9), brute_force(ratings, [measure], 9)
    )


@parametrize_ties
@pytest.mark.parametrize("measure", MEASURES)
def test_group_summary_prunes_targets_without_false_negatives(measure, values):
    ratings = make_four_item_ratings(values)
    tile = make_tile(ratings, measure)
    users = sorted(ratings, key=lambda user: sorted(ratings[user]))
    targets, pass_rates = Projector(tile), []
    for group in [*np.array_split(users, 50), users]:
        scores = [
            [similarity(measure, profile, ratings[u]) for u in group]
            for profile in ratings.values()
        ]
        max_scores = np.max(scores, axis=1).round(9)
        summary = bounds.GroupSummary.of(tile.take(group))
        unpruned = summary.within_reach(
            measure, targets, np.maximum(max_scores - 1e-9, 0)
        )
        assert set(np.flatnonzero(max_scores > 0)) <= set(unpruned)
        high_thresholds = np.where(max_scores < 0.5, 0.99, 1)
        pass_rates.append(
            len(summary.within_reach(measure, targets, high_thresholds))
            / len(max_scores)
        )
    assert np.mean(pass_rates) < 0.2


def make_nine_brand_tile(n_users, measure):
    """Build a tile of users with varied preferences and 5-60 visits skewed across nine brands."""
    rng = np.random.default_rng(0)
    preferences = rng.dirichlet(2 / np.arange(1, 10), n_users)
    visits = rng.multinomial(rng.integers(5, 61, n_users), preferences)
    visits = visits[np.count_nonzero(visits, axis=1) >= 3]
    shares = (10 * visits / visits.sum(axis=1, keepdims=True)).round(2).tolist()
    ratings = (
        {brand: share for brand, share in enumerate(row) if share} for row in shares
    )
    return make_tile(dict(enumerate(ratings)), measure)


@pytest.mark.parametrize("measure", ["cosine", "pearson"])
def test_scored_pairs_grow_subquadratically_with_block_size(monkeypatch, measure):
    pair_counts = []
    score_page = nearest.score_page
    leaves = cone_tree.leaves

    def score_page_spy(measure, targets, page, threshold):
        pair_counts[-1] += len(targets) * len(page)
        return score_page(measure, targets, page, threshold)

    def leaves_spy(*args):
        for rows, members in leaves(*args):
            pair_counts[-1] += len(rows) * len(members)
            yield rows, members

    monkeypatch.setattr(nearest, "score_page", score_page_spy)
    monkeypatch.setattr(cone_tree, "leaves", leaves_spy)
    for n_users in 5_000, 20_000:
        for tile in make_nine_brand_tile(n_users, measure), make_tile(
            overlapping(n_users), measure
        ):
            pair_counts.append(0)
            next(nearest.nearest_in_tile(tile, tile, limit=51))
    assert max(np.divide(pair_counts[2:], pair_counts[:2])) < 6, pair_counts


def test_large_tile_search_uses_bounded_memory():
    tile = make_nine_brand_tile(20_000, "jaccard")
    assert (
        measure_peak_memory_mb(nearest.nearest_in_tile(tile, tile[:300], limit=51)) < 70
    )


@pytest.mark.parametrize("measure", MEASURES)
def test_neighbor_lists_are_independent_of_slice_and_chunk_size(monkeypatch, measure):
    tile = make_tile(generate_ratings(90, 12, [1, 2, 6]), measure)
    [expected] = nearest.nearest_in_tile(tile, tile, limit=4)
    for name, value in {"CHUNK_ENTRIES": 9, "SLICE_CELLS": 50, "FIRST_PAGE": 2}.items():
        monkeypatch.setattr(nearest, name, value)
    assert pa.concat_tables(nearest.nearest_in_tile(tile, tile, limit=4)) == expected


def test_routing_to_many_blocks_uses_bounded_memory():
    targets = make_nine_brand_tile(20_000, "jaccard")
    summary = bounds.GroupSummary.of(targets)._asdict() | {"measure": "jaccard"}
    summaries = pa.Table.from_pylist(
        [summary | {"number": block_id} for block_id in range(250)]
    )
    assert measure_peak_memory_mb(index_blocks.route_tile(targets, summaries)) < 30
    routes = pa.concat_tables(index_blocks.route_tile(targets, summaries))
    block_ids = np.sort(np.stack(routes["blocks"].to_numpy()))
    assert (
        routes.drop_columns("blocks") == targets and (block_ids == np.arange(250)).all()
    )


def test_dense_pearson_scoring_uses_bounded_memory():
    ratings = np.random.default_rng(0).random((30_000, 16))
    score_chunks = scorers._dense_cosine(
        "pearson", ratings, ratings[:20], np.zeros(len(ratings))
    )
    assert measure_peak_memory_mb(score_chunks) < 15


@pytest.mark.parametrize("block_cells", [30, 100_000])
@pytest.mark.parametrize(
    ("n_items", "sizes"), [(6, [1, 2, 3, 6]), (120, [0, 1, 3, 8, 40])]
)
def test_search_is_exact_for_any_block_size(
    spark, monkeypatch, n_items, sizes, block_cells
):
    monkeypatch.setattr(top_matches, "MERGE_WIDTH", 16)
    monkeypatch.setattr(top_matches, "MIN_TILE_WEIGHT", 100)
    monkeypatch.setattr(top_matches, "MAX_COPIES", 1)
    monkeypatch.setattr(top_matches, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(
        neighbor_index, "SHELF_CELLS", 10 * neighbor_index.MIN_SUMMARY_CELLS
    )
    ratings = generate_ratings(450 if block_cells > 30 else 150, n_items, sizes)
    profiles = Profiles.of(make_cells_df(spark, ratings))
    neighbors_df = nearest_neighbors(
        profiles, profiles, limit=4, block_cells=block_cells
    )
    assert_same_rows(neighbors_df, brute_force(ratings, MEASURES, 4))


@pytest.mark.usefixtures("as_if_large")
def test_search_is_exact_for_oversized_profiles(spark):
    ratings = generate_ratings(120, 60, [1, 3, 5, 5, 20])
    ratings[1] = {item: item % 11 for item in range(300)}
    profiles = Profiles.of(make_cells_df(spark, ratings), max_cells=10)
    assert profiles.packed.filter("size(items) > 10").isEmpty()
    neighbors_df = nearest_neighbors(profiles, profiles, limit=4)
    assert_same_rows(neighbors_df, brute_force(ratings, MEASURES, 4))


def test_popular_top_n_matches_sql_with_paginated_ranking(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(popularity, "CHART_PAGE", 4)
    assert_matches_sql(
        popular_top_n(spark, awkward_dir), popular_sql.POPULAR_TOP_N, awkward_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_later_waves_skip_users_with_final_neighbors(spark, waves):
    ratings = generate_ratings(300, 40, [2, 3, 5])
    profiles = Profiles.of(make_cells_df(spark, ratings))
    neighbors_df = nearest_neighbors(
        profiles, profiles, ["cosine"], limit=3, block_cells=150
    )
    assert_same_rows(neighbors_df, brute_force(ratings, ["cosine"], 3))
    assert waves[0] < 0.75 * len(ratings) and sum(waves[1:]) < 0.05 * len(ratings)


def assert_recall(neighbors_df, ratings, limit, min_recall):
    ground_truth = {(row[1], row[3]): row for row in brute_force(ratings, ["cosine"])}
    exact_top_k = [row for row in ground_truth.values() if row[2] <= limit]
    min_scores = {user: score for _, user, _, _, score, _ in exact_top_k}
    matches = {}
    for user, rank, neighbor, score in sorted(collect_sorted_rows(neighbors_df)):
        assert score == pytest.approx(ground_truth[user, neighbor][4], abs=2e-9)
        matches.setdefault(user, []).append((-score, neighbor))
        assert rank == len(matches[user]) <= limit
    assert all(entries == sorted(set(entries)) for entries in matches.values())
    hits = sum(
        -score >= min_scores[user] for user in matches for score, _ in matches[user]
    )
    assert hits >= min_recall * len(exact_top_k)


@pytest.fixture
def work(monkeypatch):
    """Record the number of routed target rows and candidate pairs in each search step."""
    step_counts = []
    score_tiles = MatchSearch.score_tiles

    def score_tiles_spy(search, tiles):
        n_targets, n_candidates = (
            dict(df.groupBy("tile").count().collect()) for df in tiles[:2]
        )
        step_counts.append(
            (
                sum(n_targets.values()),
                sum(n * n_candidates.get(tile, 0) for tile, n in n_targets.items()),
            )
        )
        return score_tiles(search, tiles)

    monkeypatch.setattr(MatchSearch, "score_tiles", score_tiles_spy)
    return step_counts


def overlapping(n_users):
    """Generate ratings where all pairs share several items, so top scores don't saturate at 1."""
    rng = random.Random(0)
    return {
        user: {item: rng.random() for item in rng.sample(range(5), 4)}
        for user in range(n_users)
    }


def sparse(n_users):
    """Generate ratings where the item count grows with `n_users` and everyone rates item 0."""
    rng = random.Random(0)
    item_sets = ([0, *rng.sample(range(1, n_users // 4), 4)] for _ in range(n_users))
    return dict(
        enumerate({item: rng.random() for item in items} for items in item_sets)
    )


@pytest.mark.parametrize(
    ("measure", "users"),
    [("jaccard", sparse), ("pearson", sparse), ("cosine", overlapping)],
)
def test_search_cost_grows_subquadratically(spark, monkeypatch, work, measure, users):
    """4x the users should cost well under 16x, with index size bounded by the rating count."""
    monkeypatch.setattr(neighbor_index, "BLOCKS_PER_TASK", 100)
    monkeypatch.setattr(top_matches, "TASKS_PER_CORE", 1)

    def measure_search_cost(n_users):
        work.clear()
        cells_df = make_cells_df(spark, users(n_users))
        profiles = Profiles.of(cells_df)
        index = build_neighbor_index(profiles, [measure], 3, block_cells=50)
        nearest_neighbors(profiles, profiles, [measure], 3, index=index)
        assert index.members.count() <= n_users
        assert (
            index.later().summaries.selectExpr("sum(size(items))").first()[0]
            <= cells_df.count()
        )
        return np.array([work[-1], np.sum(work, axis=0)])

    last_wave_growth, total_growth = measure_search_cost(2_400) / measure_search_cost(
        600
    )
    assert max(last_wave_growth) < 7 and max(total_growth) < 10, (
        last_wave_growth,
        total_growth,
    )


@pytest.mark.parametrize(("bucket_lists", "is_widened"), [(16, False), (1, True)])
def test_buckets_are_widened_until_min_recall_is_met(
    spark, monkeypatch, work, bucket_lists, is_widened
):
    monkeypatch.setattr(neighbor_search, "BUCKET_LISTS", bucket_lists)
    monkeypatch.setattr(neighbor_search, "AUDITED_USERS", 200)
    ratings = overlapping(500) | {600: {9: 1, 10: 2}, 601: {1: 5}}
    ratings |= {user: ratings[0] for user in range(500, 504)}
    profiles = Profiles.of(make_cells_df(spark, ratings))
    neighbors_df = nearest_neighbors(profiles, profiles, ["cosine"], 5, min_recall=0.9)
    assert_recall(neighbors_df.drop("measure", "n_common"), ratings, 5, 0.9)
    assert (len(work) > 2) == is_widened


def test_per_bucket_neighbor_lists_are_merged_across_batches(monkeypatch):
    monkeypatch.setattr(nearest, "MERGED_ENTRIES", 9)
    rng, rows, expected = random.Random(0), [], []

    def make_row(target, ids):
        scores = [(1 + candidate % 4) / 4 for candidate in ids]
        return {
            "target": target,
            "candidate": ids,
            "score": scores,
            "n_common": [*map(abs, ids)],
        }

    for target, n_buckets in {b"c": 1, b"a": 12, b"d": 2, b"b": 5}.items():
        buckets = [
            rng.sample(range(-4, 9), rng.randint(1, 3)) for _ in range(n_buckets)
        ]
        rows += [make_row(target, ids) for ids in buckets]
        expected.append(
            make_row(
                target, sorted(set().union(*buckets), key=lambda n: (-(n % 4), n))[:3]
            )
        )
    merged = nearest.merge_lists(3, pa.Table.from_pylist(rows).to_batches(7))
    assert pa.Table.from_batches(merged).to_pylist() == expected


def test_plane_projection_covers_every_item_of_long_profile(spark):
    ratings = {1: {item: item for item in range(40)}}
    planes_df = neighbor_search._project_onto_planes(
        Profiles.of(make_cells_df(spark, ratings)).packed
    )
    assert planes_df.count() == 40 * (1 + neighbor_search.PLANE_REACH)


def test_unknown_measure_raises(spark):
    profiles = Profiles.of(make_cells_df(spark, WORKED_EXAMPLE))
    with pytest.raises(ValueError, match="euclid"):
        nearest_neighbors(profiles, profiles, ["euclid"])
