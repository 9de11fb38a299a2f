import numpy as np
import pytest

from patronage.models import chance, evaluation, slope_one, splits
from patronage.models.matrix import CELL_KEY
from patronage.models.profiles import Profiles
from tests.support import (
    assert_same_rows,
    make_cells_df,
)
from tests.test_neighbors import generate_ratings


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("studies"))


def assert_valid_error_metrics(metrics_df):
    metrics_by_model = {row.model: row for row in metrics_df.collect()}
    assert set(metrics_by_model) == set(evaluation.ALL_MODELS)
    row = metrics_by_model["factorization"]
    assert 0 < row.n_scored <= row.n_truth == metrics_by_model["popular"].n_truth
    assert row.mae <= row.rmse < 10 and row.mse == pytest.approx(row.rmse**2)


@pytest.mark.parametrize(("given", "n_known"), [(-2, 3), (0, 0), (2, 2), (9, 5)])
def test_holdout_splits_have_exact_sizes(spark, given, n_known):
    cells_df = spark.range(450).selectExpr(
        "id DIV 5 AS user_id", "id % 5 AS item_id", "1D AS rating"
    )
    role_counts_df = (
        splits.hold_out_users(cells_df, 0.7, given).cells.groupBy("split_role").count()
    )
    expected = {"train": 63 * 5, "known": 27 * n_known, "unknown": 27 * (5 - n_known)}
    assert dict(role_counts_df.collect()) == {
        role: size for role, size in expected.items() if size
    }


@pytest.mark.parametrize("max_paired_cells", [2, 1000])
def test_slope_one_matches_hand_computed_prediction(spark, max_paired_cells):
    """Item 1 has a mean deviation of +0.5 from item 2 (two users) and +3 from item 3 (one user)."""
    train_df = make_cells_df(spark, {1: {1: 5, 2: 3, 3: 2}, 2: {1: 3, 2: 4}})
    known_df = make_cells_df(spark, {3: {2: 2, 3: 5}, 4: {9: 1}})
    targets_df = make_cells_df(spark, {3: {1: 0}, 4: {1: 0}})
    predictions_df = slope_one.predict(train_df, targets_df, known_df, max_paired_cells)
    assert_same_rows(predictions_df, [(3, 1, (2 * 2.5 + 8) / 3)])


@pytest.mark.usefixtures("as_if_large")
def test_slope_one_aggregates_rating_pairs_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(slope_one, "BLOCK_PAIRS", 20)
    ratings = generate_ratings(200, 12, [1, 3, 9])
    item_pairs = [
        (item, other)
        for item in range(-1, 9)
        for other in range(2, 14)
        if item + other != 7
    ]
    expected = [
        (item, other, len(diffs), float(sum(diffs)))
        for item, other in item_pairs
        if (
            diffs := [
                r[item] - r[other]
                for r in ratings.values()
                if {item, other} <= r.keys()
            ]
        )
    ]
    pairs_df = spark.createDataFrame(item_pairs, "item_id bigint, other_id bigint")
    partial_sums_df = slope_one._partial_sums(
        Profiles.of(make_cells_df(spark, ratings)), pairs_df
    )
    assert_same_rows(partial_sums_df, expected)


def test_similarity_baselines_match_hand_computed_values(spark):
    """Users 1 and 2 correlate positively with each other and negatively with user 3.

    User 4 has no co-rated items with any other user.
    """
    ratings = {1: {1: 1, 2: 3}, 2: {1: 2, 2: 8}, 3: {1: 5, 2: 1}, 4: {3: 1}}
    signed_stats = 6, 0.5, -1 / 3, -1.0, -1.0, -1.0, 1.0, 1.0
    jaccard_stats = 6, 1.0, 0.5, 0.0, 0.0, 0.0, 1.0, 1.0
    baselines_df = chance.compute_similarity_baselines(make_cells_df(spark, ratings))
    assert_same_rows(
        baselines_df,
        [
            ("cosine", *signed_stats),
            ("jaccard", *jaccard_stats),
            ("pearson", *signed_stats),
        ],
    )
    empty_baselines_df = chance.compute_similarity_baselines(
        make_cells_df(spark, {})
    ).drop("measure")
    assert_same_rows(empty_baselines_df, [(0, *[None] * 7)] * 3)


def test_sampled_baselines_approximate_exact_baselines(spark):
    cells_df = make_cells_df(spark, generate_ratings(400, 30, [2, 5, 9]))
    exact, sampled = (
        sorted(chance.compute_similarity_baselines(cells_df, n).collect())
        for n in (10**6, 40_000)
    )
    for exact_row, sampled_row in zip(exact, sampled):
        assert sampled_row.n_pairs == exact_row.n_pairs > 70_000
        assert sampled_row[2:4] == pytest.approx(exact_row[2:4], abs=0.01)
