import pickle

import numpy as np
import pandas as pd
import pytest
from patronage.models.low_rank import LowRankModel
from tests.support import assert_same_rows, make_cells_df, collect_sorted_rows
from tests.test_neighbors import generate_ratings


def dense_approximations(cells_pdf, max_rank):
    """Yield (rank, explained variance ratio, predictions) from a dense SVD of imputed ratings."""
    ratings = cells_pdf.pivot(index="user_id", columns="item_id", values="rating")
    user_means = ratings.mean(axis=1).to_numpy()[:, None]
    u, sigma, vt = np.linalg.svd(
        ratings.fillna(ratings.mean()) - user_means, full_matrices=False
    )
    for rank in range(1, min(max_rank, len(sigma)) + 1):
        predictions = u[:, :rank] * sigma[:rank] @ vt[:rank] + user_means
        variance_ratio = np.sum(sigma[:rank] ** 2) / np.sum(sigma**2)
        yield rank, variance_ratio, pd.DataFrame(
            predictions, ratings.index, ratings.columns
        ).stack()


@pytest.mark.usefixtures("as_if_large")
def test_blocked_fit_matches_dense_svd_on_skewed_ratings(spark):
    ratings = generate_ratings(100, 12, [2, 3, 5]) | {
        1: {item: item % 7 for item in range(14)}
    }
    cells_df = make_cells_df(spark, ratings)
    model = LowRankModel.fit(cells_df, max_rank=3, block_cells=100)
    reference = list(dense_approximations(cells_df.toPandas(), 3))
    assert model.kept_shares == pytest.approx([ratio for _, ratio, _ in reference])
    pairs_df = make_cells_df(
        spark, {user: {0: 0, 13: 0, 99: 0} for user in [*ratings, -999]}
    )
    expected = [
        (*row, rank, preds.get(row[:2]))
        for row in collect_sorted_rows(pairs_df)
        for rank, _, preds in reference
    ]
    assert_same_rows(model.score(pairs_df), expected)


def test_zero_matrix_has_undefined_variance_ratio_and_predicts_user_means(spark):
    cells_df = make_cells_df(
        spark, {1: {1: 3, 2: 3, 3: 3}, 2: {1: 7.1, 2: 7.1, 3: 7.1}}
    )
    model = LowRankModel.fit(cells_df)
    assert model.kept_shares == [None, None]
    assert all(
        row.prediction == pytest.approx(row.rating)
        for row in model.score(cells_df).collect()
    )
