from math import inf, nan

import numpy as np
import pytest

from patronage.llm import chebyshev, jobs, vectors
from patronage.llm.whitening import WhiteningModel
from tests.llm.corpus import embeddings, with_conflicting_columns

INVALID_VECTORS = [*enumerate([None, [None, 1.0], [nan], [-inf]], 800)]
SPECTRA = {
    "flat": np.linspace(66, 58, 96),
    "flat below two spikes": [400, 130, *np.linspace(69, 48, 94)],
    "steep": 0.5 ** np.arange(96),
    "one huge value": [1e9, *np.linspace(2, 1, 95)],
    "tied": [5] * 10 + [3] * 40 + [1] * 46,
    "nearly tied beyond the block": [
        *(3 - 1e-7 * np.arange(50)),
        *np.linspace(2, 0, 46),
    ],
    "low rank": [3, 2, 1] + [0] * 93,
    "zero": [0] * 96,
}


def brute_force(matrix, n_components):
    """Compute the whitened rows and explained variance ratios from the full covariance matrix."""
    distinct = np.unique(matrix, axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_eigvals = eigvals[::-1][:n_components]
    eigvecs = eigvecs[:, ::-1][:, :n_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(n_components)]
    )
    return (matrix - distinct.mean(axis=0)) @ eigvecs / np.sqrt(
        top_eigvals
    ), top_eigvals / eigvals.sum()


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_tolerance(name):
    eigvals = np.array(SPECTRA[name], float)
    eigvecs = np.linalg.qr(np.random.default_rng(1).standard_normal((96, 96))).Q
    matrix = eigvecs * eigvals @ eigvecs.T
    pairs = chebyshev.compute_leading_eigenpairs(
        lambda block: matrix @ block, 96, 16, 1e-13
    )
    assert pairs.residual <= 1e-13
    assert pairs.values == pytest.approx(eigvals[:16], abs=1e-12 * eigvals[0])
    assert pairs.vectors.T @ pairs.vectors == pytest.approx(np.eye(16), abs=1e-13)
    assert (
        np.abs(matrix @ pairs.vectors - pairs.vectors * pairs.values).max()
        <= 2e-13 * eigvals[0]
    )


def test_chebyshev_filter_needs_fewer_block_products_than_power_iteration():
    eigvals, block_widths = SPECTRA["flat"], []

    def multiply(block):
        block_widths.append(block.shape[1])
        return eigvals[:, None] * block

    assert np.log(1e-13) / np.log(eigvals[32] / eigvals[15]) > 1000
    assert (
        chebyshev.compute_leading_eigenpairs(multiply, 96, 16, 1e-13).n_products
        == len(block_widths)
        < 50
    )
    assert max(block_widths) == 33


def test_whitening_matches_brute_force_with_large_mean(spark, monkeypatch):
    """A third of the rows duplicate one vector, and the sums use a two-level tree aggregation."""
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    matrix = (
        np.random.default_rng(0).normal(size=(300, 12)) * np.arange(1, 13) ** 2 + 1e9
    )
    matrix[200:] = matrix[0]
    rows = [
        *enumerate(matrix.tolist()),
        (None, matrix[1].tolist()),
        (2, matrix[2].tolist()),
    ]
    df = with_conflicting_columns(embeddings(spark, rows + INVALID_VECTORS))
    model = WhiteningModel.fit(df, n_components=3)
    expected, variance_ratios = brute_force(matrix - 1e9, 3)
    assert model.n_vectors == 200 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(variance_ratios)
    whitened = model.transform(df).collect()
    assert len(whitened) == len(rows)
    for row in whitened:
        assert row.whitened == pytest.approx(
            expected[1 if row.vec_id is None else row.vec_id]
        )
        assert row.vector == "theirs"


def test_drops_zero_variance_components(spark):
    df = embeddings(spark, [(1, []), (2, [3.0, 4.0]), (3, [6.0, 8.0, 0.0])])
    model = WhiteningModel.fit(df)
    assert model.components.vectors.T == pytest.approx(np.array([[0.6, 0.8, 0]]))
    whitened = [
        row.whitened[0] for row in model.transform(df).orderBy("vec_id").collect()
    ]
    assert whitened == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    with pytest.raises(Exception, match="has 4 components"):
        model.transform(embeddings(spark, [(1, [1.0] * 4)])).collect()


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]]
)
def test_input_without_variance_yields_no_components(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_components(spark, str(tmp_path)).collect() == []


def test_whitened_components_job_matches_reference_on_sample_data(spark, data_dir):
    rows = jobs.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    matrix = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(int) + 1_000_000
    )
    distinct = np.unique(matrix, axis=0)
    expected, variance_ratios = brute_force(matrix, 16)
    report = jobs.whitened_components(spark, data_dir).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: report[name].to_numpy().reshape(-1, 16) for name in report.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(distinct)
    ).all()
    deviations = np.square(len(distinct) * matrix - distinct.sum(axis=0)).sum(axis=1)
    assert (actual["deviation"] == deviations[:, None]).all()
    assert np.abs(actual["whitened"] - expected).max() < 1e-8
    assert (
        np.allclose(actual["explained"], variance_ratios)
        and actual["identity_error"].max() < 1e-12
    )
