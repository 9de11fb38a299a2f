from collections import Counter, defaultdict
from hashlib import sha256
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import jobs, vectors
from patronage.llm.vector_codes import ProductQuantizer
from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.llm.test_whitening import INVALID_VECTORS
from tests.support import assert_same_rows


def brute_force(rows, n_subspaces=16, n_centroids=64, n_iterations=2):
    """Return the codebooks and each vector's code and squared error. `rows` must be sorted by id."""
    subspace_dim = len(rows[0]) // n_subspaces
    codebooks, assignments = [], []
    for start in range(0, n_subspaces * subspace_dim, subspace_dim):
        subvectors = [row[start : start + subspace_dim] for row in rows]
        centroids = subvectors[:n_centroids]
        for iteration in range(n_iterations + 1):
            distances = (
                np.square(np.array(subvectors)[:, None] - np.array(centroids))
                .sum(axis=2)
                .tolist()
            )
            nearest = [
                min((d, cluster_id) for cluster_id, d in enumerate(row))
                for row in distances
            ]
            clusters = defaultdict(list)
            for subvector, (_, cluster_id) in zip(subvectors, nearest):
                clusters[cluster_id].append(subvector)
            for cluster_id, members in (
                clusters.items() if iteration < n_iterations else ()
            ):
                centroids[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(centroids)
        assignments.append(nearest)
    return codebooks, [
        (bytes(n for _, n in matches), sum(d for d, _ in matches))
        for matches in zip(*assignments)
    ]


def expected_report(rows):
    rows = sorted(rows)
    codebooks, encoded = brute_force([[floor(256 * x) for x in row[1]] for row in rows])
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, encoded):
        error_by_label[row[2]] += error
    return [
        (row[0], code.hex(), e, error_by_label[row[2]], digest)
        for row, (code, e) in zip(rows, encoded)
    ]


def test_compressed_vectors_job_matches_reference_on_sample_data(spark, data_dir):
    df = jobs.read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert_same_rows(
        jobs.compressed_vectors(spark, data_dir), expected_report(df.collect())
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_rows", [0, 1, 5, 150])
def test_handles_ties_empty_clusters_and_null_labels(spark, tmp_path, n_rows):
    matrix = np.random.default_rng(0).integers(-2, 2, (n_rows, 32)) / 256
    matrix[::3] = matrix[:1]
    rows = [(-n, vector, n % 3 or None) for n, vector in enumerate(matrix.tolist())]
    embeddings(spark, rows + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        jobs.compressed_vectors(spark, str(tmp_path)), rows and expected_report(rows)
    )


def test_reconstruction_error_matches_reported_error(spark, monkeypatch):
    """Covers large dictionaries, vectors of unequal length, duplicate rows and a null id."""
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    rows = [*enumerate(np.random.default_rng(0).normal(0, 1e6, (1500, 5)).tolist())]
    rows += [rows[1499], (1500, []), (None, [7.0])]
    df = with_conflicting_columns(embeddings(spark, rows))
    df = df.withColumn("vector", vectors.quantize_vector("embedding", 1))
    model = ProductQuantizer.fit(df, n_parts=3, n_entries=9, n_rounds=3)
    padded = [[*map(floor, vector), *[0] * 6][:6] for _, vector in rows]
    codebooks, expected = brute_force(padded, 3, 9, 3)
    assert model.codebooks.tolist() == codebooks
    actual = model.decode(model.encode(df)).collect()
    assert_same_rows([(bytes(row.code), row.error) for row in actual], expected)
    for row in actual:
        assert (
            sum((a - b) ** 2 for a, b in zip([*row.vector, *[0] * 6], row.decoded))
            == row.error
        )


def test_empty_vectors_map_to_first_centroid(spark):
    df = spark.range(3).select(
        F.col("id").alias("vec_id"), F.expr("array_repeat(0, 0) vector")
    )
    encoded_df = ProductQuantizer.fit(df, n_parts=2).encode(df)
    assert_same_rows(encoded_df.select("code", "error"), [(bytes(2), 0)] * 3)


@pytest.mark.parametrize(
    ("value", "message"), [(1e12, "over 64 bits"), (1e30, "too large")]
)
def test_fit_raises_on_overflowing_or_non_integer_components(spark, value, message):
    df = embeddings(spark, [(1, [value])]).withColumn(
        "vector", vectors.quantize_vector("embedding", 1)
    )
    with pytest.raises(Exception, match=message):
        ProductQuantizer.fit(df)
    with pytest.raises(TypeError, match="integers"):
        ProductQuantizer.fit(df, "embedding")
