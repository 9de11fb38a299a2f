"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

Components are computed by Chebyshev-filtered subspace iteration. Each multiplication by the
covariance matrix is one pass over cached vector blocks and does not shuffle them. A task returns
only a matrix of dimensions by a few directions, so memory use is independent of the row count and
is not quadratic in the dimension.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import frames
from patronage.llm.chebyshev import Eigenpairs, compute_leading_eigenpairs
from patronage.llm.kernels import covariance
from patronage.llm.vectors import VectorBlocks, is_valid_vector

# Variances below this fraction of the largest are rounding noise and cannot be scaled to 1.
MIN_VARIANCE_SHARE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components of `n_vectors` distinct vectors, using the population covariance.

    The vectors sum to `n_vectors * origin + offset_sums`, which is exact for integers.
    `identity_error` is the largest measured absolute difference between an entry of the whitened
    covariance and the corresponding entry of the identity matrix.
    """

    n_vectors: int
    origin: np.ndarray
    offset_sums: np.ndarray
    components: Eigenpairs
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str = "embedding",
        n_components: int = 16,
        tolerance: float = 1e-13,
    ) -> Self:
        """Fit on the distinct vectors in `column`, so duplicates carry no extra weight.

        Null vectors and vectors with null or non-finite elements are ignored. Short or empty
        vectors are zero-padded to the longest length. Zero-variance directions are dropped, so
        there may be fewer than `n_components` components, and none for one vector or empty input.
        Components with tied variances get arbitrary orthogonal directions. Signs are chosen so that
        each component's largest-magnitude entry is positive.
        """
        if n_components < 1:
            raise ValueError("n_components must be positive")
        vector = F.col(column).cast("array<double>").alias("vector")
        vectors = df.filter(is_valid_vector(column)).select(vector)
        n_dims, min_vector = vectors.agg(
            F.max(F.size("vector")), F.min("vector")
        ).first()
        if not n_dims:
            empty_eigenpairs = Eigenpairs(np.zeros(0), np.zeros((0, 0)), 0.0, 0)
            return cls(
                int(min_vector is not None), np.zeros(0), np.zeros(0), empty_eigenpairs
            )

        origin = np.append(min_vector, np.zeros(n_dims - len(min_vector)))
        with VectorBlocks(
            vectors.distinct(), partial(covariance.offsets_from, origin)
        ) as blocks:
            sums, [n] = np.split(blocks.total(covariance.sums_and_count), [n_dims])

            def apply_covariance(directions: np.ndarray) -> np.ndarray:
                return (
                    blocks.total(
                        partial(covariance.scatter_times, sums / n, directions)
                    )
                    / n
                )

            eigenpairs = _drop_low_variance_components(
                compute_leading_eigenpairs(
                    apply_covariance, n_dims, n_components, tolerance
                )
            )
            moments = (
                blocks.total(
                    partial(covariance.squares, sums / n, _whitening_matrix(eigenpairs))
                )
                / n
            )
        errors = np.abs(moments[:-1] - np.eye(len(eigenpairs.values)).ravel())
        return cls(
            int(n),
            origin,
            sums,
            eigenpairs,
            float(moments[-1]),
            float(errors.max(initial=0)),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.components.values / self.total_variance

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` array column, replacing any existing column of that name.

        Rows with vectors that `fit` would ignore are dropped, and duplicate rows are kept. The job
        fails if a vector has more dimensions than the model.
        """
        mean_offset = self.offset_sums / max(self.n_vectors, 1)
        project = partial(
            covariance.project,
            self.origin,
            mean_offset,
            _whitening_matrix(self.components),
        )
        whitened = frames.apply_arrow_kernel(
            project, "array<double>", F.col(column).cast("array<double>")
        )
        return df.filter(is_valid_vector(column)).withColumn("whitened", whitened)


def _drop_low_variance_components(eigenpairs: Eigenpairs) -> Eigenpairs:
    has_variance = eigenpairs.values > MIN_VARIANCE_SHARE * eigenpairs.values[0]
    vectors = eigenpairs.vectors[:, has_variance]
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0)[None], axis=0
    )
    return eigenpairs._replace(
        values=eigenpairs.values[has_variance],
        vectors=vectors * np.sign(largest_entries),
    )


def _whitening_matrix(eigenpairs: Eigenpairs) -> np.ndarray:
    return eigenpairs.vectors / np.sqrt(eigenpairs.values)
