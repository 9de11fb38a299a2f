"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou and Saad, 2007). A Chebyshev polynomial is
bounded by 1 on the unwanted part of the spectrum, and outside it grows faster than any other such
polynomial. Applying it to a block of vectors takes one matrix product per degree. The block is then
orthonormalized and rotated to its Ritz vectors, repeating until the residuals are within tolerance.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Early estimates give poor filter bounds, so the degree starts low and doubles up to the maximum.
FIRST_DEGREE, MAX_DEGREE = 3, 16
# Maximum amplification of one direction before the others are lost to rounding error.
MAX_GAIN = 1e12
# Double the block size after this many products without convergence, which indicates that a cluster
# of eigenvalues spans the block boundary.
PRODUCTS_PER_WIDTH = 64

_EPSILON = np.finfo(float).eps


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order and their unit eigenvectors, one per column.

    Each pair has a backward error of at most `residual` times the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    n_products: int


class _LanczosProbedMatrix:
    """Operator that appends a Lanczos vector to each product to estimate the smallest eigenvalue.

    Embeddings have similar variance in all directions, so a filter whose interval started at 0
    would need several times the degree.
    """

    def __init__(self, multiply: Multiply, start: np.ndarray):
        self._multiply, self.n_products = multiply, 0
        self._probes = [start / np.linalg.norm(start)]
        self._images = []

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        self.n_products += 1
        if len(self._images) == len(self._probes):
            return self._multiply(block)
        product = self._multiply(np.column_stack([block, self._probes[-1]]))
        probes = np.array(self._probes)
        residual = product[:, -1]
        self._images.append(residual)
        for _ in range(2):
            residual = residual - probes.T @ (probes @ residual)
        if np.linalg.norm(residual) > np.sqrt(_EPSILON) * np.linalg.norm(
            self._images[-1]
        ):
            self._probes.append(residual / np.linalg.norm(residual))
        return product[:, :-1]

    def lowest_value(self) -> float:
        """Estimate a lower bound on the spectrum. This only affects convergence speed."""
        images = np.array(self._images).T
        probes = np.array(self._probes[: len(self._images)]).T
        values, vectors, images = _rayleigh_ritz(probes, images)
        return max(
            values[-1] - np.linalg.norm(images[:, -1] - values[-1] * vectors[:, -1]),
            0.0,
        )


def compute_leading_eigenpairs(
    multiply: Multiply, dimension: int, k: int, tolerance: float, seed: int = 0
) -> Eigenpairs:
    """Return the top `k` eigenpairs of a positive semidefinite matrix, or all if it has fewer."""
    rng = np.random.default_rng(seed)
    matrix = _LanczosProbedMatrix(multiply, rng.standard_normal(dimension))
    block = rng.standard_normal((dimension, 2 * k))
    degree = FIRST_DEGREE
    expand_after = PRODUCTS_PER_WIDTH
    while True:
        basis = np.linalg.qr(block[:, :dimension]).Q
        values, basis, images = _rayleigh_ritz(basis, matrix @ basis)
        residuals = np.linalg.norm(images - basis * values, axis=0)[:k] / (
            values[0] or 1.0
        )
        if residuals.max() <= tolerance or len(values) == dimension:
            return Eigenpairs(
                values[:k], basis[:, :k], residuals.max(), matrix.n_products
            )

        block = _apply_chebyshev_filter(
            matrix, values, basis, images, residuals / tolerance, degree
        )
        degree = min(2 * degree, MAX_DEGREE)
        if matrix.n_products >= expand_after:
            block = np.hstack([block, rng.standard_normal(block.shape)])
            expand_after += PRODUCTS_PER_WIDTH


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the descending Ritz values for an orthonormal basis, with their vectors and images."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    matrix: _LanczosProbedMatrix,
    values: np.ndarray,
    basis: np.ndarray,
    images: np.ndarray,
    residual_ratios: np.ndarray,
    max_degree: int,
) -> np.ndarray:
    """Damp the spectrum below the smallest Ritz value, locking the leading converged columns.

    `residual_ratios` holds each wanted residual divided by the tolerance. The degree is capped at
    what is needed to reduce each residual by that factor.
    """
    n_locked = np.argmax(residual_ratios > 1)
    locked, previous = np.hsplit(basis, [n_locked])
    radius = max((values[-1] - matrix.lowest_value()) / 2, _EPSILON * values[0])
    centre = values[-1] - radius
    growth = np.arccosh(
        np.maximum((values[: len(residual_ratios)] - centre) / radius, 1 + _EPSILON)
    )
    required_degree = np.ceil(
        np.max(np.arccosh(np.maximum(residual_ratios, 1)) / growth)
    )
    degree = int(
        min(max_degree, required_degree, np.arccosh(MAX_GAIN) / growth[n_locked])
    )

    def shift_and_deflate(block: np.ndarray, image: np.ndarray) -> np.ndarray:
        shifted = (image - centre * block) / radius
        return shifted - locked @ (locked.T @ shifted)

    current = shift_and_deflate(previous, images[:, n_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matrix @ current) - previous,
        )
    return np.hstack([locked, current])
