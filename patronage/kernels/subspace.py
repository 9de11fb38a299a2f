"""Per-block steps for the truncated SVD of a mean-imputed rating matrix.

The Gram matrix is `S'S + T C T'`, where S holds the sparse residuals, T holds three `terms` per
item and C is a 3x3 coupling matrix. The item state stores a `basis` and its `images` under `S'S`,
along with new search directions in `probe` and their images in `echo`.
"""

from typing import NamedTuple

import numpy as np

from patronage.kernels.exchange import State
from patronage.kernels.refit import Block


class MultiplyStep(NamedTuple):
    """An `exchange.Step` that multiplies the fixed side's `source` by the sparse matrix."""

    source: str
    result: str

    def outgoing(self, fixed: State) -> np.ndarray:
        return fixed[self.source]

    def from_cells(self, state: State, block: Block) -> State:
        return self.from_sums(
            state, block.weighted_sums(slice(len(state["entity_id"])))
        )

    def sums(self, block: Block, first_row: int) -> np.ndarray:
        return block.weighted_sums(slice(first_row, None))

    def from_sums(self, state: State, sums: np.ndarray) -> State:
        return state | {self.result: sums}


class BackProjectionStep:
    """An `exchange.LinearStep` that projects user `scores` back into item space as `echo`."""

    def outgoing(self, fixed: State) -> np.ndarray:
        return fixed["scores"]

    def sums_shape(self, state: State) -> tuple[int, int]:
        return state["probe"].shape

    def from_sums(self, state: State, sums: np.ndarray) -> State:
        return state | {"echo": sums}


def inner_products(items: State) -> np.ndarray:
    """Return the inner products of all directions with each other, their images and the terms."""
    directions, images = _stack_basis_and_probes(items)
    return directions.T @ np.hstack([directions, images, items["terms"]])


def restart(
    rotation: np.ndarray,
    values: np.ndarray,
    coupled: np.ndarray,
    n_probes: int,
    items: State,
) -> State:
    """Restart with the Ritz vectors as the basis and the first `n_probes` residuals as probes."""
    basis, images = (matrix @ rotation for matrix in _stack_basis_and_probes(items))
    residuals = images + items["terms"] @ coupled - basis * values
    return items | {"basis": basis, "images": images, "probe": residuals[:, :n_probes]}


def item_factors(rank: int, items: State) -> State:
    """Build item factors: a constant 1 to multiply the user mean, then the singular vectors."""
    vectors = items["basis"][:, :rank]
    return items | {"probe": vectors, "factors": np.insert(vectors, 0, 1, axis=1)}


def user_factors(level: float, terms: np.ndarray, users: State) -> State:
    """Build user factors: the mean, then the imputed, centred row projected on singular vectors."""
    scores = (
        users["scores"]
        + terms[:, 0]
        - np.outer(users["user_mean"] - level, terms[:, 1])
    )
    return users | {"factors": np.column_stack([users["user_mean"], scores])}


def _stack_basis_and_probes(items: State) -> tuple[np.ndarray, np.ndarray]:
    if "basis" not in items:
        return items["probe"], items["echo"]
    return np.hstack([items["basis"], items["probe"]]), np.hstack(
        [items["images"], items["echo"]]
    )
