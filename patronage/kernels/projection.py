"""Vectorized projection of rating profiles onto the items they share with other profiles."""

import numpy as np
import pyarrow as pa

from patronage.kernels.arrays import flatten, lengths, owners, spans


class Projector:
    """Inverted index of profile cells, holding `items`, `rows` and centred `values` in item order.

    The cost of a projection depends on the number of matching cells, not on profile length.
    Profiles with items but no ratings have values of 0.
    """

    def __init__(self, profiles: pa.Table):
        items = flatten(profiles["items"])
        values = flatten(profiles["centred"])
        order = np.argsort(items)
        self.sizes = lengths(profiles["items"])
        self.items = items[order]
        self.rows = owners(profiles["items"])[order]
        self.values = values[order] if len(values) else np.zeros(len(items))

    def cells_on(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, index into `items` and value of each cell that matches `items`."""
        starts = np.searchsorted(self.items, items)
        counts = np.searchsorted(self.items, items, "right") - starts
        cells = spans(starts, counts)
        return (
            self.rows[cells],
            np.repeat(np.arange(len(items)), counts),
            self.values[cells],
        )

    def matrix_on(self, items: np.ndarray) -> np.ndarray:
        """Return a dense matrix of profiles by `items`, with NaN for missing ratings."""
        columns = np.full((len(items), len(self.sizes)), np.nan)
        bounds = (
            np.searchsorted(self.items, items, side) for side in ("left", "right")
        )
        for column, start, stop in zip(columns, *bounds):
            column[self.rows[start:stop]] = self.values[start:stop]
        return columns.T
