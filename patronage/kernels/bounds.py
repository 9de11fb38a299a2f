"""Similarity bounds that prune whole candidate groups for a target using summary statistics.

The same bounds apply to blocks across the cluster and to pages within a block. They never prune a
candidate whose rounded score exceeds the target's threshold.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from patronage.kernels.projection import Projector
from patronage.kernels.similarity import round_scores

# Minimum number of co-rated items for each measure to be defined.
MIN_COMMON_ITEMS = {"cosine": 1, "pearson": 2}
# Maximum number of items in a bounding box. In higher dimensions, a box prunes nothing.
MAX_AXES = 16

# Pads every bounding box by more than the rounding error of a unit vector.
_BOUND_TOLERANCE = 1e-12


class GroupSummary(NamedTuple):
    """A group's min/max profile size and the min/max L2-normalized rating of each of its `items`.

    `is_common` marks the items rated by every profile in the group.
    """

    min_size: int
    max_size: int
    items: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_common: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table) -> Self:
        """Build a summary from a non-empty table of profiles."""
        projector = Projector(profiles)
        norms = np.sqrt(np.bincount(projector.rows, projector.values**2))
        normalized = projector.values / np.where(norms > 0, norms, 1)[projector.rows]
        items, starts, counts = np.unique(
            projector.items, return_index=True, return_counts=True
        )
        bounds = np.minimum.reduceat(normalized, starts), np.maximum.reduceat(
            normalized, starts
        )
        return cls(
            projector.sizes.min(),
            projector.sizes.max(),
            items,
            *bounds,
            counts == len(profiles)
        )

    def within_reach(
        self, measure: str, targets: Projector, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of targets for which this group may score above `thresholds`."""
        rows, positions, values = targets.cells_on(self.items)
        n_shared = np.minimum(
            np.bincount(rows, minlength=len(thresholds)), self.max_size
        )
        if measure == "jaccard":
            min_union_size = targets.sizes + np.maximum(self.min_size - n_shared, 0)
            return np.flatnonzero(round_scores(n_shared / min_union_size) > thresholds)

        eligible = (n_shared >= MIN_COMMON_ITEMS[measure]) & (thresholds < 1)
        if measure == "cosine":
            can_be_positive = (
                np.maximum(values * self.low[positions], values * self.high[positions])
                > 0
            )
            eligible &= np.bincount(rows, can_be_positive, len(thresholds)) > 0
        eligible = np.flatnonzero(eligible)
        axes = np.flatnonzero(self.is_common)[:MAX_AXES]
        if len(axes) < 2:
            return eligible
        radii = np.sqrt(
            np.bincount(rows, values**2, len(thresholds))
            * (1 + _BOUND_TOLERANCE - thresholds**2)
        )
        cones = (
            targets.matrix_on(self.items[axes]).T.take(eligible, axis=1),
            radii[eligible],
        )
        return eligible[
            _intersects_box(measure, *cones, self.low[axes], self.high[axes])
        ]


def _intersects_box(
    measure: str, x: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Check whether each column of `x` is within its radius of `t y` for some y in the box.

    A cosine above f requires this for a radius of `sqrt(1 - f^2) |x|`. Each face of the box
    constrains the scale t to a half-line, and these must intersect; unrated items add no
    constraint. Pearson correlation also allows a shift, which cancels when differencing the axes.
    """
    if measure == "pearson":
        x = x - np.roll(x, 1, axis=0)
        radii = np.sqrt(2) * radii
        low, high = low - np.roll(high, 1), high - np.roll(low, 1)
    slopes = np.append(low, -high) - _BOUND_TOLERANCE
    with np.errstate(divide="ignore", invalid="ignore"):
        limits = (np.vstack([x, -x]) + radii) / slopes[:, None]
    lower_bound = np.fmax.reduce(limits[slopes < 0], initial=0)
    return lower_bound <= np.fmin.reduce(limits[slopes >= 0], initial=np.inf)
