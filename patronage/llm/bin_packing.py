"""Best-fit-decreasing bin packing on a histogram of sizes.

An item's best-fit bin remains the best fit for further items of that size until they no longer fit.
Items are therefore assigned in batches, and the cost depends only on the number of sizes and bins.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# (size, item count) pairs in descending order of size.
Histogram = Iterable[tuple[int, int]]


class BinAssignment(NamedTuple):
    """Assignment of the next `n_items` items, in descending order of size, to `bin`."""

    n_items: int
    bin: int


class _Node(NamedTuple):
    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


class OpenBins:
    """AVL tree of bins keyed by remaining capacity."""

    def __init__(self):
        self.root: _Node | None = None

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self.root = _insert(self.root, (free_space, bin_id))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (free space, bin id), or return None if none fits."""
        self.root, best_fit = _pop_ceiling(self.root, (size, 0))
        return best_fit

    def take_roomiest(self) -> tuple[int, int]:
        """Pop a bin with the largest remaining capacity, which may be negative."""
        node = self.root
        while node.right:
            node = node.right
        return self.take_tightest(node.key[0])


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _rebalance(key: tuple, left: _Node | None, right: _Node | None) -> _Node:
    def build(key: tuple, left: _Node | None, right: _Node | None) -> _Node:
        return _Node(key, left, right, 1 + max(_height(left), _height(right)))

    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return build(left.key, left.left, build(key, inner, right))
        return build(
            inner.key,
            build(left.key, left.left, inner.left),
            build(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return build(right.key, build(key, left, inner), right.right)
        new_left = build(key, left, inner.left)
        new_right = build(right.key, inner.right, right.right)
        return build(inner.key, new_left, new_right)
    return build(key, left, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _rebalance(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, key: tuple) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    if node.key < key:
        right, ceiling = _pop_ceiling(node.right, key)
        return _rebalance(node.key, node.left, right), ceiling
    left, ceiling = _pop_ceiling(node.left, key)
    if ceiling:
        return _rebalance(node.key, left, node.right), ceiling
    right, successor = _pop_ceiling(node.right, key)
    return (_rebalance(successor, left, right) if successor else left), node.key


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[BinAssignment]:
    """Pack items by best fit into bins numbered from 0. An oversized item gets its own bin."""
    bins, n_bins = OpenBins(), 0
    for size, count in histogram:
        while count:
            free_space, bin_id = bins.take_tightest(size) or (
                max(capacity, size),
                n_bins,
            )
            n_bins = max(n_bins, bin_id + 1)
            n_items = min(count, free_space // size)
            yield BinAssignment(n_items, bin_id)
            bins.add(free_space - n_items * size, bin_id)
            count -= n_items


def even_fit_decreasing(
    histogram: Histogram, total_size: int, n_bins: int
) -> Iterator[BinAssignment]:
    """Pack items whose sizes sum to `total_size` into `n_bins` balanced bins by best fit.

    An item larger than the average remaining load per bin gets a dedicated bin. The capacities of
    the shared bins sum to exactly the remaining size, and an item that fits none of them goes to
    the one with the most free space. The loads of any two shared bins then differ by at most 1
    plus the size of their largest item.
    """
    bins, n_dedicated = OpenBins(), 0
    for size, count in histogram:
        while (
            count and bins.root is None and size * (n_bins - n_dedicated) > total_size
        ):
            yield BinAssignment(1, n_dedicated)
            count = count - 1
            total_size = total_size - size
            n_dedicated = n_dedicated + 1
        if count and bins.root is None:
            for bin_id in range(n_dedicated, n_bins):
                bins.add(
                    (total_size + bin_id - n_dedicated) // (n_bins - n_dedicated),
                    bin_id,
                )
        while count:
            free_space, bin_id = bins.take_tightest(size) or bins.take_roomiest()
            n_items = min(count, max(free_space // size, 1))
            yield BinAssignment(n_items, bin_id)
            bins.add(free_space - n_items * size, bin_id)
            count -= n_items
