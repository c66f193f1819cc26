"""An R-tree over count vectors that finds sets which may overlap enough.

The tokens of a set are hashed into groups, and the group counts are a point. Two sets
share at most the sum of their points' smaller coordinates; a node's box bounds that
sum for every point below it, and so does the component of the points: what a query is
already linked with need not be found again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF = 16


def may_link(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap reaches ``percent`` of the union. sizes: of both sets together."""
    return 100 * overlap >= percent * (sizes - overlap)


def _packed(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of the points in which neighbours share a leaf: by size, then slice by slice by the coordinate that varies most."""
    order = np.argsort(sizes, kind="stable")
    width = LEAF * LEAF
    for begin in range(0, len(order), width):
        some = order[begin : begin + width]
        order[begin : begin + width] = some[np.argsort(points[some, points[some].var(0).argmax()], kind="stable")]
    return order


class CountTree:
    """components, sides: optional numbers of the points. Points of one component are linked already, and those of one side are never compared."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int, components: np.ndarray | None = None, sides: np.ndarray | None = None) -> None:
        self.order = _packed(points, sizes)
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        self.component = np.arange(len(sizes)) if components is None else components[self.order]
        self.side = None if sides is None else sides[self.order]
        self.levels = []  # from the leaves up: first point, highest corner and least size of each node
        first, corner, least = np.arange(len(sizes)), self.points, self.sizes
        while len(first) > LEAF:
            at = np.arange(0, len(first), LEAF)
            first, corner, least = first[at], np.maximum.reduceat(corner, at, axis=0), np.minimum.reduceat(least, at)
            self.levels.append((first, corner, least))

    def near(self, k: int) -> np.ndarray:
        """Points after the k-th, of other components, that may link with it."""
        point, size, own = self.points[k], self.sizes[k], self.component[k]
        open_ = np.arange(len(self.levels[-1][0])) if self.levels else None
        for level in range(len(self.levels) - 1, -1, -1):
            first, corner, least = self.levels[level]
            fits = may_link(np.minimum(corner[open_], point).sum(1), least[open_] + size, self.percent)
            below = self.levels[level - 1][0] if level else np.arange(len(self.sizes))
            open_ = (open_[fits, None] * LEAF + np.arange(LEAF)).ravel()
            open_ = open_[open_ < len(below)]
        found = np.arange(k + 1, len(self.sizes)) if open_ is None else open_[open_ > k]
        found = found[self.component[found] != own]
        if self.side is not None:
            found = found[self.side[found] != self.side[k]]
        return found[may_link(np.minimum(self.points[found], point).sum(1), self.sizes[found] + size, self.percent)]

    def links(self, confirmed: Callable[[int, int], bool] | None = None, likely: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
        """Pairs that join all points which may link, or do if ``confirmed``, into components; at most one less than there are points.

        likely: which of many points may link with one, by more than their counts.
        """
        found = []
        for k in range(len(self.sizes)):
            if (self.component == self.component[k]).all():
                break
            near = self.near(k)
            if likely is not None and len(near):
                near = near[likely(int(self.order[k]), self.order[near])]
            for other in near.tolist():
                a, b = self.component[k], self.component[other]
                if a != b and (confirmed is None or confirmed(int(self.order[k]), int(self.order[other]))):
                    self.component[self.component == b] = a
                    found.append((int(self.order[k]), int(self.order[other])))
        return found
