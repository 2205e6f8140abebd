"""Exact search for inner products within windows, by a multiway tree of split points.

Every vector belongs to its nearest split point.  For each split point and
each of its siblings' subtrees, the tree stores the least and the greatest
distance between them.  A query asks for vectors whose inner product with an
anchor lies in a window, which is a ring around the anchor; a subtree that
the ring can't meet by these distances is left out.

Vectors get one more component, which makes them all equally long: then a
greater inner product is a smaller distance.
"""

from __future__ import annotations

import numpy as np

from rankflow.llm.text_arrays import ranges

#: Split points of a node, and vectors that are compared one by one.
FAN_OUT, LEAF_ROWS = 8, 512
#: Up to this bound, whole numbers are exact as 32-bit floats.
EXACT_FLOAT32 = 1 << 24


class Space:
    """Distances between vectors of at most ``length``, and from anchors to them."""

    def __init__(self, length: float):
        self.length = length
        self.margin = 1e-6 * length + 1e-6  # rounding never leaves out a subtree

    def _own(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))

    def between(self, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        product = vectors @ points.T + np.outer(self._own(vectors), self._own(points))
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * product, 0))

    def from_anchors(self, anchors: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Distance that goes with an inner product."""
        squares = np.einsum("ij,ij->i", anchors, anchors).reshape(-1, *[1] * (products.ndim - 1))
        return np.sqrt(np.maximum(squares + self.length**2 - 2 * products, 0))


def split_points(space: Space, vectors: np.ndarray, count: int = FAN_OUT) -> np.ndarray:
    """From one up to ``count`` different vectors that lie far from each other."""
    candidates = vectors[np.unique(np.linspace(0, len(vectors) - 1, 8 * count).astype(int))]
    chosen, nearest = [], np.full(len(candidates), np.inf)
    while len(chosen) < count and nearest.max() > space.margin:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, space.between(candidates, candidates[chosen[-1:]])[:, 0])
        nearest[chosen[-1]] = 0
    return candidates[chosen]


def cell_ranges(distances: np.ndarray, cell: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``[cell, point]``: least and greatest distance of a cell's vectors to each split point; an empty cell has none."""
    least, greatest = np.full((count, distances.shape[1]), np.inf), np.full((count, distances.shape[1]), -np.inf)
    np.minimum.at(least, cell, distances)
    np.maximum.at(greatest, cell, distances)
    return least, greatest


def reachable(space: Space, to_points: np.ndarray, least: np.ndarray, greatest: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """``[anchor, cell]``: whether the ring from ``inner`` to ``outer`` around an anchor can meet a cell."""
    at, inner, outer = to_points[:, None, :], inner[:, None, None] - space.margin, outer[:, None, None] + space.margin
    return ((least <= at + outer) & (greatest >= at - outer) & (at + greatest >= inner)).all(axis=2)


class Windows:
    """The best rows found for each window: greatest products first, then smallest ids.

    A window belongs to an anchor and takes products from ``low`` to ``high``.
    Windows lie in the order of their anchors.
    """

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, anchors: int, keep: int):
        self.anchor, self.low, self.high, self.keep = anchor, low.astype(float), high.astype(float), keep
        self._first = np.searchsorted(anchor, np.arange(anchors + 1))
        self._found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        self._waiting = 0
        self._bound()

    def _bound(self) -> None:
        anchors = len(self._first) - 1
        self.least, self.greatest = np.full(anchors, np.inf), np.full(anchors, -np.inf)
        np.minimum.at(self.least, self.anchor, self.low)
        np.maximum.at(self.greatest, self.anchor, self.high)

    def add(self, anchor: np.ndarray, product: np.ndarray, row: np.ndarray) -> None:
        count = self._first[anchor + 1] - self._first[anchor]
        hit = np.repeat(np.arange(len(anchor)), count)
        window = self._first[anchor][hit] + ranges(count)
        fits = (product[hit] >= self.low[window]) & (product[hit] <= self.high[window])
        self._found.append((window[fits], product[hit][fits], row[hit][fits]))
        self._waiting += int(fits.sum())
        if self._waiting > 2 * self.keep * len(self.low) + 100_000:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(window, product, row)`` of the rows kept; later rows must be as good as the last of a full window."""
        window, product, row = (np.concatenate(x) for x in zip(*self._found))
        order = np.lexsort((row, -product, window))
        window, product, row = window[order], product[order], row[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        own = place < self.keep
        last = place == self.keep - 1
        self.low[window[last]] = np.maximum(self.low[window[last]], product[last])
        self._bound()
        self._found, self._waiting = [(window[own], product[own], row[own])], 0
        return self._found[0]


class HyperplaneTree:
    """Vectors with a label and an id each; whole numbers are compared exactly up to 2^53."""

    def __init__(self, space: Space, vectors: np.ndarray, label: np.ndarray, row: np.ndarray):
        self._space, self._vectors, self._label, self._row = space, vectors, label, row
        self._root = self._build(np.arange(len(row)))

    def _build(self, own: np.ndarray):
        if len(own) > LEAF_ROWS:
            points = split_points(self._space, self._vectors[own])
            if len(points) > 1:
                distances = self._space.between(self._vectors[own], points)
                cell = distances.argmin(axis=1)
                least, greatest = cell_ranges(distances, cell, len(points))
                return points, least, greatest, [self._build(own[cell == i]) for i in range(len(points))]
            # copies of one vector
            return [own[i : i + LEAF_ROWS] for i in range(0, len(own), LEAF_ROWS)]
        return [own]

    def search(self, anchors: np.ndarray, anchor_label: np.ndarray, anchor_row: np.ndarray, windows: Windows, same_label: bool) -> None:
        """Add all rows with the anchor's label, or with another one, that can be among a window's best.

        An anchor never finds its own row.
        """
        exact = self._space.length * max(np.linalg.norm(anchors, axis=1).max(initial=0), 1) < EXACT_FLOAT32
        kind = np.float32 if exact else np.float64
        fast, fast_anchors = self._vectors.astype(kind), anchors.astype(kind)

        def leaf(own: np.ndarray, asking: np.ndarray) -> None:
            product = fast_anchors[asking] @ fast[own].T
            found = (product >= windows.least[asking, None]) & (product <= windows.greatest[asking, None])
            found &= (anchor_label[asking, None] == self._label[own]) == same_label
            i, j = np.nonzero(found)
            other = anchor_row[asking[i]] != self._row[own[j]]
            i, j = i[other], j[other]
            windows.add(asking[i], product[i, j].astype(float), self._row[own[j]])

        def visit(node, asking: np.ndarray) -> None:
            if isinstance(node, list):
                for own in node:
                    leaf(own, asking)
                return
            points, least, greatest, children = node
            to_points = self._space.from_anchors(anchors[asking], anchors[asking] @ points.T)
            inner, outer = (self._space.from_anchors(anchors[asking], x[asking]) for x in (windows.greatest, windows.least))
            meets = reachable(self._space, to_points, least, greatest, inner, outer)
            for i, child in enumerate(children):
                if meets[:, i].any():
                    visit(child, asking[meets[:, i]])

        visit(self._root, np.flatnonzero(windows.least <= windows.greatest))
