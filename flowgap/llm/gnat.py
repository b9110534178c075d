"""Nearest entries of a small table of whole-number points, found through a GNAT.

In a geometric near-neighbour access tree, every node picks some of its points as splits and gives the others
to their nearest split. For each split and each child it keeps the least and greatest distance between
them. A query's distances to the splits then rule out whole children: by the triangle inequality,
everything in them is farther away than the nearest entry known so far.

Distances that rule out a child are rounded so that they err on the safe side, and a child goes only if all of it
is strictly farther away. What is left is compared by exact squared distances, ties to the lower index.
"""

from __future__ import annotations

import numpy as np

SPLITS = 16
# Queries that go through the tree together.
QUERIES = 8192


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` from all rows of ``b``."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def root_below(squares: np.ndarray) -> np.ndarray:
    """Whole numbers not above the square roots."""
    return np.floor(np.sqrt(squares) * (1 - 1e-15))


def root_above(squares: np.ndarray) -> np.ndarray:
    """Whole numbers not below the square roots."""
    return np.ceil(np.sqrt(squares) * (1 + 1e-15))


class _Node:
    def __init__(self, points: np.ndarray, entries: np.ndarray):
        """``entries`` are the indexes of this node's points, ascending."""
        chosen = [0]
        if len(entries) > SPLITS:
            nearest = squared_distances(points[entries], points[entries[:1]])[:, 0]
            while len(chosen) < SPLITS:  # the point farthest from the splits so far is the next one
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, squared_distances(points[entries], points[entries[chosen[-1:]]])[:, 0])
                nearest[chosen] = -1
        else:
            chosen = list(range(len(entries)))
        self.splits = entries[np.sort(chosen)]
        self.points = points[self.splits]
        others = np.setdiff1d(entries, self.splits)
        squares = squared_distances(self.points, points[others])
        owner = squares.argmin(axis=0) if len(others) else np.zeros(0, int)
        # Per child: its split, its node and the range of its distances from every split.
        self.children = [
            (split, _Node(points, others[owner == split]),
             root_below(squares[:, owner == split].min(axis=1)), root_above(squares[:, owner == split].max(axis=1)))
            for split in np.unique(owner)
        ]


class Gnat:
    """The tree over ``points``, one row per entry."""

    def __init__(self, points: np.ndarray):
        self.root = _Node(points, np.arange(len(points)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each query."""
        entry = np.full(len(queries), np.iinfo(np.int64).max)
        least = entry.copy()
        for start in range(0, len(queries), QUERIES):
            rows = np.arange(start, min(start + QUERIES, len(queries)))
            self._visit(self.root, queries, rows, entry, least)
        return entry, least

    def _visit(self, node: _Node, queries: np.ndarray, rows: np.ndarray, entry: np.ndarray, least: np.ndarray) -> None:
        squares = squared_distances(queries[rows], node.points)
        best = squares.argmin(axis=1)  # the first of equal ones, which has the lowest index
        square, found = squares[np.arange(len(rows)), best], node.splits[best]
        better = (square < least[rows]) | ((square == least[rows]) & (found < entry[rows]))
        entry[rows[better]], least[rows[better]] = found[better], square[better]
        if not node.children:
            return
        below, above = root_below(squares), root_above(squares)
        # Each query first sees the child of its nearest split, which leaves less to look at in the others.
        for nearest in (True, False):
            for split, child, low, high in node.children:
                own = np.flatnonzero((best == split) == nearest)
                reach = root_above(least[rows[own]])[:, None]
                farther = (below[own] - reach > high) | (above[own] + reach < low)
                left = rows[own[~farther.any(axis=1)]]
                if len(left):
                    self._visit(child, queries, left, entry, least)
