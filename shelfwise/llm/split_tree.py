"""Exact nearest entries by a geometric near-neighbour access tree.

A node has a few split points; every other entry belongs to the nearest one.
The node keeps, for each pair of a split point and a subtree, the range of
distances between them. A query is measured against the split points, and by
the triangle inequality a subtree whose entries must all be farther away than
the best one so far is left out. Distances are rounded to the safe side and a
subtree that could still tie is searched, so the result is that of comparing
with every entry in whole numbers.
"""

from __future__ import annotations

import numpy as np

SPLITS = 4
#: Square roots of whole numbers below 2**63 are off by less than this share of themselves.
SLACK = 2.0**-50


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, in whole numbers."""
    gap = points[:, None, :] - entries[None, :, :]
    return np.einsum("pek,pek->pe", gap, gap)


class SplitTree:
    """The tree over `entries`, rows of whole numbers; `places` are their numbers in the codebook."""

    def __init__(self, entries: np.ndarray, places: np.ndarray | None = None):
        places = np.arange(len(entries)) if places is None else places
        chosen = [0]
        while len(chosen) < min(SPLITS, len(entries)):
            away = _squares(entries, entries[chosen]).min(1)
            away[chosen] = -1
            chosen.append(int(away.argmax()))
        self.splits, self.places = entries[chosen], places[chosen]
        rest = np.delete(np.arange(len(entries)), chosen)
        owner = _squares(entries[rest], self.splits).argmin(1)
        self.subtrees = []
        for k in range(len(chosen)):
            own = rest[owner == k]
            if len(own):
                away = np.sqrt(_squares(self.splits, entries[own]).astype(float))
                self.subtrees.append((away.min(1) * (1 - SLACK), away.max(1) * (1 + SLACK), SplitTree(entries[own], places[own])))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point; of equally near ones, the lowest number."""
        place, least = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), place, least)
        return place, least

    def _search(self, points: np.ndarray, rows: np.ndarray, place: np.ndarray, least: np.ndarray) -> None:
        squares = _squares(points[rows], self.splits)
        for k, number in enumerate(self.places):
            better = (squares[:, k] < least[rows]) | ((squares[:, k] == least[rows]) & (number < place[rows]))
            least[rows[better]], place[rows[better]] = squares[better, k], number
        if not self.subtrees:
            return
        away = np.sqrt(squares.astype(float))
        for nearest, farthest, subtree in self.subtrees:
            reach = np.sqrt(least[rows].astype(float))[:, None] * (1 + SLACK)
            out = (away * (1 - SLACK) - reach > farthest) | (away * (1 + SLACK) + reach < nearest)
            left = rows[~out.any(1)]
            if len(left):
                subtree._search(points, left, place, least)
