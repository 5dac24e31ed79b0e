"""A multiway tree over vectors that can leave out parts which hold nothing at the distances asked for.

A node has several split points, and a vector belongs to the nearest one, so
nodes are parted by hyperplanes (GNAT, Brin 1995). For every child a node keeps
the least and greatest distance of the child's vectors to each of its split
points. By the triangle inequality, a child can hold a vector at a distance
between ``r1`` and ``r2`` from a query only if, for every split point, some
distance in the child's range fits; children for which one does not are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np

#: Split points of a node, and levels of nodes.
WAYS, DEPTH = 8, 2

Path = tuple[int, ...]


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors far from each other: each next one is the farthest from those before it."""
    chosen = [0]
    nearest = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


@dataclass
class SplitTree:
    """Split points per node, and for each child the ranges of its distances to them and, last, to the origin."""

    points: dict[Path, np.ndarray] = field(default_factory=dict)
    low: dict[Path, np.ndarray] = field(default_factory=dict)
    high: dict[Path, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: np.ndarray) -> SplitTree:
        """Split points out of a sample of vectors. Ranges are to be learned from all vectors."""
        tree = cls()

        def split(path: Path, members: np.ndarray) -> None:
            if len(path) == DEPTH or len(members) <= WAYS:
                return
            points = tree.points[path] = spread_points(members, WAYS)
            child = distances(members, points).argmin(1)
            for c in range(len(points)):
                split((*path, c), members[child == c])

        split((), sample)
        return tree

    def place(self, vectors: np.ndarray, seen: Callable[[Path, np.ndarray], None] | None = None) -> Iterator[tuple[Path, np.ndarray]]:
        """Each leaf that some vectors belong to, with their row numbers.

        ``seen`` is told every child passed, with the distances of its vectors
        to the split points around it and to the origin.
        """
        norms = np.sqrt((vectors**2).sum(1))

        def go(path: Path, rows: np.ndarray) -> Iterator[tuple[Path, np.ndarray]]:
            points = self.points.get(path)
            if points is None:
                yield path, rows
                return
            away = distances(vectors[rows], points)
            child = away.argmin(1)
            for c in np.unique(child):
                mine = child == c
                if seen:
                    seen((*path, int(c)), np.column_stack([away[mine], norms[rows[mine]]]))
                yield from go((*path, int(c)), rows[mine])

        return go((), np.arange(len(vectors)))

    def reachable(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> Iterator[tuple[Path, np.ndarray]]:
        """Each leaf that may hold inner products between ``least`` and ``most``, with the row numbers of those queries."""
        own = (queries**2).sum(1)

        def go(path: Path, rows: np.ndarray) -> Iterator[tuple[Path, np.ndarray]]:
            points = self.points.get(path)
            if points is None:
                yield path, rows
                return
            away = distances(queries[rows], points)
            for c in range(len(points)):
                child = (*path, c)
                if child not in self.low:  # no vector lies there
                    continue
                low, high = self.low[child], self.high[child]
                # The window of inner products as a ring of distances, for the lengths that occur in the child.
                inner = np.sqrt(np.maximum(own[rows] + low[-1] ** 2 - 2 * most[rows], 0))[:, None]
                outer_square = own[rows] + high[-1] ** 2 - 2 * least[rows]
                outer = np.sqrt(np.maximum(outer_square, 0))[:, None]
                slack = 1e-6 * (1 + away + outer)  # rounding may not leave out a vector on the edge
                fits = (low[:-1] <= away + outer + slack) & (high[:-1] >= np.maximum(away - outer, inner - away) - slack)
                left = fits.all(1) & (outer_square >= -slack.max(1, initial=0))
                if left.any():
                    yield from go(child, rows[left])

        return go((), np.arange(len(queries)))
