"""Cover trees over unit vectors and the pairs of two trees within a distance."""

from __future__ import annotations

import numpy as np


class CoverTree:
    """Nested levels of balls whose greatest radius halves from level to level.

    Each level lists its balls' center rows, true covering radii, and how many balls of
    the next level lie in each; the last level holds every vector as a ball of radius 0.
    """

    def __init__(self, vectors: np.ndarray, least: float):
        self.vectors = vectors
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        balls, limit = [(0, 2.0, np.arange(len(vectors)))], 1.0
        while True:
            inner: list[tuple[int, float, np.ndarray]] = []
            counts = []
            for center, radius, members in balls:
                before = len(inner)
                if limit < least:
                    inner += [(int(m), 0.0, members[:0]) for m in members]
                else:
                    inner += self._cover(center, radius, members, limit)
                counts.append(len(inner) - before)
            self.levels.append((np.array([b[0] for b in balls]), np.array([b[1] for b in balls]), np.array(counts)))
            balls = inner
            if limit < least:
                break
            limit /= 2
        self.levels.append((np.array([b[0] for b in balls]), np.zeros(len(balls)), np.ones(len(balls), int)))

    def _cover(self, center: int, radius: float, members: np.ndarray, limit: float) -> list[tuple[int, float, np.ndarray]]:
        if radius <= limit:
            return [(center, radius, members)]
        found = []
        while len(members):
            away = distances(self.vectors[members], self.vectors[members[:1]])[:, 0]
            inside = away <= limit
            inside[0] = True
            found.append((int(members[0]), float(away[inside].max()), members[inside]))
            members = members[~inside]
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose vectors have at least this cosine.

    Both trees are descended together. A pair of balls is dropped when even their nearest
    points would lie too far apart; what is left at the last level is compared exactly.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-6  # rounding must not drop a pair
    left = right = np.zeros(1, int)
    last = len(a.levels) - 1
    for depth, ((at_a, radius_a, counts_a), (at_b, radius_b, counts_b)) in enumerate(zip(a.levels, b.levels, strict=True)):
        own_a, own_b = np.unique(left), np.unique(right)
        near = a.vectors[at_a[own_a]] @ b.vectors[at_b[own_b]].T
        near = near[np.searchsorted(own_a, left), np.searchsorted(own_b, right)]
        if depth == last:
            keep = near >= cosine
            return at_a[left[keep]], at_b[right[keep]]
        keep = np.sqrt(np.maximum(2 - 2 * near, 0)) <= radius_a[left] + radius_b[right] + reach
        left, right = left[keep], right[keep]
        n_a, n_b = counts_a[left], counts_b[right]
        n = n_a * n_b
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(n_b, n)
        left = np.repeat((np.cumsum(counts_a) - counts_a)[left], n) + within // wide
        right = np.repeat((np.cumsum(counts_b) - counts_b)[right], n) + within % wide
    return left, right
