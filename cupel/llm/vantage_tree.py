"""A vantage-point tree for Hamming-distance search over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_N_VANTAGE_CANDIDATES = 4
_QUERIES_PER_BATCH = 4096


class VantageTree:
    """A binary tree that splits points into inner (within `threshold` bits of a vantage point) and outer subtrees."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        """Build the tree from `points`, which must be distinct unsigned fingerprints."""
        self.points = points
        self.leaves: dict[int, np.ndarray] = {}
        self._branches: dict[int, tuple[np.uint64, int, int, int]] = {}
        stack = [(0, np.argsort(points))]
        while stack:
            node, point_indices = stack.pop()
            if len(point_indices) <= leaf_size:
                self.leaves[node] = point_indices
                continue
            vantage, threshold, inner_mask = self._halve(points[point_indices])
            inner = 2 * len(self._branches) + 1
            outer = 2 * len(self._branches) + 2
            self._branches[node] = (vantage, threshold, inner, outer)
            stack += [
                (inner, point_indices[inner_mask]),
                (outer, point_indices[~inner_mask]),
            ]

    @staticmethod
    def _halve(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
        """Split the points near the median distance and return the vantage point, threshold and inner mask.

        Picks the candidate with the highest distance variance, which leaves fewer points near the boundary.
        """
        candidates = points[
            np.linspace(0, len(points) - 1, _N_VANTAGE_CANDIDATES).astype(int)
        ]
        distances = np.bitwise_count(candidates[:, None] ^ points)
        best = distances.var(axis=1).argmax()
        cumulative_counts = np.cumsum(np.bincount(distances[best]))[:-1]
        threshold = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        return candidates[best], threshold, distances[best] <= threshold

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, query indices) for each leaf that may contain a point within `radius` of those queries.

        With radius 0, each query maps to exactly one leaf. Pruning uses the triangle inequality: the distances from a
        vantage point to a query and to any of its neighbours differ by at most `radius`.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if node in self.leaves:
                yield node, query_indices
                continue
            vantage, threshold, inner, outer = self._branches[node]
            dist = np.bitwise_count(queries[query_indices] ^ vantage).astype(np.int16)
            stack += [
                (inner, query_indices[dist - radius <= threshold]),
                (outer, query_indices[dist + radius > threshold]),
            ]

    def neighbours(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, point) pairs within Hamming distance `radius`, as batches of parallel arrays."""
        for leaf, query_indices in self.reach(queries, radius):
            points = self.points[self.leaves[leaf]]
            for start in range(0, len(query_indices), _QUERIES_PER_BATCH):
                query_batch = queries[query_indices[start : start + _QUERIES_PER_BATCH]]
                matches = np.flatnonzero(
                    np.bitwise_count(query_batch[:, None] ^ points) <= radius
                )
                if len(matches):
                    yield query_batch[matches // len(points)], points[
                        matches % len(points)
                    ]
