"""Exact maximum inner product search over one shard of integer vectors, using branch and bound on a ball tree."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# All integers up to this value are exactly representable as doubles.
_MAX_EXACT_DOUBLE = 2.0**52
# Pad bounds by this fraction of the maximum possible score so rounding errors never prune a true match.
_BOUND_TOLERANCE = 1e-9


@dataclass
class _BallNode:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[_BallNode, ...]


class BallTree:
    """Ball tree that prunes nodes using the score upper bound q . centre + |q| * radius for a query q."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self._vectors = vectors[order]
        self._points = self._vectors.astype(float)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._ball(np.arange(len(ids)), leaf_size)
        self.n_scored = 0

    def _ball(self, indices: np.ndarray, leaf_size: int) -> _BallNode:
        """Build a subtree by recursively splitting the points in half along the axis between two distant pivots."""
        points = self._points[indices]
        centroid = points.mean(axis=0)
        distances = np.linalg.norm(points - centroid, axis=1)
        children = ()
        if len(indices) > leaf_size:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            sorted_indices = indices[
                np.argsort(points @ (pivot_a - pivot_b), kind="stable")
            ]
            children = tuple(
                self._ball(half, leaf_size)
                for half in np.array_split(sorted_indices, 2)
            )
        return _BallNode(
            indices,
            centroid,
            distances.max() + _BOUND_TOLERANCE * self._longest,
            children,
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` vectors scoring at least its `min_scores` entry, as (query index, id, score).

        Nodes are visited best-first, and only for queries whose kth score does not exceed the node's upper bound. Ties
        are broken by smallest id. Each query skips vectors whose id matches its entry in `exclude_ids`.
        """
        points = queries.astype(float)
        sentinel = len(self.ids)
        norms = np.linalg.norm(points, axis=1)
        thresholds = min_scores.copy()
        top_scores = np.full((len(queries), k), LOWEST)
        top_indices = np.full((len(queries), k), sentinel)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heappop(heap)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.halves:
                bounds = np.maximum(
                    points[active] @ child.centre + norms[active] * child.radius, LOWEST
                )
                heappush(heap, (-bounds.max(), next(tiebreaker), child, active, bounds))
            if node.halves:
                continue

            leaf_scores = self._scores(
                queries[active], norms[active].max(), node.members
            )
            is_candidate = leaf_scores >= thresholds[active, None]
            if exclude_ids is not None:
                is_candidate &= exclude_ids[active, None] != self.ids[node.members]
            has_match = is_candidate.any(axis=1)
            active = active[has_match]
            leaf_scores = leaf_scores[has_match]
            is_candidate = is_candidate[has_match]
            candidate_scores = np.hstack(
                [top_scores[active], np.where(is_candidate, leaf_scores, LOWEST)]
            )
            candidate_indices = np.hstack(
                [top_indices[active], np.where(is_candidate, node.members, sentinel)]
            )
            top_k = np.lexsort((candidate_indices, ~candidate_scores))[:, :k]
            top_scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
            top_indices[active] = np.take_along_axis(candidate_indices, top_k, axis=1)
            thresholds[active] = np.maximum(thresholds[active], top_scores[active, -1])
        is_filled = top_indices != sentinel
        return (
            np.nonzero(is_filled)[0],
            self.ids[top_indices[is_filled]],
            top_scores[is_filled],
        )

    def _scores(
        self, queries: np.ndarray, max_query_norm: float, indices: np.ndarray
    ) -> np.ndarray:
        self.n_scored += len(queries) * len(indices)
        if max_query_norm * self._longest < _MAX_EXACT_DOUBLE:
            return (queries.astype(float) @ self._points[indices].T).astype(np.int64)
        return (
            (queries.astype(object) @ self._vectors[indices].astype(object).T)
            .clip(LOWEST, HIGHEST)
            .astype(np.int64)
        )
