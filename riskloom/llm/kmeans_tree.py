"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

_ITERATIONS = 10
# Standard deviations added to a branch's mean score to estimate the score of its best leaf.
_OPTIMISM = 2.0


@dataclass(frozen=True)
class _Branch:
    """An internal node. Each child is a branch or a leaf ID, with a score bonus in ``hopes``."""

    centres: np.ndarray
    hopes: np.ndarray
    children: list


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with depth-first leaf IDs, so adjacent IDs are usually close in space."""

    root: _Branch | int
    n_leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int = 0
    ) -> Self:
        """Recursively split ``sample`` with k-means until leaves have about ``leaf_size`` rows."""
        rng = np.random.default_rng(seed)
        leaf_centroids = []

        def build_subtree(points: np.ndarray) -> _Branch | int:
            n_clusters = min(branching, len(points), round(len(points) / leaf_size))
            clusters = (
                _fit_kmeans(points, n_clusters, rng) if n_clusters > 1 else [points]
            )
            if len(clusters) == 1:
                leaf_centroids.append(points.mean(axis=0))
                return len(leaf_centroids) - 1
            children, stddevs = [], []
            for cluster in clusters:
                first_leaf = len(leaf_centroids)
                children.append(build_subtree(cluster))
                stddevs.append(
                    np.sqrt(np.var(leaf_centroids[first_leaf:], axis=0).mean())
                )
            centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
            return _Branch(centroids, _OPTIMISM * np.array(stddevs), children)

        return cls(build_subtree(sample.astype(np.float32)), len(leaf_centroids))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), dtype=np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            else:
                nearest = _nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[i], rows[nearest == i]) for i in np.unique(nearest)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, using a priority queue of unvisited nodes."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
            else:
                scores = node.centres @ query + node.hopes
                for score, child in zip(scores.tolist(), node.children):
                    heapq.heappush(queue, (-score, next(tiebreaker), child))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with random initialization. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_ITERATIONS):
        nearest = _nearest_centroids(points, centroids)
        membership = (nearest == np.unique(nearest)[:, None]).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return [points[row > 0] for row in membership]
