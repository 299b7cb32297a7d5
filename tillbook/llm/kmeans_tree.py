"""A hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """Array-backed tree rooted at node 0. The children of node i are ``range(children[i], children[i + 1])``."""

    centres: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: float, seed: int = 0
    ) -> "KMeansTree":
        """Build the tree, splitting until each leaf has at most ``leaf_points`` points or only identical points."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(points.shape[1])]
        children = [1]
        queue = deque([points])
        while queue:
            node_points = queue.popleft()
            clusters = _kmeans_split(
                node_points,
                min(branching, math.ceil(len(node_points) / leaf_points)),
                rng,
            )
            if len(clusters) > 1:
                centroids += [cluster.mean(axis=0) for cluster in clusters]
                queue += clusters
            children.append(len(centroids))
        return cls(np.array(centroids), np.array(children))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            start, end = self.children[node : node + 2]
            if start < end:
                nearest = _squared_distances(
                    points[indices], self.centres[start:end]
                ).argmin(axis=1)
                stack += [
                    (start + child, indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The next descent starts
        from the queued branch whose centroid is nearest to the query.
        """
        heap = [(0.0, 0)]
        children = self._child_list
        squared_norms = self._squared_lengths
        while heap:
            _, node = heapq.heappop(heap)
            while (start := children[node]) < (end := children[node + 1]):
                distances = squared_norms[start:end] - 2 * (
                    self.centres[start:end] @ query
                )
                branches = sorted(zip(distances.tolist(), range(start, end)))
                _, node = branches[0]
                for branch in branches[1:]:
                    heapq.heappush(heap, branch)
            yield node

    @cached_property
    def _child_list(self) -> list[int]:
        return self.children.tolist()

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return (self.centres**2).sum(axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances. ``points`` must be unit vectors."""
    return 1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _kmeans_split(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split points into at most ``k`` non-empty clusters using Lloyd's algorithm with k-means++ initialization."""
    if k < 2:
        return [points]
    centroids = points[[rng.integers(len(points))]]
    sq_dists = np.full(len(points), np.inf)
    while (
        len(centroids) < k
        and (
            sq_dists := np.minimum(
                sq_dists, ((points - centroids[-1]) ** 2).sum(axis=1)
            )
        ).any()
    ):
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
        )
    for _ in range(_LLOYD_STEPS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
