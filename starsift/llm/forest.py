"""Random projection forest with best-first search over a priority queue shared by all trees."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SAMPLES = 16
_REFINEMENTS = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees. Node ``n`` routes vectors above its hyperplane to ``2n + 2``, others to ``2n + 1``.

    ``normals`` has shape (trees, internal nodes, dimensions). Leaf ids are unique across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, seed: int = 0) -> "Forest":
        """Build a forest by median splits along random directions until each leaf has about 16 to 32 points."""
        rng = np.random.default_rng(seed)
        num_internal = 2 ** max((len(sample) // _LEAF_SAMPLES).bit_length() - 1, 0) - 1
        normals = np.zeros((trees, num_internal, sample.shape[1]))
        offsets = np.zeros((trees, num_internal))
        for tree in range(trees):
            rows_by_node = {0: np.arange(len(sample))}
            for node in range(num_internal):
                rows = rows_by_node.pop(node)
                normals[tree, node], offsets[tree, node], order = _split(
                    sample[rows], rng
                )
                rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = np.array_split(
                    rows[order], 2
                )
        return cls(normals, offsets)

    @property
    def leaf_count(self) -> int:
        return self.offsets.size + len(self.offsets)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, num_internal = self.offsets.shape
        leaf_ids = np.zeros((len(vectors), num_trees), np.int64)
        for tree in range(num_trees):
            nodes = np.zeros(len(vectors), np.int64)
            for _ in range(num_internal.bit_length()):
                is_above = (
                    np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                    > self.offsets[tree, nodes]
                )
                nodes = 2 * nodes + 1 + is_above
            leaf_ids[:, tree] = tree * (num_internal + 1) + nodes - num_internal
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order for ``query``.

        A branch's cost in the shared queue is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        num_trees, num_internal = self.offsets.shape
        margins = (self.normals @ query - self.offsets).tolist()
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_internal:
                margin = margins[tree][node]
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 1 + (margin <= 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (num_internal + 1) + node - num_internal


def _split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the normal and offset of a median hyperplane, and the point indices sorted by projection.

    The normal is initialised randomly, then iteratively aligned with the line between the two halves' centroids.
    """
    direction = rng.normal(size=points.shape[1])
    half = (len(points) + 1) // 2
    for _ in range(_REFINEMENTS + 1):
        normal = direction / (np.linalg.norm(direction) or 1)
        projections = points @ normal
        order = np.argsort(projections, kind="stable")
        direction = points[order[half:]].mean(axis=0) - points[order[:half]].mean(
            axis=0
        )
    return normal, projections[order[half - 1 : half + 1]].mean(), order
