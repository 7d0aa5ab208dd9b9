"""A kd-tree for low-dimensional points, with incremental nearest-neighbour search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_POINTS = 256
STEP_POINTS = 256


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in which node i has the children 2i + 1 and 2i + 2.

    A point goes to the right child if its coordinate on the node's axis exceeds the split value in ``cuts``.
    ``lower`` and ``upper`` define each leaf's bounding box.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> Self:
        """Split each node at the median of its highest-variance axis until there are at least ``min_leaves`` leaves."""
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(points, -unbounded, unbounded)]
        axes = []
        splits = []
        while len(nodes) < min_leaves:
            parents, nodes = nodes, []
            for node_points, lower, upper in parents:
                axis = int(node_points.var(axis=0).argmax()) if len(node_points) else 0
                split = (
                    float(np.median(node_points[:, axis])) if len(node_points) else 0.0
                )
                right_mask = node_points[:, axis] > split
                axis_mask = np.arange(len(lower)) == axis
                nodes.append(
                    (
                        node_points[~right_mask],
                        lower,
                        np.where(axis_mask, np.minimum(upper, split), upper),
                    )
                )
                nodes.append(
                    (
                        node_points[right_mask],
                        np.where(axis_mask, np.maximum(lower, split), lower),
                        upper,
                    )
                )
                axes.append(axis)
                splits.append(split)
        _, lower, upper = zip(*nodes)
        return cls(
            np.array(axes, dtype=np.intp),
            np.array(splits),
            np.array(lower),
            np.array(upper),
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=np.intp)
        for _ in range(int(math.log2(len(self.lower)))):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes])
            )
        return nodes - len(self.axes)

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each leaf's bounding box."""
        deltas = point - np.clip(point, self.lower, self.upper)
        return np.einsum("ij,ij->i", deltas, deltas)


class PointIndex:
    def __init__(self, points: np.ndarray):
        self._tree = KdTree.fit(points, len(points) / LEAF_POINTS)
        leaf_ids = self._tree.leaves_of(points)
        self._rows = [
            np.flatnonzero(leaf_ids == leaf) for leaf in range(len(self._tree.lower))
        ]
        self._points = [points[rows] for rows in self._rows]

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances from ``point`` in batches, nearest first.

        Leaves are visited lazily in order of distance. A point is yielded once no unvisited leaf can contain a closer
        one.
        """
        leaf_distances = self._tree.gaps(point)
        unvisited = np.argsort(leaf_distances).tolist()
        rows = np.empty(0, dtype=np.intp)
        distances = np.empty(0)
        n_leaves = 1
        while unvisited:
            current_leaves, unvisited, n_leaves = (
                unvisited[:n_leaves],
                unvisited[n_leaves:],
                2 * n_leaves,
            )
            deltas = (
                np.concatenate([self._points[leaf] for leaf in current_leaves]) - point
            )
            rows = np.concatenate(
                [rows, *(self._rows[leaf] for leaf in current_leaves)]
            )
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )

            ready = np.flatnonzero(
                distances <= (leaf_distances[unvisited[0]] if unvisited else np.inf)
            )
            if len(ready):
                ready = ready[np.argsort(distances[ready])]
                for start in range(0, len(ready), STEP_POINTS):
                    batch = ready[start : start + STEP_POINTS]
                    yield rows[batch], distances[batch]
                rows = np.delete(rows, ready)
                distances = np.delete(distances, ready)
