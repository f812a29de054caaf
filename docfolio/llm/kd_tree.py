"""An array-backed kd-tree for low-dimensional points."""

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A complete binary tree in which node ``i`` routes points below ``cuts[i]`` on ``axes[i]`` to node ``2 i + 1``.

    All other points go to node ``2 i + 2``. The leaves, indexed from 0, are boxes that partition the space.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, min_leaves: float) -> "KdTree":
        """Split each node at the median of its highest-variance axis until there are at least ``min_leaves`` leaves."""
        axes, cuts, level = [], [], [points]
        while len(level) < min_leaves:
            parents, level = level, []
            for node_points in parents:
                axes.append(node_points.var(axis=0).argmax() if len(node_points) else 0)
                cuts.append(
                    np.median(node_points[:, axes[-1]]) if len(node_points) else 0.0
                )
                is_below = node_points[:, axes[-1]] < cuts[-1]
                level += [node_points[is_below], node_points[~is_below]]
        return cls(np.array(axes, np.int64), np.array(cuts, float))

    @property
    def leaves(self) -> int:
        return len(self.cuts) + 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes])
            )
        return nodes - len(self.cuts)

    def leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's box, a lower bound for any point in that leaf."""
        low = np.full((1, points.shape[1]), -np.inf)
        high = np.full((1, points.shape[1]), np.inf)
        while len(low) < self.leaves:
            level = slice(len(low) - 1, 2 * len(low) - 1)
            left_children = 2 * np.arange(len(low))
            low = low.repeat(2, axis=0)
            high = high.repeat(2, axis=0)
            high[left_children, self.axes[level]] = low[
                left_children + 1, self.axes[level]
            ] = self.cuts[level]
        distances = np.zeros((len(points), self.leaves))
        for coords, axis_low, axis_high in zip(points.T[:, :, None], low.T, high.T):
            distances += np.square(coords - np.clip(coords, axis_low, axis_high))
        return distances
