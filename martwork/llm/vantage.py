"""Vantage-point trees for Hamming distance search over 64-bit fingerprints.

Each node splits its points at a radius around a vantage point. By the triangle inequality, if two
points are within ``max_distance`` of each other, their distances to the vantage point differ by at
most ``max_distance``. Extending the inner branch that far beyond the radius therefore puts both
points of every matching pair in the same branch, so no cross-branch comparisons are needed.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 512

_LEAF = -1
_MAX_BRANCH_FRACTION = 0.9
_DISTANCE_BATCH_SIZE = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Split:
    """A node's vantage point and radius, with boolean masks for its inner and outer branches."""

    vantage: np.uint64
    radius: int
    inner: np.ndarray
    outer: np.ndarray


@dataclass(frozen=True)
class RoutingTree:
    """The upper levels of a tree, with shards as leaves. Outer child index = inner child index + 1."""

    reach: int
    vantages: np.ndarray
    radii: np.ndarray
    inner_children: np.ndarray

    @classmethod
    def grown_from(
        cls, sample: np.ndarray, leaf_size: int, max_distance: int
    ) -> "RoutingTree":
        """Build a tree from a sample, splitting nodes larger than ``leaf_size`` where possible."""
        nodes, queue = [], deque([sample])
        while queue:
            points = queue.popleft()
            if len(points) > leaf_size and (
                split := find_best_split(points, max_distance)
            ):
                nodes.append((split.vantage, split.radius, len(nodes) + len(queue) + 1))
                queue += [points[split.inner], points[split.outer]]
            else:
                nodes.append((0, 0, _LEAF))
        vantages, radii, children = zip(*nodes, strict=True)
        return cls(
            max_distance,
            np.array(vantages, np.uint64),
            np.array(radii),
            np.array(children),
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route points to shards, yielding parallel arrays of shard ids and points per tree level."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner_children[nodes] == _LEAF
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = _branch_masks(
                points, self.vantages[nodes], self.radii[nodes], self.reach
            )
            children = self.inner_children[nodes]
            nodes = np.concatenate([children[inner], children[outer] + 1])
            points = np.concatenate([points[inner], points[outer]])


def find_best_split(points: np.ndarray, max_distance: int) -> Split | None:
    """Return the candidate split with the fewest pairs, or None if none shrinks both branches enough.

    The candidate vantage points are two input points and two distant points derived by hashing.
    Distances to a tight cluster's points are nearly equal from inside it, but vary from outside.
    """
    seeds = points[[len(points) // 3, -1]]
    candidates = []
    for vantage in (*seeds, *(seeds * _HASH_MULTIPLIER)):
        cum_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_distance)
        )
        inner, outer = cum_counts[max_distance:], len(points) - cum_counts[:65]
        radii = np.flatnonzero(
            np.maximum(inner, outer) <= _MAX_BRANCH_FRACTION * len(points)
        )
        candidates += [
            (inner[radius] ** 2 + outer[radius] ** 2, vantage, radius)
            for radius in radii
        ]
    if not candidates:
        return None
    _, vantage, radius = min(candidates)
    return Split(vantage, radius, *_branch_masks(points, vantage, radius, max_distance))


def find_pairs_within_distance(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of all pairs within ``max_distance``, in bounded batches. Pairs may repeat."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        split = (
            find_best_split(node_points, max_distance)
            if len(node_points) > LEAF_POINTS
            else None
        )
        if (
            split
            and split.inner.sum() ** 2 + split.outer.sum() ** 2 < len(node_points) ** 2
        ):
            stack += [indices[split.inner], indices[split.outer]]
            continue
        step = _DISTANCE_BATCH_SIZE // (len(node_points) + 1) + 1
        for start in range(0, len(node_points), step):
            distances = np.bitwise_count(
                node_points[start : start + step, None] ^ node_points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node_points) - start
            )
            if (is_pair := left < right).any():
                yield indices[start + left[is_pair]], indices[start + right[is_pair]]


def _branch_masks(
    points: np.ndarray, vantage: np.ndarray, radius: np.ndarray | int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return distances <= radius + max_distance, distances > radius
