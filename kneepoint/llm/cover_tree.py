"""Cover trees and dual-tree traversal for the unit vectors within a single task.

Level ``k`` covers the points with balls of radius ``2 / 2**k``, and the leaf level has one node
per point. Levels are nested: a node's centre is one of its points and is also the centre of its
first child. With the points in depth-first order, every node is a contiguous range starting at its
centre, so a tree is stored as that order plus the level at which each point becomes a centre.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kneepoint.llm.arrays import concat_ranges

LEAF_LEVEL = 8
# Distances derived from cosines have errors of up to 1e-7, so bounds apply only beyond this margin.
MARGIN = 1e-6


class Nodes(NamedTuple):
    """Nodes of one tree level, stored as the centre index and point count of each."""

    centres: np.ndarray
    sizes: np.ndarray

    def pick(self, selector: np.ndarray) -> "Nodes":
        """Select nodes by index array or boolean mask."""
        return Nodes(self.centres[selector], self.sizes[selector])

    def members(self) -> np.ndarray:
        """Return the indices of the nodes' points, grouped by node."""
        return concat_ranges(self.centres, self.sizes)

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, aligned with :meth:`members`, to one value per node."""
        return ufunc.reduceat(values, np.cumsum(self.sizes) - self.sizes)


class CoverTree(NamedTuple):
    """Unit vectors in depth-first order, with the level at which each becomes a centre."""

    points: np.ndarray
    entry_levels: np.ndarray

    def level(self, depth: int) -> Nodes:
        """Return all nodes at level ``depth``."""
        centres = np.flatnonzero(self.entry_levels <= depth)
        return Nodes(centres, np.diff(centres, append=len(self.points)))

    def children(self, parents: Nodes, depth: int) -> tuple[Nodes, np.ndarray]:
        """Return the children of ``parents`` at level ``depth`` and the child count per parent."""
        level_nodes = self.level(depth)
        starts = np.searchsorted(level_nodes.centres, parents.centres)
        counts = (
            np.searchsorted(level_nodes.centres, parents.centres + parents.sizes)
            - starts
        )
        return level_nodes.pick(concat_ranges(starts, counts)), counts

    def radii(self, nodes: Nodes) -> np.ndarray:
        """Return the distance from each node's centre to its furthest point."""
        centres = self.points[np.repeat(nodes.centres, nodes.sizes)]
        distances = np.linalg.norm(self.points[nodes.members()] - centres, axis=1)
        return nodes.fold(np.maximum, distances)


def level_radius(level: int) -> float:
    """Return the covering radius of a level."""
    return 2 / 2**level


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """Build a cover tree from one or more unit vectors. Return the point order and the tree."""
    nodes = [np.arange(len(points))]
    entry_levels = np.full(len(points), LEAF_LEVEL, np.int8)
    entry_levels[0] = 0
    for level in range(1, LEAF_LEVEL):
        nodes = [
            child
            for node in nodes
            for child in _greedy_cover(points, node, level_radius(level))
        ]
        np.minimum.at(entry_levels, [node[0] for node in nodes], level)
    order = np.concatenate(nodes)
    return order, CoverTree(points[order], entry_levels[order])


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[Nodes, Nodes, np.ndarray]]:
    """Run a dual-tree traversal and yield the node pairs whose points all meet ``min_cosine``.

    Each level yields the left nodes, the right nodes and a mask of matching pairs. Every point pair
    with similarity of at least ``min_cosine`` is in exactly one matching node pair. A node pair is
    pruned if its lower distance bound exceeds the threshold, accepted if its upper bound is within
    it, and expanded otherwise. If both sides are the same tree, each point matches itself.
    """
    max_distance = cosine_to_distance(min_cosine)
    left_nodes = left.level(0)
    right_nodes = right.level(0)
    is_candidate = np.ones((1, 1), bool)
    for level in range(1, LEAF_LEVEL + 1):
        excess = (
            cosine_to_distance(
                left.points[left_nodes.centres] @ right.points[right_nodes.centres].T
            )
            - max_distance
        )
        slack = np.add.outer(left.radii(left_nodes) + MARGIN, right.radii(right_nodes))
        yield left_nodes, right_nodes, is_candidate & (excess < -slack)
        is_candidate &= np.abs(excess, out=excess) <= slack
        if not is_candidate.any():
            return
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left_nodes, left_counts = left.children(left_nodes.pick(left_mask), level)
        right_nodes, right_counts = right.children(right_nodes.pick(right_mask), level)
        is_candidate = (
            is_candidate[left_mask][:, right_mask]
            .repeat(left_counts, axis=0)
            .repeat(right_counts, axis=1)
        )
    is_close = (
        left.points[left_nodes.centres] @ right.points[right_nodes.centres].T
        >= min_cosine
    )
    if left is right:
        is_close |= np.equal.outer(left_nodes.centres, right_nodes.centres)
    yield left_nodes, right_nodes, is_candidate & is_close


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Cover ``members`` with balls, each centred on the first uncovered one to separate centres."""
    if len(members) == 1:
        return [members]
    member_points = points[members]
    is_uncovered = np.ones(len(members), bool)
    balls = []
    for centre in range(len(members)):
        if is_uncovered[centre]:
            is_near = (
                member_points[centre:] @ member_points[centre] >= 1 - radius**2 / 2
            )
            ball_indices = centre + np.flatnonzero(is_near & is_uncovered[centre:])
            is_uncovered[ball_indices] = False
            balls.append(members[ball_indices])
    return balls
