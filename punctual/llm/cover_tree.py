"""A cover tree over one block of unit vectors, with dual-tree traversal for similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2, sqrt
from typing import Self

import numpy as np

from punctual.llm.arrays import concat_ranges

# Distances are derived from inner products, so their error is the square root of the rounding error.
TOLERANCE = 1e-6

_LEAF_POINTS = 16
_NET_BATCH = 256
_PAIR_BATCH_SIZE = 2**19


def chord_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return sqrt(max(0.0, 2 - 2 * cosine))


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`.

    Centres are more than `radius` apart, and point 0 is always a centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = assignments[:1].copy()
    for start in range(1, len(points), _NET_BATCH):
        batch = np.arange(start, min(start + _NET_BATCH, len(points)))
        cosines = points[batch] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[batch[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        uncovered = batch[~is_covered]
        is_close = np.triu(points[uncovered] @ points[uncovered].T >= min_cosine, 1)
        for i in np.flatnonzero(is_close.any(axis=1)):
            if assignments[uncovered[i]] == uncovered[i]:
                assignments[uncovered[is_close[i]]] = uncovered[i]
        centres = np.append(centres, uncovered[assignments[uncovered] == uncovered])
    return assignments


@dataclass(frozen=True)
class CoverTree:
    """A hierarchy of epsilon-nets whose radius halves at each level (Beygelzimer et al., 2006).

    Node n is centred on `points[centre[n]]`, and all its descendants lie within `radius[n]`. Its
    children are the `children[n]` nodes starting at `first_child[n]`, one of which shares its
    centre. Node 0 is the root. Each point has one leaf, which is stored as its own only child.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> Self:
        # Point indices per node, centre first. The list grows during iteration, as a BFS queue.
        groups, nodes = [np.arange(len(points))], []
        for node, members in enumerate(groups):
            if len(members) == 1:
                nodes.append((members[0], 0.0, node, 1))
                continue
            radius = chord_distance((points[members] @ points[members[0]]).min())
            if len(members) <= _LEAF_POINTS or radius < TOLERANCE:
                child_groups = list(members[:, None])
            else:
                # Skip levels at which the centre alone would cover all of its points.
                assignments = _build_epsilon_net(
                    points[members], 2.0 ** (ceil(log2(0.99 * radius)) - 1)
                )
                order = np.argsort(assignments, kind="stable")
                child_groups = np.split(
                    members[order], np.flatnonzero(np.diff(assignments[order])) + 1
                )
            nodes.append((members[0], radius, len(groups), len(child_groups)))
            groups += child_groups
        return cls(points, *map(np.array, zip(*nodes, strict=True)))

    def _below(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def pairs(
        self, other: "CoverTree", min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each cross-tree point pair with similarity at least `min_cosine` once, in batches.

        Both trees are traversed together. A node pair and its subtrees are pruned if the distance
        between the centres exceeds the threshold distance plus both radii.
        """
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            left_nodes, right_nodes = stack.pop()
            if (
                len(left_nodes) > 1
                and len(left_nodes) * len(right_nodes) > _PAIR_BATCH_SIZE
            ):
                stack += [(half, right_nodes) for half in np.array_split(left_nodes, 2)]
                continue
            cosines = (
                self.points[self.centre[left_nodes]]
                @ other.points[other.centre[right_nodes]].T
            )
            max_distance = (
                self.radius[left_nodes] + chord_distance(min_cosine) + TOLERANCE
            )[:, None] + other.radius[right_nodes]
            row, column = np.nonzero(2 - 2 * cosines <= max_distance * max_distance)
            left, right = left_nodes[row], right_nodes[column]
            is_leaf = self.children[left] == 1
            is_leaf_pair = is_leaf & (other.children[right] == 1)
            is_match = is_leaf_pair & (cosines[row, column] >= min_cosine)
            if is_match.any():
                yield self.centre[left[is_match]], other.centre[right[is_match]]
            # Push the left leaves as one batch. Expand each internal node with its own candidates.
            if (is_pending := is_leaf & ~is_leaf_pair).any():
                stack.append(
                    (
                        np.unique(left[is_pending]),
                        other._below(np.unique(right[is_pending])),
                    )
                )
            nodes, starts = np.unique(left[~is_leaf], return_index=True)
            for node, candidates in zip(
                nodes, np.split(right[~is_leaf], starts)[1:], strict=True
            ):
                stack.append((self._below(node[None]), other._below(candidates)))
