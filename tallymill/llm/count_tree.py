"""An R-tree over count vectors, which finds the pairs of sets that may be similar.

The elements of a set are hashed into groups, and its *count vector* tells how many fall in each. Two sets share at most
the smaller count of every group, so the sum of these minima bounds their overlap. The upper corner of a node's
rectangle gives the same bound for all the points under it at once. See Zhang et al., "A Transformation-Based Framework
for KNN Set Similarity Search", TKDE 2020.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
_FAN_OUT = 4


class _Node(NamedTuple):
    """The points ``start`` up to ``stop``: the upper corner of their rectangle, and the range of their set sizes."""

    start: int
    stop: int
    upper: np.ndarray
    least_size: int
    most_size: int
    children: list["_Node"]


def is_similar(overlap, size, other_size, min_percent: int):
    """Whether sets of these sizes with this overlap have that Jaccard similarity. It takes arrays and columns too."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


class CountTree:
    """Indexes the rows of ``points``. It is packed from the top, by cutting each node across its widest extent."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._sizes = points.sum(axis=1, dtype=np.int64)
        self._order = np.arange(len(points))
        self._root = self._pack(0, len(points))
        self._place = np.argsort(self._order)

    def candidates(
        self, min_percent: int, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Once each, the pairs of points with different labels that the bound does not rule out.

        The caller may merge labels between two pairs. A subtree with a single label is not searched for the points that
        have it too, so a group that has been connected costs no more.
        """
        pending = [(self._root, self._order)]
        while pending:
            node, probes = pending.pop()
            members = self._order[node.start : node.stop]
            probes = probes[self._place[probes] > node.start]
            if (labels[members] == labels[members[0]]).all():
                probes = probes[labels[probes] != labels[members[0]]]
            probes = self._within_reach(
                probes, node.upper, node.least_size, node.most_size, min_percent
            )
            if not len(probes):
                continue
            pending += [(child, probes) for child in reversed(node.children)]
            for point in [] if node.children else members.tolist():
                later = probes[
                    (self._place[probes] > self._place[point])
                    & (labels[probes] != labels[point])
                ]
                size = self._sizes[point]
                for other in self._within_reach(
                    later, self._points[point], size, size, min_percent
                ).tolist():
                    if labels[other] != labels[point]:
                        yield point, other

    def _within_reach(
        self,
        probes: np.ndarray,
        upper: np.ndarray,
        least_size: int,
        most_size: int,
        min_percent: int,
    ) -> np.ndarray:
        """The probes that may be similar to a set below the corner ``upper`` with a size in the given range."""
        overlap = np.minimum(
            np.minimum(self._points[probes], upper).sum(axis=1, dtype=np.int64),
            most_size,
        )
        return probes[
            is_similar(
                overlap,
                self._sizes[probes],
                np.maximum(overlap, least_size),
                min_percent,
            )
        ]

    def _pack(self, start: int, stop: int) -> _Node:
        members = self._order[start:stop]
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > _LEAF_SIZE:
            extents = np.ptp(points, axis=0)
            along = (
                sizes if np.ptp(sizes) >= extents.max() else points[:, extents.argmax()]
            )
            members[:] = members[np.argsort(along, kind="stable")]
            cuts = [
                start + len(members) * part // _FAN_OUT for part in range(_FAN_OUT + 1)
            ]
            children = [self._pack(*bounds) for bounds in zip(cuts, cuts[1:])]
        return _Node(
            start, stop, points.max(axis=0), sizes.min(), sizes.max(), children
        )
