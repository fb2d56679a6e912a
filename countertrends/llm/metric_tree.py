"""Exact nearest entries of a small codebook: a geometric near-neighbour access tree.

A node keeps some of its points as split points.  Every other point goes to
its nearest split point's branch.  For each split point and branch, the node
stores the least and greatest distance between them.  A query measures its
distance to the split points.  If the range of a branch lies further from
such a distance than the best distance so far, no point there can be nearer,
and the whole branch is left out.
"""

from __future__ import annotations

import numpy as np

BRANCHES = 4
LEAF = 64
SLACK = 1e-9  # relative; far above the rounding of the distances below


class MetricTree:
    """The points of one codebook (int64, one per row), for many queries at once."""

    def __init__(self, points: np.ndarray):
        self.points, self.floats = points, points.astype(np.float64)
        self.norms = np.einsum("ij,ij->i", self.floats, self.floats)
        self.root = self._node(np.arange(len(points)))

    def _node(self, members: np.ndarray) -> dict:
        if len(members) <= LEAF:
            return {"splits": members, "branches": []}
        splits = members[:1]
        to_splits = [np.linalg.norm(self.floats[members] - self.floats[members[0]], axis=1)]
        for _ in range(BRANCHES - 1):  # each further split point lies as far as possible from those before
            splits = np.append(splits, members[np.argmax(np.min(to_splits, axis=0))])
            to_splits.append(np.linalg.norm(self.floats[members] - self.floats[splits[-1]], axis=1))
        distances = np.array(to_splits)
        nearest, rest = np.argmin(distances, axis=0), ~np.isin(members, splits)
        branches = []
        for j in range(BRANCHES):
            inside = rest & (nearest == j)
            if inside.any():
                low, high = distances[:, inside].min(axis=1), distances[:, inside].max(axis=1)
                branches.append((j, low * (1 - SLACK), high * (1 + SLACK), self._node(members[inside])))
        return {"splits": np.unique(splits), "order": splits, "branches": branches}

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query (int64): the index of the nearest point, the lowest on ties, and the squared distance."""
        found = _Nearest(self, queries)
        found.visit(self.root, np.arange(len(queries)))
        return found.index, found.squared


class _Nearest:
    def __init__(self, tree: MetricTree, queries: np.ndarray):
        self.tree, self.queries, self.floats = tree, queries, queries.astype(np.float64)
        self.norms = np.einsum("ij,ij->i", self.floats, self.floats)
        self.index = np.full(len(queries), len(tree.points))
        self.squared = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(self, node: dict, rows: np.ndarray) -> None:
        if not len(rows):
            return
        self._compare(node["splits"], rows)
        if not node["branches"]:
            return
        distances, blur = self._distances(rows, node["order"])
        low, high = distances - blur, distances + blur
        home = np.argmin(distances, axis=1)
        for at_home in (True, False):  # the nearest split point's branch first, so the others are cut by a small radius
            for j, least, greatest, child in node["branches"]:
                radius = np.sqrt(self.squared[rows].astype(np.float64))[:, None] * (1 + SLACK)
                near = ((low - radius <= greatest) & (high + radius >= least)).all(axis=1)
                self.visit(child, rows[near & ((home == j) == at_home)])

    def _distances(self, rows: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances, and by how much rounding can have moved each."""
        squares, error = self._squares(rows, points)
        distances = np.sqrt(np.maximum(squares, 0))
        return distances, np.sqrt(np.maximum(squares, 0) + error) - distances + np.sqrt(error)

    def _squares(self, rows: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = self.norms[rows][:, None] + self.tree.norms[points]
        return norms - 2 * (self.floats[rows] @ self.tree.floats[points].T), norms * 2.0**-40

    def _compare(self, points: np.ndarray, rows: np.ndarray) -> None:
        """Take over points that are nearer, or as near with a lower index; candidates are compared in integers."""
        squares, error = self._squares(rows, points)
        bound = np.minimum((squares + error).min(axis=1), self.squared[rows] * (1 + SLACK))
        row, column = np.nonzero(squares - error <= bound[:, None])
        exact = np.square(self.queries[rows[row]] - self.tree.points[points[column]]).sum(axis=1)
        order = np.lexsort((points[column], exact, row))
        first = order[np.flatnonzero(np.append(len(row) > 0, np.diff(row[order]) > 0))] if len(row) else order
        at, squared, index = rows[row[first]], exact[first], points[column[first]]
        better = (squared < self.squared[at]) | ((squared == self.squared[at]) & (index < self.index[at]))
        self.squared[at[better]], self.index[at[better]] = squared[better], index[better]
