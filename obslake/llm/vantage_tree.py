"""The vantage-point tree (Yianilos, 1993) that a task grows over its vectors."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_ROWS = 128

_QUERIES_PER_STEP = 2048
_AXIS_ROWS, _AXIS_STEPS = 256, 4
# How far a vantage point lies from the middle of its points, in multiples of their radius.
_VANTAGE_RADII = 4
# Distances are screened by matrix product, whose relative error is far below this, and then computed exactly.
_DISTANCE_TOLERANCE = 1e-9


class Branch(NamedTuple):
    """The points ``order[start:stop]``. Each of the ``children`` lies between two distances from ``vantage``."""

    start: int
    stop: int
    vantage: np.ndarray | None = None
    children: tuple[tuple[float, float, "Branch"], ...] = ()

    def leaves_near(
        self, points: np.ndarray, rows: np.ndarray, reach: np.ndarray | None = None
    ) -> Iterator[tuple["Branch", np.ndarray]]:
        """Each leaf with those ``rows`` of ``points`` that fall into it. Every point falls into exactly one.

        With ``reach``, a point is listed for every leaf into which anything that near could fall; NaN reaches all.
        """
        if not len(rows):
            return
        if not self.children:
            yield self, rows
            return
        (_, boundary, inner), (_, _, outer) = self.children
        from_vantage = _euclidean_distances(points[rows], self.vantage)
        inside, both = from_vantage <= boundary, False
        if reach is not None:
            both = ~(
                np.abs(from_vantage - boundary)
                > reach[rows] + _DISTANCE_TOLERANCE * (from_vantage + boundary)
            )
        yield from inner.leaves_near(points, rows[inside | both], reach)
        yield from outer.leaves_near(points, rows[~inside | both], reach)


class VantageTree:
    """A tree over vectors of one length. Many queries descend it together."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._ids = ids
        self._points = points
        self._order = np.argsort(ids)
        self._leaf_rows = leaf_rows
        self.root = self._grow(0, len(ids))
        self.comparisons = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        to_beat: tuple = (0, np.nan),
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of each query's nearest points, nearest first.

        ``to_beat`` is an id and a distance, for all queries or for each. Only points that rank before it are sought,
        and it fills the places that stay unused. Every point ranks before a distance of NaN.
        """
        ids, distances = (
            np.full((len(queries), k), np.reshape(values, (-1, 1)))
            for values in to_beat
        )
        home = np.zeros(len(queries), np.int64)

        def scan(leaf: Branch, asking: np.ndarray) -> None:
            best = self._merge_leaf(
                leaf, query_ids[asking], queries[asking], ids[asking], distances[asking]
            )
            ids[asking], distances[asking] = best

        def visit(branch: Branch, asking: np.ndarray) -> None:
            if not branch.children:
                return scan(branch, asking[home[asking] != branch.start])
            from_vantage = _euclidean_distances(queries[asking], branch.vantage)
            for nearest, farthest, child in branch.children:
                least = np.maximum(nearest - from_vantage, from_vantage - farthest)
                least -= _DISTANCE_TOLERANCE * (farthest + from_vantage)
                theirs = asking[~(relaxation * least > distances[asking, -1])]
                if len(theirs):
                    visit(child, theirs)

        for asking in np.array_split(
            np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_PER_STEP)
        ):
            # The one leaf that a query falls into gives it a first bound.
            for leaf, theirs in self.root.leaves_near(queries, asking):
                home[theirs] = leaf.start
                scan(leaf, theirs)
            visit(self.root, asking)
        return ids, distances

    def _grow(self, start: int, stop: int) -> Branch:
        """Halve the points by their distance to one far out. Ties are halved too, so the tree stays balanced."""
        if stop - start <= self._leaf_rows:
            return Branch(start, stop)
        members = self._order[start:stop]
        vantage = _select_vantage_point(
            self._points[members[:: math.ceil(len(members) / _AXIS_ROWS)]]
        )
        distances = _euclidean_distances(self._points[members], vantage)
        members[:] = members[np.argsort(distances, kind="stable")]
        distances.sort()
        halves = ((0, len(members) // 2), (len(members) // 2, len(members)))
        children = tuple(
            (distances[low], distances[high - 1], self._grow(start + low, start + high))
            for low, high in halves
        )
        return Branch(start, stop, vantage, children)

    def _merge_leaf(
        self,
        leaf: Branch,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The queries' best ``ids`` and ``distances``, improved by the points of a leaf."""
        members = self._order[leaf.start : leaf.stop]
        k = ids.shape[1]
        points = self._points[members]
        point_ids = self._ids[members]
        self.comparisons += len(queries) * len(points)

        norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(axis=1)
        others = query_ids[:, None] != point_ids
        squares = np.where(others, norms - 2 * queries @ points.T, np.inf)
        at_most = np.hstack(
            [np.square(distances), squares + _DISTANCE_TOLERANCE * norms]
        )
        limit = np.partition(at_most, k - 1, axis=1)[:, k - 1, None]
        rows, columns = np.nonzero(
            others & ~(squares - _DISTANCE_TOLERANCE * norms > limit)
        )

        exact = np.full(squares.shape, np.nan)
        for start in range(0, len(rows), _QUERIES_PER_STEP):
            some = slice(start, start + _QUERIES_PER_STEP)
            exact[rows[some], columns[some]] = _euclidean_distances(
                queries[rows[some]], points[columns[some]]
            )
        changed = np.unique(rows)
        merged_ids = np.hstack(
            [ids[changed], np.broadcast_to(point_ids, (len(changed), len(points)))]
        )
        merged = np.hstack([distances[changed], exact[changed]])
        best = np.lexsort((merged_ids, merged))[:, :k]
        ids[changed], distances[changed] = np.take_along_axis(
            merged_ids, best, 1
        ), np.take_along_axis(merged, best, 1)
        return ids, distances


def _select_vantage_point(points: np.ndarray) -> np.ndarray:
    """A point outside, on the axis along which ``points`` spread most, as found by power iteration.

    Distances from there vary the most, so few points lie near the cut and the branches become compact.
    """
    middle = points.mean(axis=0)
    offsets = points - middle
    radii = _euclidean_distances(points, middle)
    if not 0 < radii.max() < np.inf:
        return points[0]
    offsets /= radii.max()
    axis = offsets[radii.argmax()]
    for _ in range(_AXIS_STEPS):
        axis = offsets.T @ (offsets @ axis)
        axis /= np.linalg.norm(axis)
    return middle + _VANTAGE_RADII * radii.max() * axis


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))
