"""An R-tree over one tile of labelled integer vectors, with best-first inner product search."""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS, FAN_OUT = 256, 8

_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
# Doubles represent integers exactly up to 2**53. To stay correct beyond that, score bounds are
# widened by a tolerance larger than the rounding error.
_EXACT_IN_DOUBLES, _ROUNDING = 2.0**53, 1e-12


class SearchBatch(NamedTuple):
    """A batch of queries, each with a vector, its id and label, and an inclusive score range."""

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class TopKAccumulator:
    """Tracks the top ``k`` scores and their ids per query, breaking ties by the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.full((num_queries, k), _NO_ID)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top-k lists of the queries at ``query_indices``."""
        may_qualify = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        affected_queries = np.unique(query_indices[may_qualify])
        k = self.ids.shape[1]
        query_indices = np.concatenate(
            [query_indices[may_qualify], affected_queries.repeat(k)]
        )
        ids = np.concatenate([ids[may_qualify], self.ids[affected_queries].ravel()])
        scores = np.concatenate(
            [scores[may_qualify], self.scores[affected_queries].ravel()]
        )
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            query_indices[order].searchsorted(affected_queries)[:, None] + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every filled slot."""
        is_filled = self.scores > _NO_SCORE
        return is_filled.nonzero()[0], self.ids[is_filled], self.scores[is_filled]


def sort_tile_recursive_order(
    labels: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> np.ndarray:
    """Return the row order for Sort-Tile-Recursive packing (Leutenegger et al., 1997).

    Each run of ``leaf_rows`` rows in this order forms a leaf. Rows are sorted along one axis and
    split into slabs of whole leaves, then each slab is split recursively along the next axis. The
    label is the first axis, followed by the coordinates in order of decreasing standard deviation.
    """
    axes = np.argsort(-points.std(axis=0), kind="stable")

    def split_into_leaves(indices: np.ndarray, depth: int) -> list[np.ndarray]:
        num_leaves = math.ceil(len(indices) / leaf_rows)
        if num_leaves < 2 or depth == len(axes):
            return [indices]
        if np.ptp(labels[indices]):
            sort_keys, num_slabs = labels[indices], 2
        else:
            sort_keys = points[indices, axes[depth]]
            num_slabs = math.ceil(num_leaves ** (1 / (len(axes) - depth)))
            depth += 1
        indices = indices[np.argsort(sort_keys, kind="stable")]
        slab_size = leaf_rows * math.ceil(num_leaves / num_slabs)
        slabs = np.split(indices, range(slab_size, len(indices), slab_size))
        return [run for slab in slabs for run in split_into_leaves(slab, depth)]

    return np.concatenate(split_into_leaves(np.arange(len(points)), 0))


class PackedRTree:
    """An R-tree over rows in packing order, storing minimum bounding boxes per level, leaves first.

    ``scanned`` counts leaf scans, summed over all queries.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ):
        self._ids = ids
        self._labels = labels
        self._points = points
        self._leaf_rows = leaf_rows
        self.scanned, self._levels = 0, []
        low = high = np.column_stack([labels, points])
        while not self._levels or len(low) > 1:
            starts = np.arange(0, len(low), FAN_OUT if self._levels else leaf_rows)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            self._levels.append((low, high))

    def search(self, queries: SearchBatch, k: int, same_label: bool) -> TopKAccumulator:
        """Return the top ``k`` rows within each query's score range, excluding the query itself.

        Rows must have the query's label if ``same_label`` is set, and a different label otherwise.

        All queries share one priority queue. Each node is enqueued with the queries it could match,
        and the node with the highest score upper bound is visited first. When popped, a node is
        pruned for every query whose current k-th best score strictly exceeds that query's bound.
        """
        top_k = TopKAccumulator(len(queries.ids), k)
        queue = []
        tiebreaker = count()
        vectors = queries.points.astype(np.float64)

        def enqueue(level: int, first_node: int, query_indices: np.ndarray) -> None:
            low, high = (
                corners[first_node : first_node + FAN_OUT]
                for corners in self._levels[level]
            )
            min_scores, max_scores = _compute_score_bounds(
                vectors[query_indices], low[:, 1:], high[:, 1:]
            )
            labels = queries.labels[query_indices]
            if same_label:
                may_match = (low[:, :1] <= labels) & (labels <= high[:, :1])
            else:
                may_match = (low[:, :1] != labels) | (high[:, :1] != labels)
            may_match &= (min_scores <= queries.highest[query_indices]) & (
                max_scores >= queries.lowest[query_indices]
            )
            upper_bounds = np.minimum(max_scores, queries.highest[query_indices])
            for node in np.flatnonzero(may_match.any(axis=1)):
                node_queries = query_indices[may_match[node]]
                node_bounds = upper_bounds[node, may_match[node]]
                entry = (
                    -node_bounds.max(),
                    level,
                    next(tiebreaker),
                    first_node + node,
                    node_queries,
                    node_bounds,
                )
                heapq.heappush(queue, entry)

        enqueue(len(self._levels) - 1, 0, np.arange(len(vectors)))
        while queue:
            _, level, _, node, query_indices, upper_bounds = heapq.heappop(queue)
            query_indices = query_indices[
                upper_bounds >= top_k.scores[query_indices, -1]
            ]
            if len(query_indices) and level:
                enqueue(level - 1, node * FAN_OUT, query_indices)
            elif len(query_indices):
                self._scan(node, queries, query_indices, same_label, top_k)
        return top_k

    def _scan(
        self,
        leaf: int,
        queries: SearchBatch,
        query_indices: np.ndarray,
        same_label: bool,
        top_k: TopKAccumulator,
    ) -> None:
        self.scanned += len(query_indices)
        leaf_slice = slice(leaf * self._leaf_rows, (leaf + 1) * self._leaf_rows)
        scores = _exact_inner_products(
            queries.points[query_indices], self._points[leaf_slice]
        )
        min_scores = np.maximum(
            queries.lowest[query_indices], top_k.scores[query_indices, -1]
        )
        max_scores = queries.highest[query_indices]
        query_pos, point_pos = np.nonzero(
            (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
        )
        query_indices = query_indices[query_pos]
        ids = self._ids[leaf_slice][point_pos]
        scores = scores[query_pos, point_pos]
        is_eligible = (
            self._labels[leaf_slice][point_pos] == queries.labels[query_indices]
        ) == same_label
        is_eligible &= ids != queries.ids[query_indices]
        top_k.offer(query_indices[is_eligible], ids[is_eligible], scores[is_eligible])


def _compute_score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product for each bounding box and vector."""
    centres = (low + high) / 2
    radii = (high - low) / 2 * (1 + _ROUNDING) + _ROUNDING * np.abs(centres)
    centre_scores = centres @ vectors.T
    margins = radii @ np.abs(vectors).T
    return centre_scores - margins, centre_scores + margins


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products, using the much faster float matmul whenever it is exact."""
    if (
        float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
        < _EXACT_IN_DOUBLES
    ):
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T
