"""Voronoi partitioning for the nearest-neighbor join, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from trainyard.batches import iter_row_slices
from trainyard.operators.distances import (
    find_k_nearest,
    kth_smallest,
    squared_distances,
)

_KMEANS_ITERATIONS = 8
_MAX_TRIAL_POINTS = 4096

# Relative tolerance for rounding error, so that pruning never excludes a true neighbor.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiIndex:
    """Voronoi cells, a corpus sample with its cell assignments, and the probe limit per query."""

    centres: np.ndarray
    gaps: np.ndarray
    sample: np.ndarray
    sample_cells: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, max_cells: int) -> VoronoiIndex:
        """Fit up to ``max_cells`` centroids by running k-means on half of the sample."""
        points = sample[::2]
        centroids = np.unique(points[:max_cells], axis=0)
        for _ in range(_KMEANS_ITERATIONS):
            labels = _nearest_centroids(points, centroids)
            sums = np.zeros_like(centroids)
            np.add.at(sums, labels, points)
            sizes = np.bincount(labels, minlength=len(centroids))
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        centroid_distances = np.array(
            [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
        )
        return cls(
            centroids,
            centroid_distances,
            sample,
            _nearest_centroids(sample, centroids),
            len(centroids),
        )

    def tuned(self, recall: float, k: int) -> VoronoiIndex:
        """Return an index with the fewest probes that reach ``recall`` on the held-out sample half."""
        points = self.sample[1::2]
        cells = self.sample_cells[1::2]
        trial_queries = points[:_MAX_TRIAL_POINTS]
        rows, columns, _ = find_k_nearest(trial_queries, points, k + 1)
        is_distinct = (trial_queries[rows] != points[columns]).any(axis=1)
        if not is_distinct.any():
            return self
        ranks = (
            squared_distances(trial_queries, self.centres)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        required_probes = ranks[rows[is_distinct], cells[columns[is_distinct]]] + 1
        return replace(
            self, probes=int(np.quantile(required_probes, recall, method="higher"))
        )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the cell of its nearest centroid."""
        return _nearest_centroids(points, self.centres)

    def member_shares(self) -> np.ndarray:
        """Estimate the fraction of the corpus in each cell, counting duplicates once."""
        cells = self.homes(np.unique(self.sample, axis=0))
        return np.bincount(cells, minlength=len(self.centres)) / len(self.sample)

    def visit_shares(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Estimate the fraction of queries that probe each cell, from a sample of the queries."""
        trial_queries = queries[:_MAX_TRIAL_POINTS]
        probed_cells = np.concatenate(
            [cells for _, cells, _ in self.visits(trial_queries, k)]
        )
        return np.bincount(probed_cells, minlength=len(self.centres)) / len(
            trial_queries
        )

    def visits(self, points: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (row, cell, squared search radius) for the cells each point must probe."""
        for chunk in iter_row_slices(len(points), len(self.sample)):
            batch = points[chunk]
            to_centroids = squared_distances(batch, self.centres)
            probe_mask = (
                to_centroids <= kth_smallest(to_centroids, self.probes)[:, None]
            )
            to_sample = squared_distances(batch, self.sample)
            if not probe_mask.all():
                to_sample += np.where(probe_mask, 0, np.inf).take(
                    self.sample_cells, axis=1
                )
            squared_radius = kth_smallest(to_sample, k)
            probe_mask[np.isinf(squared_radius)] = True

            squared_norms = np.square(batch).sum(axis=1)
            squared_radius += _ROUNDING_TOLERANCE * (squared_norms + squared_radius)
            # A cell lies beyond the hyperplane bisecting its centroid and the nearest centroid.
            margins = to_centroids - to_centroids.min(axis=1, keepdims=True)
            margins -= _ROUNDING_TOLERANCE * (squared_norms[:, None] + to_centroids)
            centroid_distances = self.gaps[to_centroids.argmin(axis=1)]
            with np.errstate(invalid="ignore"):
                is_pruned = (
                    margins > 2 * centroid_distances * np.sqrt(squared_radius)[:, None]
                )
            rows, cells = np.nonzero(probe_mask & ~is_pruned)
            yield rows + chunk.start, cells.astype(np.int32), squared_radius[rows]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(points), dtype=np.int32)
    for chunk in iter_row_slices(len(points), len(centroids)):
        nearest[chunk] = squared_distances(points[chunk], centroids).argmin(axis=1)
    return nearest
