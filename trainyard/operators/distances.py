"""Distances between two blocks of vectors, computed inside one task with bounded memory."""

from __future__ import annotations

import numpy as np

from trainyard.batches import iter_row_slices

# Conservative bound on the rounding error of a matrix product, relative to the squared norm.
_ROUNDING_TOLERANCE = 1e-11


def to_euclidean_space(vectors: np.ndarray, metric: str) -> np.ndarray:
    """Map vectors to points whose Euclidean distances preserve the ranking under ``metric``."""
    if metric == "euclidean":
        return vectors
    if metric == "cosine":
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    raise ValueError(f"the metric must be 'euclidean' or 'cosine', got {metric!r}")


def to_squared_radius(distances: np.ndarray, metric: str) -> np.ndarray:
    """Convert ``metric`` distances to squared distances between ``to_euclidean_space`` points."""
    return 2 * distances if metric == "cosine" else np.square(distances)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product: fast, but subject to rounding error."""
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def kth_smallest(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th smallest value per row, or infinity if there are fewer than ``k`` columns."""
    if k > matrix.shape[1]:
        return np.full(len(matrix), np.inf)
    return np.partition(matrix, k - 1, axis=1)[:, k - 1]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity along the last axis. Ties are exact for count vectors."""
    dot_product = (left * right).sum(axis=-1)
    squared_norm_product = np.square(left).sum(axis=-1) * np.square(right).sum(axis=-1)
    return np.sign(dot_product) * np.sqrt(
        dot_product * dot_product / squared_norm_product
    )


def find_k_nearest(
    queries: np.ndarray,
    corpus: np.ndarray,
    k: int,
    metric: str = "euclidean",
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, corpus indices and distances of each query's ``k`` nearest neighbors.

    Ties go to the lowest corpus index. ``reach`` is an optional squared search radius per query. A
    matrix product selects a superset of candidates, which are then reranked by exact distance.
    """
    if not len(queries) or not len(corpus):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    points = to_euclidean_space(queries, metric)
    targets = to_euclidean_space(corpus, metric)
    squared_norms = np.square(points).sum(axis=1)
    reach = np.full(len(points), np.inf) if reach is None else reach
    # Append the squared norms as extra components so that one product gives the squared distances.
    query_matrix = np.column_stack([-2 * points, squared_norms, np.ones(len(points))])
    corpus_matrix = np.vstack(
        [targets.T, np.ones(len(targets)), np.square(targets).sum(axis=1)]
    )
    results = []
    for chunk in iter_row_slices(len(queries), len(corpus)):
        rows, columns = _select_candidates(
            query_matrix[chunk] @ corpus_matrix, squared_norms[chunk], reach[chunk], k
        )
        rows += chunk.start

        distances = np.empty(len(rows))
        for pair_slice in iter_row_slices(len(rows), corpus.shape[1]):
            left = queries[rows[pair_slice]]
            right = corpus[columns[pair_slice]]
            if metric == "cosine":
                distances[pair_slice] = 1 - cosine_similarities(left, right)
            else:
                distances[pair_slice] = np.sqrt(np.square(left - right).sum(axis=1))
        order = np.lexsort((columns, distances, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((rows[top_k], columns[top_k], distances[top_k]))
    return tuple(np.concatenate(part) for part in zip(*results))


def _select_candidates(
    approx_distances: np.ndarray, squared_norms: np.ndarray, reach: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices covering each row's ``k`` smallest entries within ``reach``, up to rounding."""

    def is_within_limit(
        distances: np.ndarray, limit: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        return (
            distances
            <= (limit + _ROUNDING_TOLERANCE * (np.abs(limit) + scale))[:, None]
        )

    is_candidate = is_within_limit(approx_distances, reach, squared_norms)
    needs_pruning = np.count_nonzero(is_candidate, axis=1) > 2 * k
    if needs_pruning.any():
        distances = approx_distances[needs_pruning]
        is_candidate[needs_pruning] = is_within_limit(
            distances, kth_smallest(distances, k), squared_norms[needs_pruning]
        )
    return np.divmod(np.flatnonzero(is_candidate), approx_distances.shape[1])
