"""The local join step of NN-Descent, run by one task on the edges of a block of vectors."""

from __future__ import annotations

import numpy as np

from trainyard.batches import iter_row_slices

# ``fresh`` marks a new edge, whose endpoints have yet to be compared with each other's neighbours.
EDGE_DTYPE = np.dtype(
    [("source", "i8"), ("target", "i8"), ("distance", "f8"), ("fresh", "?")]
)

# Maximum number of candidates generated per member of a single neighbourhood.
_MAX_CANDIDATES = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ids(ids: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return a 63-bit hash of each (id, salt) pair."""
    hashes = ids.astype(np.uint64)
    for increment in (np.asarray(salt).astype(np.uint64), 0, 0):
        hashes = hashes * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32) + increment
    return (hashes >> 1).astype(np.int64)


def make_edges(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Build an edge array with the ``fresh`` flag set on every edge."""
    edges = np.ones(len(sources), EDGE_DTYPE)
    edges["source"], edges["target"], edges["distance"] = sources, targets, distances
    return edges


def places(sources: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. ``sources`` must be sorted."""
    indices = np.arange(len(sources))
    return indices - np.maximum.accumulate(indices * (sources != np.roll(sources, 1)))


def keep_nearest_edges(edges: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` nearest edges per source, sorted. Duplicates keep their first occurrence."""
    order = np.unique(hash_ids(edges["source"], edges["target"]), return_index=True)[1]
    order = order[np.argsort(edges["distance"][order])]
    order = order[np.argsort(edges["source"][order], kind="stable")]
    return edges.take(order[places(edges["source"][order]) < k])


def local_join(points: np.ndarray, edges: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Compare each source's targets pairwise, skipping pairs where neither edge is ``fresh``.

    ``points`` must be sorted by ``id`` and have a ``vector`` and a ``reach``, the upper bound on a
    new neighbour's distance. Returns up to ``k`` closer edges per point and the comparison count.
    """
    ids = points["id"].copy()
    vectors = np.ascontiguousarray(points["vector"])
    sq_bounds = np.square(points["reach"])
    pivots, starts, sizes = np.unique(
        edges["source"], return_index=True, return_counts=True
    )
    pivots = ids.searchsorted(pivots)
    targets = ids.searchsorted(edges["target"])
    new_counts = np.add.reduceat(edges["fresh"], starts, dtype=np.int64)
    # Batch neighbourhoods of similar size to minimise padding in the matrix multiplication.
    active = np.flatnonzero(new_counts)
    active = active[np.argsort(sizes[active], kind="stable")]

    pairs = [np.zeros(0, np.int64)]
    for chunk in iter_row_slices(
        len(active), sizes.max() * max(sizes.max(), vectors.shape[1])
    ):
        batch = active[chunk]
        offsets = np.arange(sizes[batch].max())
        is_valid = offsets < sizes[batch, None]
        edge_indices = starts[batch, None] + offsets * is_valid
        members = targets[edge_indices]
        is_new = edges["fresh"][edge_indices]
        sq_distances = _approximate_squared_distances(
            vectors[members], vectors[pivots[batch]]
        )
        is_candidate = (
            sq_distances < np.where(is_valid, sq_bounds[members], 0)[:, :, None]
        )
        is_candidate &= (is_new[:, :, None] | is_new[:, None]) & is_valid[:, None]
        is_candidate[:, offsets, offsets] = False
        rows, columns = _select_best_candidates(
            sq_distances.reshape(-1, len(offsets)),
            is_candidate.reshape(-1, len(offsets)),
        )
        pairs.append(
            members.ravel()[rows] * len(ids) + members[rows // len(offsets), columns]
        )

    pairs = np.sort(np.concatenate(pairs))
    sources, candidates = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(ids))
    new_edges = make_edges(
        ids[sources], ids[candidates], _pair_distances(vectors, sources, candidates)
    )
    over_limit = np.bincount(sources, minlength=len(ids))[sources] > k
    comparison_counts = new_counts * (new_counts - 1) // 2 + new_counts * (
        sizes - new_counts
    )
    return np.concatenate(
        [new_edges[~over_limit], keep_nearest_edges(new_edges[over_limit], k)]
    ), int(comparison_counts.sum())


def _approximate_squared_distances(
    members: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Approximate pairwise squared distances, centring on each pivot to limit rounding error."""
    with np.errstate(over="ignore", invalid="ignore"):
        centred = (members - pivots[:, None]).astype(np.float32, copy=False)
        sq_norms = np.einsum("pmd,pmd->pm", centred, centred)
        sq_distances = (-2 * centred) @ centred.swapaxes(1, 2)
        sq_distances += sq_norms[:, :, None]
        sq_distances += sq_norms[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def _select_best_candidates(
    sq_distances: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices set in ``mask``, limited to the ``_MAX_CANDIDATES`` nearest per row."""
    over_limit = np.flatnonzero(np.count_nonzero(mask, axis=1) > _MAX_CANDIDATES)
    if len(over_limit):
        ranked = np.argpartition(
            np.where(mask[over_limit], sq_distances[over_limit], np.inf),
            _MAX_CANDIDATES,
        )
        mask[over_limit[:, None], ranked[:, _MAX_CANDIDATES:]] = False
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _pair_distances(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left))
    for chunk in iter_row_slices(len(left), 32 * vectors.shape[1]):
        diffs = np.subtract(
            vectors[left[chunk]], vectors[right[chunk]], dtype=np.float64
        )
        distances[chunk] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    return distances
