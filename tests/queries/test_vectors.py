"""Tests for nearest-neighbour search and related queries, checked against brute-force results."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import (
    distance_matrix,
    group_rows,
    index_rows,
    query,
    trustworthiness,
)
from trainyard.plans.vectors import searching, transforming
from trainyard.statements import read_statements


@pytest.fixture(scope="module")
def embeddings(tables):
    """Return the embedding IDs in ascending order and the corresponding vectors."""
    table = tables.sql(read_statements()["finite_embeddings"]).sort_by("vec_id")
    return table["vec_id"].to_numpy(), np.array(table["vector"].to_pylist()).reshape(
        -1, 64
    )


@query(searching.vector_knn_approx)
def test_approximate_knn_has_high_recall(result, embeddings):
    ids, vectors = embeddings
    k = min(30, max(len(ids) - 1, 0))
    assert result.num_rows == k * len(ids)
    if k:
        actual = result.sort_by([("vec_id", "ascending"), ("place", "ascending")])
        neighbours = np.searchsorted(ids, actual["neighbor_id"]).reshape(-1, k)
        distances = actual["distance"].to_numpy().reshape(-1, k)
        exact_distances = distance_matrix(vectors)
        assert_allclose(
            distances, np.take_along_axis(exact_distances, neighbours, axis=1)
        )
        assert (np.diff(distances) >= 0).all() and (
            np.diff(np.sort(neighbours)) > 0
        ).all()
        exact_top_k = np.sort(exact_distances)[:, :k]
        assert (distances <= exact_top_k[:, -1:] + 1e-12).mean() > 0.8
        assert distances.sum() <= 1.02 * exact_top_k.sum()


def gaussian_weights(sq_distances):
    is_nearest = sq_distances == sq_distances.min()
    if is_nearest.sum() >= 10:
        return is_nearest / is_nearest.sum()
    low, high = -60.0, 60.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        weights = np.exp(-math.exp(mid) * (sq_distances - sq_distances.min()))
        weights /= weights.sum()
        entropy = -weights @ np.log(np.maximum(weights, 1e-300))
        low, high = (mid, high) if entropy > math.log(10) else (low, mid)
    return weights


@query(searching.vector_affinities)
def test_affinities_match_brute_force(rows, embeddings):
    ids, vectors = embeddings
    expected = {}
    for src, distances in zip(ids if len(ids) > 30 else [], distance_matrix(vectors)):
        nearest = distances.argsort(kind="stable")[:30]
        for dst, weight in zip(ids[nearest], gaussian_weights(distances[nearest] ** 2)):
            joint_prob = expected.get((src, dst), 0) + weight / (2 * len(ids))
            expected[src, dst] = expected[dst, src] = joint_prob
    assert index_rows(rows, "src", "dst").keys() == expected.keys()
    assert_allclose(
        [r["p"] for r in rows], [expected[r["src"], r["dst"]] for r in rows], atol=1e-10
    )


@query(searching.vector_mmr_rerank)
def test_mmr_balances_relevance_and_diversity(result, embeddings):
    ids, vectors = (array[embeddings[1].any(axis=1)] for array in embeddings)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.array([(unit_vectors * v).sum(axis=1) for v in unit_vectors])
    actual = group_rows(result.sort_by("place").to_pylist(), "query_id")
    for i, distances in enumerate(distance_matrix(vectors)):
        candidates = sorted(set(distances.argsort(kind="stable")[:20]) - {i})
        selected = []
        while candidates and len(selected) < 10:
            scores = cosines[i, candidates] - (
                cosines[selected][:, candidates].max(axis=0) if selected else 0
            )
            selected.append(candidates.pop(scores.argmax()))
        assert [row["vec_id"] for row in actual[ids[i]]] == ids[selected].tolist()
        assert_allclose(
            [row["relevance"] for row in actual[ids[i]]], cosines[i, selected]
        )


@query(transforming.vector_pca)
def test_pca_matches_numpy_svd(result, embeddings):
    ids, vectors = embeddings
    actual = result.sort_by("vec_id")
    assert actual["vec_id"].to_pylist() == ids.tolist()
    if len(ids) > 2:
        centred = vectors - vectors.mean(axis=0)
        for name, component in zip(
            ("pc1", "pc2"), np.linalg.svd(centred, full_matrices=False).Vh
        ):
            expected = centred @ component * np.sign(max(component, key=abs))
            assert_allclose(actual[name], expected, atol=1e-5)


@query(transforming.vector_tsne_layout)
def test_tsne_preserves_neighbours_and_maps_duplicates_to_same_point(
    result, embeddings
):
    ids, vectors = embeddings
    actual = result.sort_by("vec_id")
    assert actual["vec_id"].to_pylist() == ids.tolist()
    layout = np.column_stack([actual["x"], actual["y"]])
    distinct, first_indices = np.unique(vectors, axis=0, return_index=True)
    assert np.isfinite(layout).all() and len(np.unique(layout, axis=0)) == len(distinct)
    assert len(distinct) < 100 or trustworthiness(distinct, layout[first_indices]) > 0.6
