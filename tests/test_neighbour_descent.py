"""Tests for the approximate nearest-neighbour graph: recall, cost and degenerate inputs."""

import numpy as np
import pyarrow as pa

from tests.support import collect_sorted_tuples
from trainyard.batches import from_matrix
from trainyard.operators import neighbour_descent
from trainyard.operators.distances import find_k_nearest
from trainyard.operators.neighbour_descent import NeighbourDescent
from trainyard.session import with_settings


def create_vector_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": range(len(points)), "vector": from_matrix(points)})
    )


def random_unit_vectors(count, dim):
    points = np.random.default_rng(0).normal(size=(count, dim))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def compute_exact_recall(edges_df, points, k, every=1):
    """Return recall against an exact search, sampling vectors with a stride of ``every``.

    Also asserts that each vector has ``k`` distinct neighbours other than itself, sorted by
    distance, and that the distances reported for the sampled vectors are correct.
    """
    edge_table = edges_df.toArrow().sort_by(
        [("id", "ascending"), ("place", "ascending")]
    )
    ids, distances = (
        edge_table[n].to_numpy().reshape(len(points), k)
        for n in ("neighbor_id", "distance")
    )
    assert (np.diff(np.sort(np.column_stack([ids, range(len(ids))]))) > 0).all()
    assert (np.diff(distances) >= 0).all()
    points, ids, distances = points.astype(float), ids[::every], distances[::every]
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[ids] - points[::every, None], axis=2)
    )
    exact_distances = find_k_nearest(points[::every], points, k + 1)[2].reshape(
        -1, k + 1
    )
    return (distances <= exact_distances[:, -1:]).mean()


def test_reaches_target_recall_on_unclustered_vectors(spark):
    points = random_unit_vectors(20_000, 64)
    session = with_settings(spark, {"spark.sql.shuffle.partitions": "8"})
    edges_df, history = NeighbourDescent(30, recall=0.9).graph(
        create_vector_df(session, points)
    )
    recall = compute_exact_recall(edges_df, points, 30, every=10)
    assert (
        recall >= 0.9
        and abs(recall - history[-1].recall) < 0.02
        and history[0].recall < 0.3
    )


def test_comparisons_per_vector_grow_sublinearly(spark):
    search = NeighbourDescent(8, breadth=16, group_rows=128)
    small, large = (
        search.graph(create_vector_df(spark, random_unit_vectors(n, 8))).history[-1]
        for n in (1500, 24_000)
    )
    assert min(small.recall, large.recall) >= 0.9
    assert large.comparisons < 3 * small.comparisons and large.comparisons < 24_000 / 20


def test_descent_is_robust_to_duplicates_hubs_and_partitioning(spark):
    points = random_unit_vectors(1200, 12).astype(float) + 1e6
    points[::3], points[1] = points[0], 1e6
    search = NeighbourDescent(5, breadth=16, group_rows=128)
    first_df, second_df = (
        search.graph(create_vector_df(spark, points).repartition(n)).edges
        for n in (1, 5)
    )
    assert compute_exact_recall(first_df, points, 5) >= 0.88 and collect_sorted_tuples(
        first_df
    ) == collect_sorted_tuples(second_df)


def test_breadth_increases_when_recall_plateaus(spark):
    points = random_unit_vectors(400, 16)
    search = NeighbourDescent(3, recall=0.45, breadth=3, max_breadth=9, group_rows=32)
    edges_df, history = search.graph(create_vector_df(spark, points))
    assert history[-1].breadth > 3 and compute_exact_recall(edges_df, points, 3) >= 0.42


def test_returns_all_neighbours_when_fewer_than_k_vectors(spark):
    points = np.array([[0.0], [2.0]])
    assert collect_sorted_tuples(
        NeighbourDescent(5).graph(create_vector_df(spark, points)).edges
    ) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert (
        NeighbourDescent(5).graph(create_vector_df(spark, points[:1])).edges.isEmpty()
    )


def test_cell_search_reaches_target_recall_without_descent(spark):
    points = random_unit_vectors(6000, 32)
    search = NeighbourDescent(10, breadth=16, group_rows=256, cells_from=1000)
    edges_df, history = search.graph(create_vector_df(spark, points))
    assert compute_exact_recall(edges_df, points, 10, every=5) >= 0.9
    assert {progress.breadth for progress in history} == {10} and len(history) <= 5


def test_cell_search_is_robust_to_duplicates_hubs_and_partitioning(spark):
    points = random_unit_vectors(1200, 12).astype(float) + 1e6
    points[::3], points[1] = points[0], 1e6
    search = NeighbourDescent(5, breadth=16, group_rows=128, cells_from=1000)
    first_df, second_df = (
        search.graph(create_vector_df(spark, points).repartition(n)).edges
        for n in (1, 5)
    )
    assert compute_exact_recall(first_df, points, 5) >= 0.88 and collect_sorted_tuples(
        first_df
    ) == collect_sorted_tuples(second_df)


def test_descent_finds_neighbours_missed_by_cell_search(spark, monkeypatch):
    monkeypatch.setattr(neighbour_descent, "_TOTAL_VISITS", 4)
    points = random_unit_vectors(2000, 24)
    search = NeighbourDescent(
        12, recall=0.95, breadth=24, group_rows=128, cells_from=1000
    )
    edges_df, history = search.graph(create_vector_df(spark, points))
    assert [progress.breadth for progress in history[:3]] == [12, 12, 24]
    assert compute_exact_recall(edges_df, points, 12) >= 0.95
