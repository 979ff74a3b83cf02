"""Tests for nearest-neighbour joins and t-SNE, using clustered data to exercise cell pruning."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    distance_matrix,
    get_shuffle_columns,
    trustworthiness,
    collect_sorted_tuples,
)
from trainyard.batches import pack_vector
from trainyard.execution import create_local_df
from trainyard.operators import neighbours, tsne
from trainyard.operators.affinities import approximate_kernel_sum
from trainyard.operators.cells import VoronoiIndex
from trainyard.operators.tsne import TsneConfig, _SweepPartitioner, fit_tsne


def create_vector_df(spark, points):
    return create_local_df(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )


def generate_clustered_points(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 20, (12, dim))
    return centres[rng.integers(12, size=count)] + rng.normal(size=(count, dim))


def test_distant_cells_are_pruned():
    points = generate_clustered_points(4000, 8)
    index = VoronoiIndex.fit(points[:1000], 24)
    num_probes = sum(len(rows) for rows, _, _ in index.visits(points, k=10))
    assert num_probes < 0.25 * len(points) * len(index.centres)


def test_graph_is_exact_with_many_cells_shards_ties_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_EXACT_CELL_FACTOR", 1)
    monkeypatch.setattr(neighbours, "_MAX_GROUP_VALUES", 150)
    points = np.rint(generate_clustered_points(900, 3))
    points[::3] = points[0]
    expected = distance_matrix(points).argsort(kind="stable")[:, :5]
    edges = collect_sorted_tuples(
        neighbours.build_neighbour_graph(create_vector_df(spark, points), 5)
    )
    assert [neighbour for _, _, neighbour, _ in edges] == expected.ravel().tolist()


def test_returns_all_neighbours_when_fewer_than_k_vectors(spark):
    edges_df = neighbours.build_neighbour_graph(
        create_vector_df(spark, np.array([[0.0], [2.0]])), 5
    )
    assert collect_sorted_tuples(edges_df) == [(0, 1, 1, 2), (1, 1, 0, 2)]


def test_result_is_unchanged_when_queries_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    queries_df = create_vector_df(session, generate_clustered_points(60, 5, seed=1))
    corpus_df = create_vector_df(session, generate_clustered_points(700, 5)).withColumn(
        "vector", pack_vector("vector")
    )
    broadcast_result, partitioned_result = (
        collect_sorted_tuples(
            neighbours.find_nearest_neighbours(
                queries_df, corpus_df, 4, "cosine", broadcast_limit
            )
        )
        for broadcast_limit in (60, 59)
    )
    assert len(broadcast_result) == 240 and broadcast_result == partitioned_result


def test_pair_distance_is_null_for_unknown_id(spark):
    pairs_df = create_local_df(spark, [(0, 1), (0, 9)], "left_id long, right_id long")
    result_df = neighbours.with_pair_distances(
        pairs_df, create_vector_df(spark, np.array([[0.0, 0], [3, 4]])), "euclidean"
    )
    assert collect_sorted_tuples(result_df) == [(0, 1, 5), (0, 9, None)]


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_kernel_sum_is_accurate_across_scales_with_outlier(spark, scale):
    points = np.vstack([scale * generate_clustered_points(400, 2), [[1e9, -1e9]]])
    embedding_df = create_local_df(spark, points.tolist(), "x double, y double")
    expected = (1 / (1 + distance_matrix(points) ** 2)).sum()
    assert approximate_kernel_sum(embedding_df).first()[0] == pytest.approx(
        expected, rel=0.002
    )


def test_tsne_optimizes_all_points_until_convergence(spark):
    points = generate_clustered_points(1000, 6)
    config = TsneConfig(perplexity=10, block_rows=400)
    embedding = fit_tsne(create_vector_df(spark, points), config)
    positions = np.array(collect_sorted_tuples(embedding.points.drop("vector")))[:, 1:]
    assert (
        len(np.unique(positions, axis=0)) == 1000
        and trustworthiness(points, positions) > 0.97
    )
    history = embedding.history.orderBy("step").collect()
    assert {row.n_points for row in history} == {1000} and embedding.steps == history[
        -1
    ].step
    first, *_, last = (row.divergence for row in history[-5:])
    assert (
        len(history) < config.sweeps and 0 < first - 4 * config.tolerance < last < first
    )


def test_position_is_sent_once_to_each_neighbour_partition(spark):
    partitioner = _SweepPartitioner(seed=1, blocks=20, teams=6)
    points_df = spark.range(200).selectExpr(
        "id", "sequence(id % 160, id % 160 + id % 40) AS dst"
    )
    partition_by_id = dict(
        partitioner.members(points_df).select("id", "team").collect()
    )
    target_partitions = dict(partitioner.addressed(points_df).collect())
    for point_id, dst in points_df.collect():
        assert sorted(target_partitions[point_id]) == sorted(
            {partition_by_id[neighbour_id] for neighbour_id in dst}
        )


def test_embedding_is_independent_of_partition_size(spark):
    points_df = create_vector_df(spark, generate_clustered_points(300, 4))
    few_partitions, many_partitions = (
        collect_sorted_tuples(
            fit_tsne(
                points_df, TsneConfig(5, sweeps=2, block_rows=30, team_rows=n)
            ).points["x", "y"]
        )
        for n in (300, 40)
    )
    np.testing.assert_allclose(few_partitions, many_partitions, atol=1e-9)


def test_pooled_points_change_block_but_keep_partition_across_sweeps(spark):
    partitioner = _SweepPartitioner.of(2000, TsneConfig(block_rows=20), cores=3)
    points_df = spark.range(2000).selectExpr("id", "array(id * 7 % 2000) AS dst")
    first, second = (
        np.array(
            collect_sorted_tuples(
                replace(partitioner, sweep=n).members(points_df).drop("dst")
            )
        )
        for n in (0, 1)
    )
    assert (first[:, 2] == second[:, 2]).all() and np.mean(
        first[:, 1] == second[:, 1]
    ) < 0.2
    assert (
        len(np.unique(first[:, 1]))
        == len(np.unique(first[:, 1:], axis=0))
        == partitioner.blocks
    )
    assert all(
        partitions == [first[n * 7 % 2000, 2]]
        for n, partitions in partitioner.addressed(points_df).collect()
    )


def test_sweeps_on_large_table_do_not_shuffle_edges(spark, monkeypatch):
    original_sweep, shuffle_columns = tsne._sweep, []

    def spy_sweep(points_df, edges, num_points, *args):
        updated_df = original_sweep(points_df, edges, num_points, *args)
        if num_points == 1400:
            shuffle_columns.extend(get_shuffle_columns(updated_df))
        return updated_df

    monkeypatch.setattr(tsne, "_sweep", spy_sweep)
    points_df = create_vector_df(spark, generate_clustered_points(1400, 4))
    few_partitions, many_partitions = (
        collect_sorted_tuples(
            fit_tsne(
                points_df, TsneConfig(5, sweeps=2, block_rows=20, team_rows=n)
            ).points["x", "y"]
        )
        for n in (1400, 200)
    )
    assert len(shuffle_columns) == 4 and not any(
        "dst" in columns for columns in shuffle_columns
    )
    assert len(set(few_partitions)) == 1400
    np.testing.assert_allclose(few_partitions, many_partitions, atol=1e-9)
