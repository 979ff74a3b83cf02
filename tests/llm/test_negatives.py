"""Tests for hard negative mining against a brute-force reference, and for R-tree pruning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_tuples
from trainyard.llm.negatives import HardNegativeMiner
from trainyard.llm.rtree import PackedRTree, SearchBatch, sort_tile_recursive_order

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows, is_anchor):
    points = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, points):
        label, point = points[anchor]
        scores = {
            i: sum(a * b for a, b in zip(point, other))
            for i, (_, other) in points.items()
        }
        ranked = sorted(set(points) - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if points[i][0] == label][:5]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            hard_negatives = [
                i
                for i in ranked
                if points[i][0] != label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(hard_negatives[:10], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def test_tiled_mining_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (400, 5)) / 256
    vectors[::3] = vectors[0]
    rows = [
        (i, vector, int(rng.integers(4))) for i, vector in enumerate(vectors.tolist())
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.01],
        [None] * 5,
        [math.nan] * 5,
        [-math.inf] * 5,
        [1e30] * 5,
    ]
    rows += [(400 + 2 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        rows[2],
        (None, [0.1] * 5, 1),
        (500, [0.1] * 5, None),
        (502, [0.01] * 5, 9),
    ]
    rows += [(504, [0.01] * 5, 8), (506, [-0.01] * 5, 8)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS point", "3 AS row"
    )
    actual_df = HardNegativeMiner(tile_values=600, leaf_rows=4).mine(
        df, col("vec_id") % 2 == 0
    )
    assert collect_sorted_tuples(actual_df) == brute_force_triplets(
        rows, lambda i: i % 2 == 0
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.choice([2.0**21, 2.0**20], (60, 1)) + rng.integers(0, 3, (60, 3)) / 256
    )
    rows = [(i, vector, i % 3) for i, vector in enumerate(vectors.tolist())]
    actual = collect_sorted_tuples(
        HardNegativeMiner(leaf_rows=2).mine(
            spark.createDataFrame(rows, SCHEMA), lit(True)
        )
    )
    assert (
        actual == brute_force_triplets(rows, lambda _: True) and actual[0][-1] > 2**53
    )


def test_empty_input_returns_no_triplets(spark):
    assert (
        HardNegativeMiner().mine(spark.createDataFrame([], SCHEMA), lit(True)).collect()
        == []
    )


@pytest.mark.parametrize(
    "same_label, window", [(True, (-(10**9), 10**9)), (False, (3000, 9000))]
)
def test_search_prunes_most_leaves(same_label, window):
    rng = np.random.default_rng(2)
    points = rng.integers(-200, 200, (20_000, 3))
    labels = rng.integers(4, size=20_000)
    order = sort_tile_recursive_order(labels, points, 16)
    tree = PackedRTree(order, labels[order], points[order], 16)
    score_bounds = (np.full(50, bound) for bound in window)
    actual = tree.search(
        SearchBatch(points[:50], np.arange(50), labels[:50], *score_bounds),
        10,
        same_label,
    )
    for anchor, scores in enumerate(points[:50] @ points.T):
        is_eligible = ((labels == labels[anchor]) == same_label) & (
            scores.clip(*window) == scores
        )
        ranked = [
            i
            for i in np.argsort(-scores, kind="stable")
            if is_eligible[i] and i != anchor
        ]
        assert actual.ids[anchor].tolist() == ranked[:10]
    assert tree.scanned < 50 * (20_000 / 16) * (0.02 if same_label else 0.35)
