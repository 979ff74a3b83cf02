"""Tests for the aggregations and gradients computed in each word vector training epoch."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import get_shuffle_columns, collect_sorted_tuples
from trainyard.execution import create_local_df
from trainyard.models import word_vectors


def test_vector_sum_avoids_object_hash_aggregate(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS word_id", "array(float(id), 1F) AS v", "id AS part"
    )
    sums = df.groupBy("word_id").agg(word_vectors.vector_sum("v", 2, "part / 2"))
    assert collect_sorted_tuples(sums) == [(0, [2, 1]), (1, [5, 2])]
    assert (
        "ObjectHashAggregate"
        not in sums._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("pairs", [0, 3000])
def test_vectorized_gradients_match_per_pair_loop(pairs):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 50))
    weights = rng.random(pairs)
    target_ids = rng.zipf(1.5, pairs) % 300
    context_ids = rng.integers(300, size=pairs)
    expected = np.zeros_like(vectors)
    for row, context_vector, weight in zip(target_ids, vectors[context_ids], weights):
        expected[row] += (
            weight * context_vector * 5 / (5 + np.exp(vectors[row] @ context_vector))
        )
    actual = word_vectors._sparse_pair_gradients(
        vectors, target_ids, context_ids, weights
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)


@pytest.mark.parametrize("pairs", [0, 1, 50_000, 1_000_000])
def test_dense_gradients_for_frequent_words_match_sparse_gradients(pairs):
    rng = np.random.default_rng(0)
    left, right = np.unique(rng.zipf(1.3, (pairs, 2)) % 1500 + [0, 1500], axis=0).T
    vectors = rng.normal(size=(3000, 8))
    weights = rng.random(len(left))
    directions = (left, right), (right, left)
    expected = sum(
        word_vectors._sparse_pair_gradients(vectors, *indices, weights)
        for indices in directions
    )
    actual = word_vectors._positive_pair_gradients(vectors, left, right, weights)
    np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_cooccurrence_weights_have_one_row_per_unordered_pair(spark):
    ids, expected = [0, 1, 0, -1, 2, 2, 1], Counter()
    for i, word_id in enumerate(ids):
        for j, context_id in enumerate(ids):
            if 0 < abs(i - j) <= 3 and min(word_id, context_id) >= 0:
                expected[word_id, context_id] += 4 - abs(i - j)
    weights = word_vectors._cooccurrence_weights(
        create_local_df(spark, [(ids,)], "word_ids array<int>"), 3
    )
    assert weights.count() == len({frozenset(pair) for pair in expected})
    assert collect_sorted_tuples(word_vectors._symmetrize_pairs(weights)) == sorted(
        (*k, n) for k, n in expected.items()
    )


def test_epoch_does_not_shuffle_word_pairs(spark):
    corpus = spark.range(30).selectExpr(
        "id", "split('one two three four five', ' ') AS words"
    )
    skip_gram = word_vectors.SkipGram(corpus, "id", col("words"), words_per_block=2)
    vector_keys = skip_gram.vocabulary.selectExpr(
        "word_id", "explode(array(false, true)) AS is_context"
    )
    with skip_gram.resident_tiles():
        gradients = skip_gram.slopes(
            word_vectors.init_random_vectors(vector_keys, 4, seed=0), 0, dimensions=4
        )
        shuffle_columns = get_shuffle_columns(gradients)
        assert len(shuffle_columns) == 2 and not any(
            "pairs" in columns for columns in shuffle_columns
        )
        assert gradients.count() == 10
    assert not skip_gram._tiles.is_cached
