"""Unit tests for DataFrame operators on small, handcrafted inputs."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.sentences import (
    assert_deleted,
    assert_inserted,
    assert_replaced,
    assert_swapped,
)
from tests.support import collect_sorted_tuples
from trainyard.execution import collect_bounded, create_local_df, lookup_table
from trainyard.operators import metrics, series_augment
from trainyard.operators.conversations import build_prompt_histories
from trainyard.operators.interactions import build_sparse_vectors
from trainyard.operators.joins import RowPool, lookup_join
from trainyard.operators.profiles import describe_numbers, label_impurity
from trainyard.operators.series import DailySeries
from trainyard.operators.text_augment import SentenceAugmenter, synsets_from_pairs
from trainyard.operators.vocabulary import build_vocabulary, encode_words


def test_binary_report_per_group(spark):
    scores = {
        "hard": [0, 1, 0, 1, 1],
        "p": [0.2, 0.7, 0.4, 0.3, 0.2],
        "q": [0.2, 0.7, 0.4, 0.3, 0.3],
    }
    rows = [
        (m, label, s) for m in scores for label, s in zip([0, 1, 0, 0, 1], scores[m])
    ]
    examples = create_local_df(
        spark, [*rows, ("lone", 0, 0.5)], "m string, label int, score double"
    )
    report = {
        row.m: row
        for row in metrics.binary_report(examples, "label", "score", ["m"]).collect()
    }
    assert report["hard"][1:10] == pytest.approx((5, 2, 1, 0, 2, 0.8, 2 / 3, 1, 0.8))
    assert report["p"][-2:] == pytest.approx((0.5833333333, 0.6113513951))
    assert report["q"][-2:] == pytest.approx((0.75, 0.5302583735))
    assert report["lone"][6:11] == (1, 0, 0, 0, None)


def test_rating_errors_round_half_to_even_and_mask_zeros(spark):
    predictions = create_local_df(
        spark, [(2.5, 2), (3.5, 4), (3, 0)], "prediction double, actual double"
    )
    expected = (3, math.sqrt(9.5 / 3), math.sqrt(3), 2, 0.5)
    assert metrics.rating_errors(predictions).first() == pytest.approx(expected)


def test_masked_loss_ignores_padding(spark):
    tokens = create_local_df(
        spark, [(1, -9), (5, -1), (6, -2)], "target int, log_p double"
    )
    assert metrics.masked_loss(tokens, "target", "log_p", padding=1).first() == (2, 1.5)


def test_multiclass_label_impurity(spark):
    labels = create_local_df(
        spark, [("a", c) for c in "xxyz"] + [("b", "x")], "g string, label string"
    )
    actual = collect_sorted_tuples(
        label_impurity(labels, "label", ["g"]).select("g", "gini", "entropy")
    )
    assert actual == [("a", 0.625, 1.5), ("b", 0, 0)]


def test_describe_numbers_computes_statistics_over_finite_values(spark):
    values = create_local_df(spark, [(1,), (3,), (math.nan,), (None,)], "v double")
    assert collect_sorted_tuples(describe_numbers(values, ["v"])) == [
        ("v", 3, 1, 3, 2, math.sqrt(2), [1, 1, 3])
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 classes"):
        collect_bounded(spark.range(3), 2, "classes")


def test_lookup_join_uses_skew_join_above_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = session.range(0, 30_000, 1, 4).selectExpr(
        "xxhash64(id) AS v", "least(id, 9000) AS k"
    )
    joined = lookup_join(facts, lookup_table(facts.groupBy("k").count()), "k")
    assert len(joined.collect()) == 30_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_empty_row_pool_attaches_nulls(spark):
    pool = RowPool(spark.range(0).toDF("place"), ["place"])
    assert collect_sorted_tuples(pool.attach(spark.range(1), col("id"))) == [(0, None)]


def test_paginated_sparse_vectors_contain_all_ratings_in_order(spark):
    ratings = spark.range(5).selectExpr(
        "id", "7 AS user", "10 - id AS movie", "double(id) AS rating"
    )
    assert collect_sorted_tuples(
        build_sparse_vectors(ratings, "user", "movie", "id", page_size=3)
    ) == [
        (7, 0, 3, [6, 7, 8], [4, 3, 2]),
        (7, 1, 2, [9, 10], [1, 0]),
    ]


def test_lags_optionally_keep_last_window(spark):
    days = spark.range(4).selectExpr(
        "'a' AS key", "'train' AS split", "date_from_unix_date(id) AS d", "id"
    )
    lags = (
        DailySeries("key", "d").lags("id", 2, keep_last) for keep_last in (False, True)
    )
    assert collect_sorted_tuples(days.select("id", *lags))[1:] == [
        (1, None, None),
        (2, [0, 1], [0, 1]),
        (3, None, [1, 2]),
    ]


def test_vocabulary_without_size_limit_keeps_all_frequent_words(spark):
    texts = create_local_df(
        spark, [(list("cbcabc"),), (list("ad"),)], "words array<string>"
    )
    vocabulary = build_vocabulary(texts, "words", min_count=2, first_id=0)
    assert collect_sorted_tuples(vocabulary) == [("a", 1, 2), ("b", 2, 2), ("c", 0, 3)]


@pytest.mark.parametrize("broadcast_words", [2, 1])
def test_encode_words_gives_same_result_with_broadcast_and_join(spark, broadcast_words):
    texts = create_local_df(
        spark, enumerate([list("bxa"), [], None, ["x"]]), "id int, w array<string>"
    )
    vocabulary = create_local_df(
        spark, [("a", 1), ("b", 2)], "word string, word_id int"
    )
    for unknown_id, expected in {
        None: [[2, 1], [], [], []],
        9: [[2, 9, 1], [], [], [9]],
    }.items():
        encoded = encode_words(
            texts, "id", "w", vocabulary, unknown_id, broadcast_words
        )
        assert collect_sorted_tuples(encoded) == list(enumerate(expected))


def test_sentence_variants_match_augmentation_method_and_do_not_replace_stop_words(
    spark,
):
    pairs = [("big", "large"), ("big", "grown"), ("cat", "puss"), ("the", "that")]
    synonyms = {
        w: {o for pair in pairs if w in pair for o in pair} - {w}
        for p in pairs
        for w in p
    }
    texts = ["the big cat " * 8, "alone", "the dog", "big"]
    sentences = create_local_df(
        spark, enumerate(map(str.split, texts)), "id int, words array<string>"
    )
    synsets = synsets_from_pairs(
        create_local_df(spark, pairs, "word string, synonym string")
    )
    variants = (
        SentenceAugmenter("id", synsets, ["the"])
        .variants(sentences, count=39)
        .collect()
    )

    assert sorted((v.id, v.variant_no) for v in variants) == [
        (i, n + 1) for i in range(4) for n in range(39)
    ]
    assert set(Counter((v.id, v.method) for v in variants).values()) == {9, 10}
    checks = {
        "swap": assert_swapped,
        "delete": assert_deleted,
        "insert": lambda *pair: assert_inserted(*pair, synonyms),
        "replace": lambda *pair: assert_replaced(*pair, synonyms | {"the": set()}),
    }
    for row in variants:
        checks[row.method](texts[row.id].split(), row.variant.split(" "))
    for method in ("replace", "insert"):
        assert {
            v.variant.split()[0] for v in variants if (v.id, v.method) == (3, method)
        } == synonyms["big"]


def test_insertion_scales_roughly_linearly_with_sentence_length(spark):
    synsets = spark.range(4000).selectExpr(
        "id DIV 2 AS synset", "concat('w', id) AS word"
    )
    augmenter = SentenceAugmenter("id", synsets)

    def time_insertion(length):
        words = [f"w{n % 8000}" for n in range(length)]
        augmented = augmenter.vary(
            create_local_df(spark, [(0, words)], "id int, words array<string>"),
            "insert",
        )
        start_time = time.perf_counter()
        variant = augmented.collect()[0].variant.split(" ")
        elapsed = time.perf_counter() - start_time
        remaining = iter(variant)
        assert (
            all(word in remaining for word in words)
            and 1.09 * length < len(variant) <= 1.1 * length
        )
        return elapsed

    # A quadratic algorithm would take 64x as long on 8x the input.
    assert 20 * time_insertion(4000) > time_insertion(32_000)


def test_time_warp_interpolates_across_slices_even_at_extreme_speeds(
    spark, monkeypatch
):
    monkeypatch.setattr(series_augment, "_SLICE_SAMPLES", 4)
    rows = [
        (n, pos, n, math.sin(pos))
        for n in (1, 2, 4, 5, 60, 61, 200)
        for pos in range(n)
    ]
    samples = create_local_df(spark, rows, "series_id long, pos int, n long, x double")
    warped = series_augment.time_warp(samples, sigma=3.0, axes=["x"]).toPandas()
    assert sorted(warped[samples.columns].itertuples(index=False)) == rows
    for n, series in warped.sort_values("pos").groupby("n"):
        assert series.time_x.is_monotonic_increasing and series.time_x.max() == n - 1
        expected = np.interp(series.pos, series.time_x, series.x)
        np.testing.assert_allclose(series.new_x, expected, atol=1e-9)


def test_prompt_histories_for_long_conversation_are_built_in_blocks(spark):
    # The chat turns are synthetic test data.
    log = [(1, n, "assistant" if n % 3 else "user", f"line {n}") for n in range(100)]
    turns = create_local_df(
        spark, log[::-1] + log, "conv_id long, turn long, role string, text string"
    )
    prompts = build_prompt_histories(turns, [("system", "hi")])
    plan = prompts._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[conv_id#\w+\]", plan)
    assert sorted(
        (r.message_no, list(map(tuple, r.messages))) for r in prompts.collect()
    ) == [
        (n, [("system", "hi"), *(row[2:] for row in log[: n + 1])])
        for n in range(0, 100, 3)
    ]
