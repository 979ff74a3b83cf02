"""Operator tests against hand-computed results. The chat turns are synthetic."""

import math

import pyarrow as pa
import pytest

from tests.support import collect_sorted_tuples
from trainyard.execution import create_local_df
from trainyard.operators import metrics
from trainyard.operators.affinities import kl_divergence
from trainyard.operators.conversations import truncate_at_exit, get_latest_replies
from trainyard.operators.matrices import evaluate_elementwise, center_and_scale
from trainyard.operators.profiles import class_distribution, describe_texts
from trainyard.operators.tsne import interpolate_from_landmarks
from trainyard.sources.datasets import CONVERSATIONS

TURNS = [
    (1, 0, "user", "hello"),
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "say bye to leave"),
    (1, 2, "user", "GoodBYE"),
    (1, 3, "assistant", "too late"),
    (1, 4, "assistant", None),
    (2, 0, "user", "a mosquito"),
]


def test_truncates_conversation_before_first_user_exit_word(spark):
    assert collect_sorted_tuples(
        truncate_at_exit(create_local_df(spark, TURNS, CONVERSATIONS.schema))
    ) == [
        (1, 0, 0, "user", "hello"),
        (1, 1, 1, "assistant", "say bye to leave"),
    ]


def test_latest_reply_is_last_complete_reply_or_empty(spark):
    replies_df = get_latest_replies(create_local_df(spark, TURNS, CONVERSATIONS.schema))
    assert collect_sorted_tuples(replies_df) == [(1, 3, "too late"), (2, None, "")]


def test_class_distribution_excludes_null_labels(spark):
    labels_df = create_local_df(spark, zip([0, 0, 0, 1, None]), "label int")
    assert collect_sorted_tuples(class_distribution(labels_df, "label")) == [
        (0, 3, 0.75),
        (1, 1, 0.25),
    ]


def test_score_equal_to_threshold_is_predicted_negative(spark):
    scored_df = create_local_df(
        spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, score double"
    )
    sweep_df = metrics.threshold_sweep(scored_df, "label", "score", [0.2, 0.5])
    assert collect_sorted_tuples(
        sweep_df["threshold", "tp", "fp", "fn", "tn", "precision", "recall"]
    ) == [
        (0.2, 2, 1, 0, 1, 2 / 3, 1),
        (0.5, 1, 0, 1, 2, 1, 0.5),
    ]


def test_confusion_matrix_includes_zero_count_cells(spark):
    predictions_df = create_local_df(
        spark, ["aa", "aa", "aa", "ab"], "label string, guess string"
    )
    assert collect_sorted_tuples(
        metrics.confusion_matrix(predictions_df, "label", "guess", "ab")
    ) == [
        ("a", "a", 3, 0.75),
        ("a", "b", 1, 0.25),
        ("b", "a", 0, None),
        ("b", "b", 0, None),
    ]


def test_multiclass_report_breaks_top_k_ties_by_lowest_class_id(spark):
    log_probs = list(map(math.log, [0.5, 0.25, 0.25]))
    scored_df = create_local_df(
        spark, [(n, log_probs) for n in (0, 0, 1, 2)], "label int, p array<double>"
    )
    expected_loss = pytest.approx(1.5 * math.log(2))
    assert collect_sorted_tuples(
        metrics.multiclass_report(scored_df, "label", "p", [1, 2])
    ) == [
        (1, 4, 0.5, 0.5, expected_loss),
        (2, 4, 0.375, 0.75, expected_loss),
    ]


def test_describe_texts_breaks_mode_ties_by_smallest_value(spark):
    titles_df = create_local_df(spark, zip([*"bbaac", None]), "title string")
    assert collect_sorted_tuples(describe_texts(titles_df, ["title"])) == [
        ("title", 5, 3, "a", 2)
    ]


def test_center_and_scale_divides_by_max_signed_value(spark):
    vectors_df = create_local_df(
        spark, zip([[0, 1], [6, 1], [6, 1]]), "vector array<double>"
    )
    assert collect_sorted_tuples(center_and_scale(vectors_df)) == [
        ([-2, 0],),
        ([1, 0],),
        ([1, 0],),
    ]


def test_evaluates_formulas_elementwise(spark):
    input_df = create_local_df(
        spark, [(7, [1, 2], [3, 0])], "id int, a array<double>, b array<double>"
    )
    result_df = evaluate_elementwise(
        input_df, "id", "ab", {"product": "a * b", "power": "pow(a, b)"}
    )
    assert collect_sorted_tuples(result_df) == [(7, 0, 3, 1), (7, 1, 0, 1)]


def test_interpolates_points_from_nearest_landmarks(spark):
    landmarks = pa.table(
        {"vector": [[0.0], [2.0], [4.0]], "x": [0.0, 1.0, 5.0], "y": [2.0, 0.0, 8.0]}
    )
    points_df = create_local_df(
        spark, enumerate([[2], [9]]), "id int, vector array<double>"
    )
    assert collect_sorted_tuples(
        interpolate_from_landmarks(points_df, landmarks, k=2)["id", "x", "y"]
    ) == [(0, 0.5, 1), (1, 3, 4)]


def test_kl_divergence_of_three_collinear_points(spark):
    # The kernel values are 1/2, 1/2 and 1/5, so the connected pair has q = 0.5 / 2.4 in each direction.
    layout_df = create_local_df(
        spark, [(n, n, 0) for n in range(3)], "id int, x double, y double"
    )
    edges_df = create_local_df(
        spark, [(0, 1, 0.5), (1, 0, 0.5), (0, 2, 0)], "src int, dst int, p double"
    )
    assert collect_sorted_tuples(kl_divergence(edges_df, layout_df)) == [
        (2, pytest.approx(math.log(2.4)))
    ]
