"""Tests for model quality on held-out data, using sample tables large enough to train on."""

import math
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force import get_ratings_with_split_flags, count_word_topics
from tests.support import (
    Tables,
    auc,
    distance_matrix,
    parametrize_queries,
    group_rows,
    index_rows,
    query,
    get_sample_dir,
    trustworthiness,
)
from trainyard.plans.encyclopedia import tagging, topics, words
from trainyard.plans.fraud import training
from trainyard.plans.images import classifying, features, transfer
from trainyard.plans.ratings import recommending
from trainyard.plans.reviews import sentiment
from trainyard.statements import read_statements

LARGE_SCALE = "sf0.1"


@pytest.fixture(scope="module")
def large_tables():
    return Tables(get_sample_dir(LARGE_SCALE))


def held_out(rows):
    return [row for row in rows if row["split"] == "test"]


@query(training.fraud_model_train, LARGE_SCALE)
def test_fraud_model_auc(rows):
    assert auc(held_out(rows), "is_fraud", "score") > 0.9


@query(training.tabular_model_comparison, LARGE_SCALE)
def test_tabular_models_auc(rows):
    assert len(rows) == 4 and all(row["auc"] > 0.8 for row in rows)


@parametrize_queries(
    sentiment.review_char_sentiment_train,
    sentiment.review_word_sentiment_train,
    scale=LARGE_SCALE,
)
def test_sentiment_model_auc(name, rows):
    assert auc(held_out(rows), "label", "probability") > 0.83, name


@parametrize_queries(
    topics.topic_classifier_train, topics.topic_char_classifier_train, scale=LARGE_SCALE
)
def test_topic_classifier_top1_accuracy(name, rows):
    top_predictions = group_rows(held_out(rows), "place")[1]
    assert (
        fmean(row["topic"] == row["predicted_topic"] for row in top_predictions) > 0.75
    ), name


@query(tagging.topic_saved_model_score, LARGE_SCALE)
def test_saved_topic_model_accuracy_on_full_articles(rows, large_tables):
    pages = index_rows(large_tables.rows("wiki_pages"), "page_id")
    pairs = [
        (pages[r["page_id"]]["topic"], r["predicted_topic"])
        for r in group_rows(rows, "place")[1]
    ]
    assert (
        len(rows) == 3 * len(pairs)
        and fmean(label == pred for label, pred in pairs if label) > 0.7
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_topic_specific_words(tables):
    """Return the frequent words that occur mostly in one topic, and the topic of each."""
    counts = count_word_topics(tables)
    topic_words = [
        word for word, c in counts.items() if max(c.values()) >= 0.8 * c.total() >= 40
    ]
    return topic_words, np.array(
        [counts[word].most_common(1)[0][0] for word in topic_words]
    )


def compute_topic_separation(vectors, tables):
    """Return the mean within-topic cosine similarity minus the mean cross-topic similarity."""
    topic_words, labels = get_topic_specific_words(tables)
    unit_vectors = normalize_vectors(np.array([vectors[word] for word in topic_words]))
    cosines = unit_vectors @ unit_vectors.T
    same_topic = labels[:, None] == labels
    return cosines[np.triu(same_topic, 1)].mean() - cosines[~same_topic].mean()


@query(words.wiki_word_vectors_train, LARGE_SCALE)
def test_same_topic_words_have_similar_vectors(rows, large_tables):
    assert (
        compute_topic_separation(
            {row["word"]: row["vector"] for row in rows}, large_tables
        )
        > 0.05
    )


@query(words.wiki_word_vectors_train, LARGE_SCALE)
def test_word_projection_preserves_neighbours(spark, result, rows, large_tables):
    coords = {
        row.word: (row.x, row.y)
        for row in words.project_words_2d(spark.createDataFrame(result)).collect()
    }
    vectors = np.array([row["vector"] for row in rows])
    layout = [coords[row["word"]] for row in rows]
    # The threshold is low because most vectors are noise: PCA scores 0.62, exact t-SNE about 0.76.
    assert trustworthiness(vectors, np.array(layout)) > 0.67
    topic_words, labels = get_topic_specific_words(large_tables)
    nearest = distance_matrix(np.array([coords[word] for word in topic_words])).argmin(
        axis=1
    )
    assert (labels[nearest] == labels).mean() > 0.6


@query(words.wiki_subword_vectors_train, LARGE_SCALE)
def test_subword_vectors_separate_topics_and_generalize_to_oov_words(
    rows, large_tables
):
    in_vocab, vectors = (
        np.array([row[name] for row in rows]) for name in ("in_vocabulary", "vector")
    )
    centred = normalize_vectors(vectors - vectors[in_vocab].mean(axis=0))
    assert (
        compute_topic_separation(
            {row["word"]: v for row, v in zip(rows, centred)}, large_tables
        )
        > 0.15
    )
    stem_ids = np.unique([row["word"][:6] for row in rows], return_inverse=True)[1]
    vocab_idx, oov_idx = np.nonzero(stem_ids[in_vocab, None] == stem_ids[~in_vocab])
    same_stem_cosine = (
        (centred[in_vocab][vocab_idx] * centred[~in_vocab][oov_idx]).sum(axis=1).mean()
    )
    assert (
        same_stem_cosine
        > centred[in_vocab].mean(axis=0) @ centred[~in_vocab].mean(axis=0) + 0.2
    )


def mean_rating_by_movie(ratings):
    return {
        movie_id: fmean(r["rating"] for r in movie_ratings)
        for movie_id, movie_ratings in group_rows(ratings, "movie_id").items()
    }


@query(recommending.recommend_top_movies, LARGE_SCALE)
def test_recommended_movies_are_rated_above_average(rows, large_tables):
    train = [
        rating
        for rating in get_ratings_with_split_flags(large_tables)
        if not rating["held_out"]
    ]
    means = mean_rating_by_movie(train)
    assert (
        fmean(means[row["movie_id"]] for row in rows)
        > fmean(r["rating"] for r in train) + 0.3
    )


@query(recommending.recommend_new_users, LARGE_SCALE)
def test_new_user_predictions_beat_movie_mean_baseline(rows, large_tables):
    means = mean_rating_by_movie(
        rating
        for rating in get_ratings_with_split_flags(large_tables)
        if not rating["is_new"]
    )
    actual = [row["actual"] for row in rows]
    error = math.dist(actual, [row["prediction"] for row in rows])
    assert error < 0.9 * math.dist(actual, [means[row["movie_id"]] for row in rows])


@query(recommending.recommender_train_predict, LARGE_SCALE)
def test_recommender_beats_constant_baseline(rows):
    actual = [row["actual"] for row in rows]
    error = math.dist(actual, [row["prediction"] for row in rows])
    assert error < 0.93 * math.dist(actual, [fmean(actual)] * len(rows))


@query(classifying.image_classifiers_train, LARGE_SCALE)
def test_image_classifier_accuracy(rows):
    for predictions in group_rows(held_out(rows), "model").values():
        assert fmean(row["label"] == row["prediction"] for row in predictions) > 0.8


@query(transfer.image_transfer_leaderboard, LARGE_SCALE)
def test_transfer_learning_accuracy(rows):
    assert all(row["final_layer"] > 0.8 and row["hidden_layer"] > 0.75 for row in rows)


@query(features.image_tsne_layout, LARGE_SCALE)
def test_image_tsne_layout_preserves_neighbours(rows, large_tables):
    images = large_tables.sql(read_statements()["image_sample_features"]).to_pylist()
    by_path = index_rows(images, "file_path")
    vectors = np.array([by_path[row["file_path"]]["features"] for row in rows])
    assert (
        trustworthiness(vectors, np.array([[row["x"], row["y"]] for row in rows]))
        > 0.93
    )
