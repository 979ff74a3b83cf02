"""Tests for jobs that use a saved model or a persisted index. All inputs are synthetic."""

import numpy as np
import pytest

from trainyard.functions.chunks import chunk_text
from trainyard.models.classifiers import TrainingSet, with_score
from trainyard.models.recommender import RatingModel
from trainyard.models.shortlists import TopKRecommender
from trainyard.models.softmax import SoftmaxLayer
from trainyard.plans.encyclopedia.tagging import tag_texts
from trainyard.plans.encyclopedia.topics import fit_topic_model, topic_terms
from trainyard.plans.images.preparation import class_folder_name
from trainyard.streaming.passages import keep_index_current


def test_top_k_excludes_seen_movies_and_breaks_ties_by_id(spark):
    schema = "{0}_id long, {0}_bias double, {0}_factors array<float>"
    users = [(1, 0.0, [1.0]), (2, 0.5, [-1.0]), (1 << 40, 9.0, [0.0])]
    movies = [(10, 3.0, [1.0]), (11, 4.0, [0.0]), (12, 2.0, [-1.0]), (13, 4.0, [0.5])]
    model = RatingModel(
        spark.createDataFrame(users, schema.format("user")),
        spark.createDataFrame(movies, schema.format("movie")),
    )
    seen = [(1, 13), (1, 99), (2, 10), (2, 11), (2, 13)]
    seen = spark.createDataFrame(seen, "user_id long, movie_id long")
    recommendations = TopKRecommender(2, block_movies=1, band_users=1).best_unseen(
        model, seen
    )
    assert sorted(map(tuple, recommendations.rows.collect())) == [
        (1, 10, 4.0, 1),
        (1, 11, 4.0, 2),
        (2, 12, 3.5, 1),
        (1 << 40, 10, 5.0, 1),
        (1 << 40, 11, 5.0, 2),
    ]


def test_saved_topic_model_tags_new_texts(spark, tmp_path):
    examples = spark.createDataFrame(
        [(10, "Cat, dog"), (11, "Oak fern")], "topic int, text string"
    )
    fit_topic_model(examples, topic_terms("text")).save(f"{tmp_path}/model")
    texts = spark.createDataFrame(
        [(1, "a DOG"), (2, "fern")], "page_id long, clean_text string"
    )
    texts.write.parquet(f"{tmp_path}/texts")
    tags = tag_texts(spark, f"{tmp_path}/model", f"{tmp_path}/texts", top=1).collect()
    assert {row.page_id: row.topic_name for row in tags} == {1: "Animal", 2: "Plant"}


def test_character_ngrams_handle_long_and_short_texts(spark):
    texts = spark.createDataFrame([("x" * 2000 + "hello",), ("Bad",)], "text string")
    long_row, short_row = texts.select(
        topic_terms("text", by_characters=True)
    ).collect()
    assert "hello" in long_row[0] and short_row[0] == ["bad"]


@pytest.mark.parametrize("classes", [["a"], ["a", "b"]])
def test_saved_softmax_layer_preserves_class_labels(spark, tmp_path, classes):
    rows = [(name, [float(index)]) for index, name in enumerate(classes)] * 3
    examples = spark.createDataFrame(rows, "label string, features array<double>")
    SoftmaxLayer.fit(examples, iterations=5).save(spark, str(tmp_path))
    for row in SoftmaxLayer.load(spark, str(tmp_path)).classify(examples).collect():
        assert row.top_labels[0] == row.label and sum(
            row.probabilities
        ) == pytest.approx(1)


def test_network_scores_are_finite_for_extreme_feature_values(spark):
    rows = [(i, [(-1) ** i * 1.7e308, float(i)], i % 2) for i in range(20)]
    examples = spark.createDataFrame(rows, "id long, features array<double>, label int")
    model = TrainingSet(examples, "id", 2).fit_network(hidden=[2], iterations=3)
    assert np.isfinite(
        [row.score for row in with_score(examples, model).collect()]
    ).all()


def test_long_class_names_are_truncated_to_unique_folder_names(spark):
    rows = [("cats", 0), ("x" * 70 + "a", 1), ("x" * 70 + "b", 2)]
    folders = spark.createDataFrame(rows, "label string, class_id int").select(
        class_folder_name()
    )
    assert [row[0] for row in folders.collect()] == [
        "cats",
        "x" * 58 + "~1",
        "x" * 58 + "~2",
    ]


def test_chunks_overlap_on_word_boundaries(spark):
    texts = spark.createDataFrame([("aa bb cc dd eeeeeee f",)], "text string")
    assert texts.select(chunk_text("text", 9, 4)).first()[0] == [
        "aa bb cc",
        "cc dd",
        "eeeeeee",
        "f",
    ]


def test_passage_index_resumes_without_duplicates(spark, tmp_path):
    source = f"{tmp_path}/documents.parquet"
    for batch in ([(1, "aa bb cc dd"), (2, None)], [(3, "12")]):
        spark.createDataFrame(batch, "doc_id long, text string").write.parquet(
            source, "append"
        )
        index = keep_index_current(
            spark, source, f"{tmp_path}/output", chunk_size=9, overlap=4
        )
    passages = sorted(row[:3] for row in index.collect())
    assert passages == [(1, 0, "aa bb cc"), (1, 1, "cc dd"), (3, 0, "12")]
