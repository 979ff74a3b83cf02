"""Tests that models learn a synthetic signal, generalize to held-out rows and reload correctly."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import evaluate, collect_sorted_tuples
from trainyard.execution import create_local_df
from trainyard.models.checkpoints import Checkpoint, CheckpointStore
from trainyard.models.classifiers import (
    Boosting,
    TrainingSet,
    with_class_weights,
    with_predicted_class,
    with_score,
)
from trainyard.models.inference import batch_infer
from trainyard.models.logistic import resume_training
from trainyard.models.masked_language import MaskedLanguageModel, unigram_loss
from trainyard.models.probe import ProbeTrainingConfig, fit_probe
from trainyard.models.recommender import RatingModel
from trainyard.models.subword_vectors import SubwordConfig, SubwordModel
from trainyard.models.text import TextClassifier, with_term_vector
from trainyard.models.word_vectors import SkipGram, fit_word_vectors
from trainyard.operators.masking import MaskingConfig
from trainyard.operators.metrics import rmse


@pytest.fixture(scope="module")
def blobs(spark):
    """Return train and test DataFrames sampled from three Gaussian clusters, one per class."""
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    features = 4 * np.eye(3)[labels] + rng.normal(size=(600, 3))
    rows = list(zip(range(600), features.tolist(), labels.tolist()))
    schema = "id int, features array<double>, label int"
    return [
        create_local_df(spark, split, schema).coalesce(2)
        for split in (rows[:450], rows[450:])
    ]


@pytest.mark.parametrize(
    "fit",
    [
        pytest.param(
            lambda training_set: training_set.fit_forest(trees=10, depth=3), id="forest"
        ),
        pytest.param(
            lambda training_set: training_set.fit_boosted_multiclass(Boosting(2, 2)),
            id="boosted",
        ),
        pytest.param(
            lambda training_set: training_set.fit_network([6], iterations=10),
            id="network",
        ),
    ],
)
def test_classifiers_separate_classes(blobs, fit):
    train_df, test_df = blobs
    predictions_df = with_predicted_class(
        test_df, fit(TrainingSet(train_df, "id", width=3, classes=3))
    )
    assert predictions_df.selectExpr("avg(int(label = prediction))").first()[0] > 0.9


def test_model_is_independent_of_input_partitioning(blobs):
    train_df, test_df = blobs
    forests = (
        TrainingSet(df, "id", 3, 3).fit_forest(3, 2)
        for df in (train_df, train_df.repartition(5))
    )
    first, second = (
        collect_sorted_tuples(with_score(test_df, forest)) for forest in forests
    )
    assert first == second


def test_boosting_does_not_stop_early_when_loss_decreases_slowly(blobs):
    train_df = blobs[0].withColumn("label", expr("int(label = 0)"))
    config = Boosting(trees=5, depth=1, learning_rate=0.001)
    assert TrainingSet(train_df, "id", 3).fit_boosted(config).getNumTrees == 5


def test_node_caching_does_not_change_scores(blobs):
    training_set = TrainingSet(blobs[0], "id", 3)
    models = (
        training_set.fit_boosted_regressor(Boosting(2, 5, cache_nodes=enabled))
        for enabled in (False, True)
    )
    uncached, cached = (
        collect_sorted_tuples(with_score(blobs[1], model)) for model in models
    )
    assert uncached == cached


def test_empty_training_set_yields_constant_model(blobs):
    model = TrainingSet(blobs[0].limit(0), "id", 3).fit_boosted(
        Boosting(trees=1), balance=True
    )
    assert with_score(blobs[1], model).select("score").distinct().count() == 1


@pytest.mark.parametrize(
    "labels, weights",
    [([0, 1], [1, 1]), ([0, 0, 0, 1], [2 / 3] * 3 + [2]), ([1, 1], [0.5, 0.5])],
)
def test_class_weights_are_balanced_on_tiny_tables(spark, labels, weights):
    weighted_df = with_class_weights(create_local_df(spark, zip(labels), "label int"))
    assert collect_sorted_tuples(weighted_df) == list(zip(labels, weights))


def test_probe_layers_apply_to_raw_features(blobs):
    layer = fit_probe(blobs[0], 3, ProbeTrainingConfig(epochs=2))[-1]
    _, features, labels = zip(*blobs[1].collect())
    assert ((features @ layer[:-1] + layer[-1]).argmax(axis=1) == labels).mean() > 0.95


@pytest.fixture(scope="module")
def texts(spark):
    """Return tokenized documents in which every word is prefixed with the document's label."""
    rng = np.random.default_rng(0)
    rows = [
        (n, n % 2, [f"{n % 2}-{word}" for word in rng.integers(15, size=20)])
        for n in range(400)
    ]
    return create_local_df(
        spark, rows, "id int, label int, words array<string>"
    ).coalesce(1)


@pytest.mark.parametrize(
    "fit", [TextClassifier.fit_logistic, TextClassifier.fit_naive_bayes]
)
def test_reloaded_text_classifier_matches_original(spark, texts, tmp_path, fit):
    examples_df = with_term_vector(texts, col("words"), buckets=256)
    model = fit(examples_df.filter("id >= 20"))
    model.save(str(tmp_path))
    original, reloaded = (
        collect_sorted_tuples(
            classifier.with_probabilities(examples_df.filter("id < 20"))
        )
        for classifier in (model, TextClassifier.load(spark, str(tmp_path)))
    )
    assert original == reloaded and all(
        probs[label] > 0.9 for _, label, _, probs in original
    )


@pytest.mark.parametrize("per_block", [30, 24])
def test_cooccurring_words_have_similar_vectors(texts, per_block):
    vectors_df = fit_word_vectors(
        texts, "id", col("words"), 8, epochs=3, words_per_block=per_block
    )
    words, _, vectors = zip(*vectors_df.collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (unit_vectors @ unit_vectors.T - 2 * np.eye(30)).argmax(axis=1)
    assert all(
        word[0] == words[neighbour][0] for word, neighbour in zip(words, nearest)
    )


def test_word_vectors_are_unchanged_when_vocabulary_is_sharded(texts):
    unsharded, sharded = (
        sorted(
            fit_word_vectors(texts, "id", col("words"), 8, 5, 5, 2, max_words).collect()
        )
        for max_words in (30, 7)
    )
    assert len(unsharded) == 30 and [row[:2] for row in unsharded] == [
        row[:2] for row in sharded
    ]
    np.testing.assert_allclose(
        [r.vector for r in unsharded], [r.vector for r in sharded], atol=1e-5
    )


def test_reloaded_subword_model_embeds_any_word_as_mean_of_subwords(
    spark, texts, tmp_path
):
    config = SubwordConfig(shortest=3, longest=4, dimensions=8)
    SubwordModel.fit(SkipGram(texts, "id", col("words")), config, epochs=2).save(
        str(tmp_path)
    )
    model = SubwordModel.load(spark, str(tmp_path))
    words_df = create_local_df(
        spark, zip(["0-1", "1-1", "0-x", "xyz", "xyz", "", None]), "word string"
    )
    rows = model.embed(words_df).collect()
    embeddings = {row.word: np.array(row.vector) for row in rows}
    assert len(rows) == 7 and {row.word for row in rows if row.in_vocabulary} == {
        "0-1",
        "1-1",
    }
    assert all(embeddings[word].tolist() == [0] * 8 for word in ("xyz", "", None))
    assert embeddings["0-x"] @ embeddings["0-1"] > embeddings["0-x"] @ embeddings["1-1"]

    # '<0-1>' has six subwords: three 3-grams, two 4-grams and the whole word.
    (subword_ids,) = (
        model.vocabulary.filter("word = '0-1'")
        .select(model.spelling.piece_ids())
        .first()
    )
    subword_vectors = dict(model.pieces.collect())
    assert len(subword_ids) == 6
    np.testing.assert_allclose(
        embeddings["0-1"],
        np.mean([subword_vectors[i] for i in subword_ids], axis=0),
        atol=1e-6,
    )


@pytest.mark.parametrize("per_index", [100, 20])
def test_recommender_learns_interactions_beyond_biases(spark, per_index):
    ratings_df = spark.range(1600).selectExpr(
        "id div 40 + 5000000000 AS user_id",
        "id % 40 AS movie_id",
        "if((id div 40 + id) % 2 = 0, 5D, 1D) AS rating",
        "pmod(xxhash64(id), 4) = 0 AS held_out",
    )
    model = RatingModel.fit(
        ratings_df.filter("NOT held_out"), max_ratings_per_index=per_index
    )
    predictions_df = model.predict(ratings_df.filter("held_out"))
    assert predictions_df.agg(rmse("prediction", "rating")).first()[0] < 0.6


def test_hot_movie_factors_match_ridge_solution_over_all_ratings(spark):
    ratings_df = spark.range(300).selectExpr(
        "id div 5 AS user_id",
        "id % 5 AS movie_id",
        "double(pmod(xxhash64(id), 5) + 1) AS rating",
    )
    model = RatingModel.fit(
        ratings_df, rank=2, iterations=2, penalty=0.2, max_ratings_per_index=10
    )
    rows = (
        ratings_df.join(model.users, "user_id").join(model.movies, "movie_id").collect()
    )
    for movie_id in range(5):
        movie_rows = [row for row in rows if row.movie_id == movie_id]
        user_factors = np.array([row.user_factors for row in movie_rows])
        residuals = [row.rating - row.user_bias - row.movie_bias for row in movie_rows]
        expected = np.linalg.solve(
            user_factors.T @ user_factors + 0.2 * 60 * np.eye(2),
            user_factors.T @ residuals,
        )
        np.testing.assert_allclose(movie_rows[0].movie_factors, expected, atol=1e-5)


def test_latest_checkpoint_is_selected_by_step_number(spark, blobs, tmp_path):
    store = CheckpointStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no checkpoint to resume from"):
        resume_training(blobs[0], store, until_step=1)
    for step in (10, 9):
        store.save(Checkpoint(step, np.array([step / 3]), {"step": step}))
    assert store.latest() == (10, [10 / 3], {"step": 10})


def test_language_model_uses_context_and_resumes_to_same_weights(spark, tmp_path):
    documents_df = spark.range(0, 60, 1, 1).selectExpr(
        "id AS doc_id",
        "transform(sequence(id, id + 700), n -> int(n % 20 + 4)) AS word_ids",
    )
    model = MaskedLanguageModel(MaskingConfig(vocabulary_size=25))
    uninterrupted_store, resumed_store = (
        CheckpointStore(spark, str(tmp_path / name)) for name in "ab"
    )
    for store, until_epoch in (
        (uninterrupted_store, 2),
        (resumed_store, 1),
        (resumed_store, 2),
    ):
        model.train(documents_df, store, until_epoch)
    checkpoint = resumed_store.latest()
    np.testing.assert_allclose(checkpoint.weights, uninterrupted_store.latest().weights)

    tokens_df = documents_df.selectExpr("explode(word_ids) AS token", "true AS hidden")
    baseline_loss = unigram_loss(tokens_df, "token", "hidden").first().loss
    assert (
        model.evaluate(documents_df, checkpoint.weights).first().loss
        < baseline_loss / 3
    )
    assert checkpoint.details["loss"] < baseline_loss / 3
    with pytest.raises(ValueError, match="were made with"):
        MaskedLanguageModel().train(documents_df, resumed_store, 3)


def test_summed_gradients_are_independent_of_partitioning_and_arrow_batch_size(
    spark, tmp_path
):
    def fit_weights(num_partitions, batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        ids_df = session.range(0, 30, 1, num_partitions)
        documents_df = ids_df.selectExpr(
            "id AS doc_id",
            "transform(sequence(id, id + 6000), n -> int(n % 20 + 4)) AS word_ids",
        )
        store = CheckpointStore(session, str(tmp_path / str(num_partitions)))
        MaskedLanguageModel(MaskingConfig(vocabulary_size=25)).train(
            documents_df, store, 1
        )
        examples_df = ids_df.selectExpr(
            "id", "array(sin(id), cos(id)) AS features", "id % 3 AS label"
        )
        layers = fit_probe(examples_df, 3, ProbeTrainingConfig(epochs=1))
        return np.append(store.latest().weights, layers)

    np.testing.assert_allclose(fit_weights(1, 1000), fit_weights(4, 7), atol=1e-9)


def test_inference_is_independent_of_batch_size(spark):
    scores = batch_infer(
        lambda: lambda batch: batch @ np.array([[1, 0], [1, 2]]), "value", batch_size=2
    )
    actual = evaluate(spark, scores, [[n, 1] for n in range(9)], "array<double>")
    assert actual == [[n + 1, 2] for n in range(9)]
