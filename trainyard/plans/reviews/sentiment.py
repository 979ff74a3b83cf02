"""Sentiment classifiers trained on labels derived from review star ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from trainyard.execution import run_concurrently, materialize
from trainyard.functions.labels import binarize
from trainyard.functions.markup import extract_html_title
from trainyard.functions.text import format_labelled_line
from trainyard.models.text import (
    TextClassifier,
    character_terms,
    repartition_by_text_size,
    with_term_vector,
    word_terms,
)
from trainyard.operators.metrics import accuracy_report
from trainyard.operators.splits import holdout
from trainyard.plans.reviews.dataset import label_review_polarity
from trainyard.sources.datasets import REVIEWS, WEB_PAGES
from trainyard.sources.sinks import (
    write_delimited,
    write_lines,
    write_report,
    write_table,
)
from trainyard.storage import new_scratch_folder

_TEXT_COLUMNS = ("summary", "review_text")


def train_character_sentiment(
    spark: SparkSession, reviews: str, output: str, test_share: float = 0.1
) -> DataFrame:
    """Train and save a character-level classifier, and write its test predictions."""
    examples = _examples(
        REVIEWS.read(spark, reviews), character_terms(*_TEXT_COLUMNS), test_share
    )
    scores = _train_and_score(examples, output)
    write_delimited(
        scores.filter("split = 'test'"), f"{output}/test_predictions", header=True
    )
    return scores


def train_word_sentiment(
    spark: SparkSession, reviews: str, output: str, test_share: float = 0.1
) -> DataFrame:
    """Train and save a word unigram and bigram classifier; write the splits as labelled lines."""
    examples = _examples(
        REVIEWS.read(spark, reviews), word_terms(*_TEXT_COLUMNS), test_share
    )
    labelled_line = format_labelled_line("label", *_TEXT_COLUMNS)
    scores, _ = run_concurrently(
        spark,
        lambda: _train_and_score(examples, output),
        lambda: write_lines(examples, labelled_line, f"{output}/sets", ["split"]),
    )
    return scores


def score_page_titles(spark: SparkSession, pages: str, model: str) -> DataFrame:
    """Predict the ``sentiment`` of each web page's ``title`` with a saved word-level classifier."""
    return _predict_title_sentiment(
        WEB_PAGES.read(spark, pages), TextClassifier.load(spark, model)
    )


def _examples(reviews: DataFrame, terms: Column, test_share: float) -> DataFrame:
    split_reviews = holdout(label_review_polarity(reviews), "review_id", test_share)
    return materialize(
        with_term_vector(repartition_by_text_size(split_reviews, *_TEXT_COLUMNS), terms)
    )


def _train_and_score(examples: DataFrame, output: str) -> DataFrame:
    """Fit, save and reload a classifier, then score all examples and report test accuracy."""
    TextClassifier.fit_logistic(examples.filter("split = 'train'")).save(
        f"{output}/model"
    )
    predictions = (
        TextClassifier.load(examples.sparkSession, f"{output}/model")
        .with_probabilities(examples)
        .selectExpr("review_id", "label", "split", "probabilities[1] AS probability")
        .withColumn("prediction", binarize("probability"))
    )
    scores = write_table(predictions, f"{output}/scores")
    test_scores = scores.filter("split = 'test'")
    write_report(accuracy_report(test_scores, "label", "prediction"), output, "test")
    return scores


def _predict_title_sentiment(pages: DataFrame, classifier: TextClassifier) -> DataFrame:
    titles = pages.select("page_id", extract_html_title("html").alias("title"))
    title_features = with_term_vector(titles, word_terms("title"), classifier.buckets)
    return classifier.with_probabilities(title_features).selectExpr(
        "page_id",
        "title",
        "nvl2(title, if(probabilities[1] > 0.5, 'Positive', 'Negative'), NULL) AS sentiment",
        "nvl2(title, array_max(probabilities), NULL) AS certainty",
    )


def review_char_sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a character-level model; return each review's split and positive-class probability."""
    output = new_scratch_folder(spark, "character-sentiment")
    return train_character_sentiment(spark, REVIEWS.path(data_dir), output)


def review_word_sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word-level model; return each review's split and positive-class probability."""
    output = new_scratch_folder(spark, "word-sentiment")
    return train_word_sentiment(spark, REVIEWS.path(data_dir), output)


def page_title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict page title sentiment with a word-level model trained on all non-neutral reviews."""
    reviews = repartition_by_text_size(
        label_review_polarity(REVIEWS.table(spark, data_dir)), *_TEXT_COLUMNS
    )
    examples = with_term_vector(reviews, word_terms(*_TEXT_COLUMNS)).drop(
        *_TEXT_COLUMNS
    )
    classifier = TextClassifier.fit_logistic(materialize(examples))
    return _predict_title_sentiment(WEB_PAGES.table(spark, data_dir), classifier)
