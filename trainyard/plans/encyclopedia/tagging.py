"""Batch topic prediction for new texts using a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode

from trainyard.execution import repartition_if_small
from trainyard.functions.arrays import top_k
from trainyard.functions.core import collection_literal
from trainyard.models.text import TextClassifier, with_term_vector
from trainyard.plans.encyclopedia.topics import (
    TOPIC_NAMES,
    fit_topic_model,
    topic_terms,
)
from trainyard.plans.encyclopedia.words import clean_pages
from trainyard.sources.datasets import ABSTRACTS, WIKI_DUMP
from trainyard.storage import new_scratch_folder


def tag_texts(
    spark: SparkSession,
    model: str,
    texts: str,
    top: int = 3,
    key: str = "page_id",
    column: str = "clean_text",
    by_characters: bool = False,
) -> DataFrame:
    """Predict the ``top`` topics, with names, for each text in a Parquet table with a saved model.

    ``by_characters`` must match the value used for training.
    """
    texts_df = repartition_if_small(spark.read.parquet(texts).select(key, column))
    return predict_top_topics(
        TextClassifier.load(spark, model), texts_df, column, top, by_characters
    )


def predict_top_topics(
    classifier: TextClassifier,
    texts: DataFrame,
    column: str,
    top: int,
    by_characters: bool = False,
) -> DataFrame:
    """Return ``top`` topic rows per text, dropping ``column``. Ties go to the lower topic ID."""
    terms = topic_terms(column, by_characters=by_characters)
    scored = classifier.with_probabilities(
        with_term_vector(texts, terms, classifier.buckets)
    )
    key_cols = texts.drop(column).columns
    return scored.select(*key_cols, posexplode(top_k("probabilities", top))).select(
        *key_cols,
        expr("pos + 1 AS place"),
        expr("col.position + 1 AS predicted_topic"),
        get(
            collection_literal(list(TOPIC_NAMES), "array<string>"), "col.position"
        ).alias("topic_name"),
        expr("col.value AS probability"),
    )


def topic_saved_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled abstracts, then predict three topics per article."""
    model_path = new_scratch_folder(spark, "topic-model")
    labelled = ABSTRACTS.table(spark, data_dir).filter(
        col("topic").between(1, len(TOPIC_NAMES))
    )
    fit_topic_model(
        repartition_if_small(labelled), topic_terms("title", "description")
    ).save(model_path)
    articles = clean_pages(WIKI_DUMP.table(spark, data_dir)).select(
        "page_id", "clean_text"
    )
    predictions = predict_top_topics(
        TextClassifier.load(spark, model_path), articles, "clean_text", top=3
    )
    return predictions.filter(lit(not labelled.isEmpty()))
