"""Topic classification and text preprocessing for abstracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from trainyard.execution import materialize, repartition_if_small
from trainyard.functions.arrays import top_k
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.functions.labels import map_codes, to_zero_based
from trainyard.functions.text import (
    fold_to_ascii,
    join_texts,
    format_labelled_line,
    lower_ascii,
    normalize_text,
    tokens,
)
from trainyard.models.text import (
    TextClassifier,
    character_terms,
    repartition_by_text_size,
    with_term_vector,
)
from trainyard.operators.metrics import accuracy_report
from trainyard.operators.ordering import shuffle_rows
from trainyard.operators.profiles import describe_texts
from trainyard.operators.splits import holdout
from trainyard.operators.vocabulary import hashed_ngrams
from trainyard.sources.datasets import ABSTRACTS
from trainyard.sources.sinks import write_lines, write_report, write_table
from trainyard.storage import new_scratch_folder

# Names for topic IDs 1 to 14, in order.
TOPIC_NAMES = (
    "Company",
    "EducationalInstitution",
    "Artist",
    "Athlete",
    "OfficeHolder",
    "MeanOfTransportation",
    "Building",
    "NaturalPlace",
    "Village",
    "Animal",
    "Plant",
    "Album",
    "Film",
    "WrittenWork",
)
_TERM_BUCKETS = 1 << 16


def export_topic_lines(
    spark: SparkSession, abstracts: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the labelled abstracts as shuffled lines of text, one example per line."""
    labelled = ABSTRACTS.read(spark, abstracts).filter("topic IS NOT NULL")
    lines = labelled.select(
        "page_id", format_labelled_line("topic", "title", "description").alias("line")
    )
    write_lines(shuffle_rows(lines, "page_id", seed), "line", output)
    return lines


def topic_terms(*text_cols: str, by_characters: bool = False) -> Column:
    """Extract words or character n-grams from the full text, for both training and inference."""
    if by_characters:
        return character_terms(*text_cols, window=None)
    return tokens(normalize_text(join_texts(" ", *text_cols)))


def fit_topic_model(examples: DataFrame, terms: Column) -> TextClassifier:
    """Fit a naive Bayes classifier that predicts ``topic`` (1 to 14) from ``terms``."""
    vectors = with_term_vector(examples, terms, _TERM_BUCKETS)
    labelled = vectors.withColumn("label", to_zero_based("topic"))
    return TextClassifier.fit_naive_bayes(labelled, len(TOPIC_NAMES))


def train_topic_classifier(
    spark: SparkSession,
    abstracts: str,
    output: str,
    test_share: float = 0.1,
    top: int = 3,
    by_characters: bool = False,
) -> DataFrame:
    """Train and save a topic classifier, and return the ``top`` predictions for each page.

    Features are the words of the title and description, or their character n-grams if
    ``by_characters`` is set.
    """
    pages = ABSTRACTS.read(spark, abstracts).filter(
        col("topic").between(1, len(TOPIC_NAMES))
    )
    terms = topic_terms("title", "description", by_characters=by_characters)
    split_df = repartition_by_text_size(
        holdout(pages, "page_id", test_share), "title", "description"
    )
    pages = materialize(
        with_term_vector(split_df, terms, _TERM_BUCKETS).drop("title", "description")
    )
    train = pages.filter("split = 'train'").withColumn("label", to_zero_based("topic"))
    classifier = TextClassifier.fit_naive_bayes(train, len(TOPIC_NAMES))
    classifier.save(f"{output}/model")

    top_topics = (
        classifier.with_probabilities(pages)
        .select("page_id", "topic", "split", posexplode(top_k("probabilities", top)))
        .selectExpr(
            "page_id",
            "pos + 1 AS place",
            "topic",
            "split",
            "col.position + 1 AS predicted_topic",
            "col.value AS probability",
        )
    )
    predictions = write_table(top_topics, f"{output}/predictions")
    top1_predictions = predictions.filter("split = 'test' AND place = 1")
    write_report(
        accuracy_report(top1_predictions, "topic", "predicted_topic"), output, "test"
    )
    return predictions


def topic_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one training line per labelled abstract."""
    return export_topic_lines(
        spark, ABSTRACTS.path(data_dir), new_scratch_folder(spark, "topic-lines")
    )


def topic_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on words and return each page's split and top three topics with probabilities."""
    output = new_scratch_folder(spark, "topic-classifier")
    return train_topic_classifier(spark, ABSTRACTS.path(data_dir), output)


def topic_char_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on character n-grams and return each page's split and top three topics."""
    output = new_scratch_folder(spark, "topic-character-classifier")
    return train_topic_classifier(
        spark, ABSTRACTS.path(data_dir), output, by_characters=True
    )


def topic_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abstract's normalized (``cleaned``) and ASCII-folded (``folded``) text."""
    cleaned = normalize_text("description").alias("cleaned")
    pages = ABSTRACTS.table(spark, data_dir).select("page_id", cleaned)
    return pages.withColumn("folded", fold_to_ascii("cleaned"))


def topic_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value per topic and text field."""
    labelled = ABSTRACTS.table(spark, data_dir).filter("topic IS NOT NULL")
    topic_name = map_codes("topic", dict(enumerate(TOPIC_NAMES, start=1))).alias(
        "topic_name"
    )
    summary = describe_texts(labelled, ["title", "description"], by=["topic"])
    return summary.select(
        "topic", "field", topic_name, "n", "n_distinct", "top_value", "top_count"
    )


def topic_ngram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and hash buckets for each abstract's words, bigrams and subword n-grams."""
    words = tokens(lower_ascii("description"))
    return hashed_ngrams(
        repartition_if_small(ABSTRACTS.table(spark, data_dir)), "page_id", words
    )
