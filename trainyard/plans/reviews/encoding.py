"""Encode reviews as fixed-size numeric inputs for training neural networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, size

from trainyard.execution import repartition_if_small
from trainyard.functions.arrays import pad_left
from trainyard.functions.characters import char_ids, char_one_hot, char_window
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.functions.text import join_texts, tokenize_letters
from trainyard.operators.ordering import assign_batches, shuffle_rows
from trainyard.operators.vocabulary import build_vocabulary, encode_words
from trainyard.plans.reviews.dataset import label_review_polarity
from trainyard.sources.datasets import REVIEWS
from trainyard.sources.sinks import write_lines
from trainyard.storage import is_write_complete, publish, new_scratch_folder

BATCH_SIZE = 128
VOCABULARY_SIZE = 20_000
SEQUENCE_LENGTH = 100


def export_review_characters(
    spark: SparkSession, reviews: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write labels and character ids as shuffled CSV, unless ``output`` is already complete."""
    windows = label_review_polarity(REVIEWS.read(spark, reviews)).select(
        "review_id",
        "label",
        char_window(join_texts("", "summary", "review_text")).alias("window"),
    )
    encoded_chars = char_ids("window")
    if not is_write_complete(spark, output):
        # Shuffle before encoding, since the text is much smaller than its array of ids.
        shuffled = shuffle_rows(windows, "review_id", seed)
        csv_line = concat_ws(
            ",", col("label").cast("string"), encoded_chars.cast("array<string>")
        )
        publish(spark, output, lambda path: write_lines(shuffled, csv_line, path))
    return repartition_if_small(windows).select(
        "review_id", "label", encoded_chars.alias("char_ids")
    )


def review_char_encode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the label and 1,014 character ids of each non-neutral review."""
    output = new_scratch_folder(spark, "review-characters")
    return export_review_characters(spark, REVIEWS.path(data_dir), output)


def review_char_onehot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full batches of reviews, each review as a sparse one-hot character matrix."""
    windows = label_review_polarity(REVIEWS.table(spark, data_dir)).select(
        "review_id",
        "label",
        char_window(join_texts(" ", "summary", "review_text")).alias("window"),
    )
    batched = repartition_if_small(
        assign_batches(windows, ["review_id"], BATCH_SIZE, drop_last=True)
    )
    return batched.select(
        "review_id", "batch_no", "label", char_one_hot("window").alias("hot")
    )


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent words in the reviews, with ids starting at 1."""
    reviews = repartition_if_small(REVIEWS.table(spark, data_dir))
    return build_vocabulary(reviews, tokenize_letters("review_text"), VOCABULARY_SIZE)


def review_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as the ids of its last 100 in-vocabulary words, left-padded with zeros."""
    vocabulary = review_vocabulary(spark, data_dir)
    reviews = repartition_if_small(REVIEWS.table(spark, data_dir))
    return encode_words(
        reviews, "review_id", tokenize_letters("review_text"), vocabulary
    ).select(
        "review_id",
        size("word_ids").alias("n_words"),
        pad_left("word_ids", SEQUENCE_LENGTH, 0).alias("word_ids"),
    )
