"""Data augmentation for labelled sentences using random word-level edits."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws

from trainyard.execution import collect_bounded, materialize
from trainyard.functions.text import tokenize_words
from trainyard.operators.text_augment import SentenceAugmenter
from trainyard.sources.datasets import ABSTRACTS
from trainyard.sources.files import (
    read_delimited,
    read_labelled_sentences,
    with_line_numbers,
)
from trainyard.sources.sinks import write_lines

_MAX_STOP_WORDS = 10_000


def augment_sentence_file(
    spark: SparkSession,
    sentences: str,
    synonyms: str,
    output: str,
    stop_words: str | None = None,
    variants: int = 9,
    share: float = 0.1,
) -> DataFrame:
    """Write ``variants`` augmented copies of each line in a TSV file of label and sentence.

    ``synonyms`` is a TSV file of synset and word. ``stop_words`` is a file with one word per line
    and defaults to Spark's English list. ``share`` is the approximate fraction of words changed
    in each copy.
    """
    if stop_words is None:
        stop_word_list = StopWordsRemover.loadDefaultStopWords("english")
    else:
        rows = collect_bounded(
            spark.read.text(stop_words), _MAX_STOP_WORDS, "stop words"
        )
        stop_word_list = [row.value for row in rows]
    synsets = read_delimited(
        spark, synonyms, "synset string, word string", separator="\t"
    )
    lines = with_line_numbers(read_labelled_sentences(spark, sentences), "line_no")
    tokenized = lines.select(
        "line_no", "label", tokenize_words("sentence").alias("words")
    )
    augmenter = SentenceAugmenter("line_no", synsets, stop_word_list, share)
    return export_variants(
        tokenized.filter("size(words) > 0"), "label", augmenter, output, variants
    )


def export_variants(
    sentences: DataFrame,
    label_col: str,
    augmenter: SentenceAugmenter,
    output: str,
    variants: int = 9,
) -> DataFrame:
    """Write labels and variants as TSV, and return each ``sentence`` with its ``method``."""
    sentence = col("variant").alias("sentence")
    augmented = augmenter.variants(sentences, variants)
    augmented = materialize(
        augmented.select(augmenter.key, "variant_no", label_col, "method", sentence)
    )
    write_lines(
        augmented, concat_ws("\t", col(label_col).cast("string"), "sentence"), output
    )
    return augmented


def extract_abstract_sentences(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``topic`` and ``words`` for labelled abstracts with at least one word."""
    labelled = pages.filter("topic IS NOT NULL AND description RLIKE '[A-Za-z]'")
    return labelled.select(
        "page_id", "topic", tokenize_words("description").alias("words")
    )


def preview_augmentation(
    sentences: DataFrame, augmenter: SentenceAugmenter, method: str
) -> DataFrame:
    """Apply one augmentation method and return each sentence's ``original`` and ``variant``."""
    return augmenter.vary(
        sentences.withColumn("original", array_join("words", " ")), method
    )


def text_random_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment each abstract with one random word swap per ten words."""
    sentences = extract_abstract_sentences(ABSTRACTS.table(spark, data_dir))
    return preview_augmentation(sentences, SentenceAugmenter("page_id"), "swap")


def text_random_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment each abstract by randomly deleting about 10% of its words."""
    sentences = extract_abstract_sentences(ABSTRACTS.table(spark, data_dir))
    return preview_augmentation(sentences, SentenceAugmenter("page_id"), "delete")
