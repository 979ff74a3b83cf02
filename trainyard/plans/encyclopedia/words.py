"""Corpus extraction from the XML dump, word vector training and t-SNE projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, lower, regexp_extract_all, size

from trainyard.execution import lookup_table, repartition_if_small
from trainyard.functions.core import prevent_inlining
from trainyard.functions.markup import clean_wiki, is_redirect, extract_wiki_body
from trainyard.functions.text import tokens
from trainyard.models.subword_vectors import SubwordConfig, SubwordModel
from trainyard.models.word_vectors import SkipGram, fit_word_vectors
from trainyard.operators.tsne import TsneConfig, fit_tsne
from trainyard.sources.datasets import ABSTRACTS, WIKI_DUMP, WORD_LIST
from trainyard.sources.sinks import get_or_create_table, write_lines
from trainyard.storage import is_write_complete, publish, new_scratch_folder


def clean_pages(pages: DataFrame) -> DataFrame:
    """Return ``clean_text`` and ``n_words`` for each non-redirect page that has a body."""
    return (
        repartition_if_small(pages)
        .select(
            "page_id", prevent_inlining(extract_wiki_body("page_xml")).alias("body")
        )
        .filter(~is_redirect("body"))
        .select("page_id", clean_wiki("body").alias("clean_text"))
        .withColumn("n_words", size(tokens("clean_text")))
    )


def clean_wiki_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Normalize articles to lowercase words and write a table and plain text, one line per page.

    Completed results from a previous run in ``output`` are reused.
    """
    pages = get_or_create_table(
        spark, f"{output}/pages", lambda: clean_pages(WIKI_DUMP.read(spark, dump))
    )
    if not is_write_complete(spark, f"{output}/corpus"):
        publish(
            spark,
            f"{output}/corpus",
            lambda path: write_lines(pages, "clean_text", path),
        )
    return pages


def train_word_vectors(
    spark: SparkSession,
    dump: str,
    output: str,
    dimensions: int = 50,
    min_count: int = 5,
) -> DataFrame:
    """Train and save a vector for each frequent word, or load existing vectors from ``output``."""

    def fit_vectors() -> DataFrame:
        corpus = clean_wiki_dump(spark, dump, output)
        words = tokens("clean_text")
        return fit_word_vectors(
            corpus, "page_id", words, dimensions, min_count=min_count
        )

    return get_or_create_table(spark, f"{output}/vectors", fit_vectors)


def train_subword_vectors(
    spark: SparkSession,
    dump: str,
    output: str,
    dimensions: int = 50,
    min_count: int = 5,
) -> DataFrame:
    """Train and save a subword model, unless one already exists in ``output/model``.

    Returns the saved model's vector for each word in its vocabulary.
    """
    if not is_write_complete(spark, f"{output}/model/pieces"):
        corpus = clean_wiki_dump(spark, dump, output)
        skip_gram = SkipGram(
            corpus, "page_id", tokens("clean_text"), min_count=min_count
        )
        fitted_model = SubwordModel.fit(skip_gram, SubwordConfig(dimensions=dimensions))
        publish(spark, f"{output}/model", fitted_model.save)
    model = SubwordModel.load(spark, f"{output}/model")
    return model.embed(model.vocabulary.select("word"))


def embed_words(spark: SparkSession, model: str, words: str) -> DataFrame:
    """Embed a word list, including out-of-vocabulary words, using a saved subword model."""
    return SubwordModel.load(spark, model).embed(WORD_LIST.read(spark, words))


def project_words_2d(vectors: DataFrame, max_words: int = 10_000) -> DataFrame:
    """Project the vectors of the most frequent words to ``x`` and ``y`` using t-SNE."""
    top_words = vectors.orderBy(desc("n_occurrences"), "word").limit(max_words)
    return fit_tsne(top_words, TsneConfig(perplexity=40)).points.drop("vector")


def wiki_corpus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each non-redirect page with markup removed."""
    return clean_wiki_dump(
        spark, WIKI_DUMP.path(data_dir), new_scratch_folder(spark, "wiki-corpus")
    )


def wiki_word_vectors_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-dimensional vector for each word that occurs at least five times in the dump."""
    output = new_scratch_folder(spark, "word-vectors")
    return train_word_vectors(spark, WIKI_DUMP.path(data_dir), output)


def wiki_subword_vectors_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a subword model on frequent words, then embed every word in the dump or abstracts."""
    output = new_scratch_folder(spark, "subword-vectors")
    dump = WIKI_DUMP.path(data_dir)
    train_subword_vectors(spark, dump, output)
    corpus = clean_wiki_dump(spark, dump, output)
    corpus_words = corpus.select(explode(tokens("clean_text")), lit(1))
    alpha_tokens = explode(
        regexp_extract_all("description", lit("[A-Za-z]+"), 0)
    ).alias("run")
    abstract_words = (
        ABSTRACTS.table(spark, data_dir)
        .select(alpha_tokens)
        .select(lower("run"), lit(0))
    )
    words = corpus_words.union(abstract_words).toDF("word", "n")
    word_counts = lookup_table(
        words.groupBy("word").agg(F.sum("n").alias("n_occurrences"))
    )
    return SubwordModel.load(spark, f"{output}/model").embed(word_counts)


def word_map_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a t-SNE projection of the vectors of the dump's 10,000 most frequent words."""
    return project_words_2d(wiki_word_vectors_train(spark, data_dir))
