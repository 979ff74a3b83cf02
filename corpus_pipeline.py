"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last preserve the input columns. Empty input produces empty output.
Rows with the same ``doc_id`` count as one document and are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from trainyard.execution import lookup_table
from trainyard.llm.decontamination import find_contamination
from trainyard.llm.grouping import broadcast_if_small
from trainyard.llm.jaccard import JaccardJoin
from trainyard.llm.language import LanguageIdentifier
from trainyard.llm.lines import apply_keep_bitmaps, build_keep_bitmaps
from trainyard.llm.queries import load_multilingual_codec, read_table

# Prose scores ~0.95 and random letters ~0.33. Text that is half in another known script passes.
MIN_LANGUAGE_FAMILIARITY = 0.45
# Shorter benchmark items, such as one-word answers, cause false positives in clean documents.
MIN_LEAKED_WORDS = 8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the languages in the ``lang`` column.

    This drops null texts, texts without letters, unknown scripts and gibberish: too few of their
    letter bigrams are common in the best-matching language (ties go to the first in order). Texts
    are not truncated. If there are no labels to train on, all documents are kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs
    scored_df = identifier.predict(docs.select("text", struct("*").alias("document")))
    return scored_df.filter(col("familiarity") >= MIN_LANGUAGE_FAMILIARITY).select(
        "document.*"
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    All documents are kept, regardless of length. Null texts become empty strings.
    """
    nested_df = docs.select(
        "doc_id", "text", struct(*docs.drop("text").columns).alias("rest")
    )
    clean_df = apply_keep_bitmaps(nested_df, build_keep_bitmaps(docs)).select(
        "rest.*", "text"
    )
    if "n_chars" in docs.columns:
        clean_df = clean_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return clean_df.select(docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each connected component of near-duplicate documents.

    Documents are linked when the five-word shingles of their full texts have a Jaccard similarity
    of at least 80%. Null texts and texts without words never match and are kept.
    """
    components_df = JaccardJoin(width=5, percent=80).components(docs)
    return _exclude_documents(docs, components_df.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item of at least eight words at any position.

    Null texts and texts without words never match and are kept.
    """
    leaks_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, leaks_df.filter(col("n_words") >= MIN_LEAKED_WORDS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Texts are not truncated. Null texts produce no tokens.
    """
    return load_multilingual_codec(spark).encode(docs)


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids_df = broadcast_if_small(lookup_table(excluded_df.select("doc_id")))
    return docs.join(excluded_ids_df, "doc_id", "anti").select(docs.columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = lookup_table(stage(spark, docs, sf_dir))
    return docs
