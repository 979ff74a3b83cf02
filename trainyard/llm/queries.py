"""Queries that run the corpus operators over full tables with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trainyard.llm.bpe import BytePairCodec
from trainyard.llm.decontamination import find_contamination
from trainyard.llm.embeddings import LatticeDeduplicator
from trainyard.llm.fixity import MerkleForest
from trainyard.llm.jaccard import JaccardJoin
from trainyard.llm.language import LanguageIdentifier
from trainyard.llm.licenses import scan_licenses
from trainyard.llm.lines import apply_keep_bitmaps, build_keep_bitmaps
from trainyard.llm.negatives import HardNegativeMiner
from trainyard.llm.search import BM25Search
from trainyard.llm.substrings import remove_repeated_substrings
from trainyard.llm.token_files import TokenFiles
from trainyard.llm.urls import UrlRule, UrlFilter
from trainyard.llm.word_tokenizer import WordTokenizer
from trainyard.storage import new_scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the BPE codec for the multilingual vocabulary."""
    return BytePairCodec(spark, get_vocabulary_path(RANK_FILE, tokenizer_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the item and its position."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items)


def classify_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on the labelled URLs."""
    return UrlFilter.fit(labelled_urls).judge(pages, URL_RULES)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return counts and a digest per document."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    return JaccardJoin(width=4, percent=85).components(
        read_table(spark, data_dir, "documents")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and return counts and a digest per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_documents=10))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity of 0.95."""
    return LatticeDeduplicator(threshold=0.95).components(
        read_table(spark, data_dir, "embeddings")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", expr("filter(matches, one -> one.is_base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def audit_replicas(spark: SparkSession, primary_dir: str, mirror_dir: str) -> DataFrame:
    """Compare two WARC directories, returning each archive's Merkle roots and differing records."""
    replica_dirs = {"primary": primary_dir, "mirror": mirror_dir}
    return MerkleForest.of_folders(spark, replica_dirs).audit(*replica_dirs)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        load_multilingual_codec(spark)
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "octet_length(ids) DIV 4 AS n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    tokenizer = WordTokenizer(
        spark, get_vocabulary_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT
    )
    token_files = TokenFiles(spark, new_scratch_folder(spark, "token-files"))
    token_files.write_texts(read_table(spark, data_dir, "documents"), tokenizer)
    tokenized_docs = token_files.read(as_bytes=True)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets for every 100th vector, after shifting every 7th label by one."""
    noisy_label = expr("if(vec_id % 7 = 0, (bigint(label) + 1) % 10, label)")
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "label", noisy_label
    )
    return HardNegativeMiner().mine(embeddings, is_anchor=col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item by BM25 score."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return BM25Search(top=20).rank(docs, benchmark_items)
