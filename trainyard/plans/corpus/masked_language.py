"""Batch preparation and pretraining for a small masked language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from trainyard.execution import repartition_if_small
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.functions.text import tokens
from trainyard.models.checkpoints import CheckpointStore
from trainyard.models.masked_language import MaskedLanguageModel
from trainyard.operators.masking import (
    FIRST_WORD_ID,
    UNKNOWN_ID,
    MaskingConfig,
    mask_tokens,
    pad_sequences,
    assign_shuffled_batches,
)
from trainyard.operators.vocabulary import build_vocabulary, encode_words
from trainyard.sources.datasets import DOCUMENTS
from trainyard.sources.sinks import get_or_create_table
from trainyard.storage import new_scratch_folder


def build_token_vocabulary(documents: DataFrame, config: MaskingConfig) -> DataFrame:
    """Assign IDs to the most frequent tokens, up to the model's vocabulary size."""
    return build_vocabulary(
        documents, tokens("text"), config.word_count, first_id=FIRST_WORD_ID
    )


def build_masked_batches(
    documents: DataFrame,
    config: MaskingConfig = MaskingConfig(),
    batch_size: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build shuffled, padded batches with one truncated, masked sequence per document."""
    documents = repartition_if_small(documents.filter(col("text").rlike(r"\S")))
    truncated_tokens = F.slice(tokens("text"), 1, config.max_tokens)
    vocabulary = build_token_vocabulary(documents, config)
    sequences = encode_words(
        documents, "doc_id", truncated_tokens, vocabulary, UNKNOWN_ID
    )
    # Masking triples the row size, so apply it after the shuffles.
    batched = assign_shuffled_batches(sequences, "doc_id", "word_ids", batch_size, seed)
    masked = mask_tokens(
        batched, "word_ids", KeyedRandom(seed, "mask", "doc_id"), config
    )
    return pad_sequences(masked, col("longest") + 2).selectExpr(
        "doc_id",
        "size(word_ids) AS n_tokens",
        "batch_no",
        "src_tokens",
        "tgt_tokens",
        "attention_mask",
    )


def pretrain_language_model(
    spark: SparkSession, documents: str, output: str, epochs: int = 3
) -> DataFrame:
    """Train for a total of ``epochs``, resuming from any checkpoints in ``output``.

    Returns one row per ``epoch`` with its training ``run``, ``n_masked`` and mean ``loss``.
    """
    model = MaskedLanguageModel()
    texts = repartition_if_small(DOCUMENTS.read(spark, documents))
    vocabulary = get_or_create_table(
        spark,
        f"{output}/vocabulary",
        lambda: build_token_vocabulary(texts, model.masking),
    )
    sequences = get_or_create_table(
        spark, f"{output}/sequences", lambda: _encode_documents(texts, vocabulary)
    )
    store = CheckpointStore(spark, f"{output}/checkpoints")
    model.train(sequences, store, epochs)
    details = from_json("details", "run int, n_masked long, loss double").alias(
        "details"
    )
    return (
        store.table()
        .select(col("step").alias("epoch"), details)
        .select("epoch", "details.*")
    )


def evaluate_language_model(
    spark: SparkSession, documents: str, model: str
) -> DataFrame:
    """Compute the mean masked-token loss on held-out documents using the latest checkpoint."""
    vocabulary = spark.read.parquet(f"{model}/vocabulary")
    sequences = _encode_documents(
        repartition_if_small(DOCUMENTS.read(spark, documents)), vocabulary
    )
    checkpoint = CheckpointStore(spark, f"{model}/checkpoints").latest()
    return MaskedLanguageModel().evaluate(sequences, checkpoint.weights)


def _encode_documents(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return encode_words(documents, "doc_id", tokens("text"), vocabulary, UNKNOWN_ID)


def masked_batches_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents as masked, shuffled and padded training batches of size eight."""
    return build_masked_batches(DOCUMENTS.table(spark, data_dir))


def masked_language_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrain for one epoch, resume for a second, and return the loss per epoch."""
    output = new_scratch_folder(spark, "language-model")
    pretrain_language_model(spark, DOCUMENTS.path(data_dir), output, epochs=1)
    return pretrain_language_model(spark, DOCUMENTS.path(data_dir), output, epochs=2)
