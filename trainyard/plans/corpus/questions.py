"""Document indexing and passage retrieval for question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import repartition_if_small
from trainyard.models.inference import letter_pair_counts
from trainyard.operators.retrieval import (
    Embedder,
    assemble_context,
    chunk_documents,
    embed_passages,
    retrieve,
)
from trainyard.sources.datasets import DOCUMENTS, QUESTIONS
from trainyard.sources.sinks import write_table
from trainyard.storage import new_scratch_folder


def index_documents(
    spark: SparkSession,
    documents: str,
    index: str,
    chunk_size: int = 500,
    *,
    embed: Embedder = letter_pair_counts,
) -> DataFrame:
    """Chunk documents into passages, embed them, and write the retrieval index."""
    passages = chunk_documents(
        repartition_if_small(DOCUMENTS.read(spark, documents)), chunk_size
    )
    return write_table(embed_passages(passages, embed), index)


def build_contexts(
    spark: SparkSession,
    questions: str,
    index: str,
    passages: int = 10,
    *,
    embed: Embedder = letter_pair_counts,
) -> DataFrame:
    """Retrieve the top ``passages`` for each question and combine them into one context.

    ``embed`` must be the embedder used to build the index.
    """
    hits = retrieve(
        QUESTIONS.read(spark, questions), spark.read.parquet(index), embed, passages
    )
    return assemble_context(hits)


def document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the documents into passages of at most 500 characters."""
    return chunk_documents(repartition_if_small(DOCUMENTS.table(spark, data_dir)))


def question_context_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index and retrieve the ten most relevant passages for each question."""
    index = new_scratch_folder(spark, "passage-index")
    index_documents(spark, DOCUMENTS.path(data_dir), index)
    return build_contexts(spark, QUESTIONS.path(data_dir), index)
