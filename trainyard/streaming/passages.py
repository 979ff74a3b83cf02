"""Incrementally update a passage index from a stream of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from trainyard.batches import packed_norm
from trainyard.models.inference import letter_pair_counts
from trainyard.operators.retrieval import Embedder, chunk_documents, embed_passages
from trainyard.sources.datasets import DOCUMENTS
from trainyard.storage import new_scratch_folder
from trainyard.streaming.runner import read_output, read_stream, run_stream

_INDEX_SCHEMA = "doc_id long, chunk_no int, chunk string, vector binary"


def keep_index_current(
    spark: SparkSession,
    documents: str,
    output: str,
    chunk_size: int = 500,
    overlap: int = 100,
    poll_seconds: int = 0,
    *,
    embed: Embedder = letter_pair_counts,
) -> DataFrame:
    """Chunk new documents into overlapping passages, embed them and append to ``output/index``.

    Each batch is published atomically, so the index can be queried while the stream runs.
    """

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        passages_df = chunk_documents(batch_df, chunk_size, overlap)
        return {"index": embed_passages(passages_df, embed).write.format("parquet")}

    documents_df = read_stream(spark, DOCUMENTS, documents).select("doc_id", "text")
    run_stream(documents_df, output, build_writers, poll_seconds=poll_seconds)
    return read_output(spark, output, "index", _INDEX_SCHEMA).drop("batch")


def passage_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return each passage with the norm of its embedding."""
    output = new_scratch_folder(spark, "live-passage-index")
    index_df = keep_index_current(spark, DOCUMENTS.path(data_dir), output)
    return index_df.select(
        "doc_id", "chunk_no", "chunk", packed_norm(col("vector")).alias("norm")
    )
