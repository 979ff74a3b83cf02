"""Passage retrieval and reranking for question answering."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, expr, posexplode, struct

from trainyard.batches import pack_vector, iter_row_slices, to_matrix
from trainyard.functions.chunks import chunk_text
from trainyard.operators.distances import cosine_similarities
from trainyard.operators.neighbours import find_nearest_neighbours

# Maps a text column to a vector column, returning null for text that cannot be embedded.
Embedder = Callable[[Column], Column]


def chunk_documents(
    documents: DataFrame, chunk_size: int = 500, overlap: int = 0
) -> DataFrame:
    """Split each ``text`` into rows of ``doc_id``, zero-based ``chunk_no`` and ``chunk``."""
    return documents.select(
        "doc_id",
        posexplode(chunk_text("text", chunk_size, overlap)).alias("chunk_no", "chunk"),
    )


def embed_passages(passages: DataFrame, embed: Embedder) -> DataFrame:
    """Add each passage's embedding as ``vector``, producing the index for ``retrieve``."""
    return passages.withColumn("vector", pack_vector(embed(col("chunk"))))


def retrieve(
    questions: DataFrame, index: DataFrame, embed: Embedder, k: int = 10
) -> DataFrame:
    """Return the top ``k`` passages for the ``text`` of each ``item_id``, ranked by ``place``.

    ``relevance`` is the cosine similarity of the embeddings. Ties go to the earlier passage.
    """
    queries = questions.select(
        col("item_id").alias("id"), embed(col("text")).alias("vector")
    )
    # Include the text as the last field of the id to avoid a second scan to fetch it for the hits.
    corpus = index.select(struct("doc_id", "chunk_no", "chunk").alias("id"), "vector")
    hits = find_nearest_neighbours(
        queries.dropna(), corpus.dropna(), k, metric="cosine"
    )
    return hits.selectExpr(
        "id AS item_id", "place", "neighbor_id.*", "1 - distance AS relevance"
    )


def assemble_context(hits: DataFrame) -> DataFrame:
    """Return one row per question, with its passages concatenated in rank order as ``context``."""
    ranked_sql = (
        "sort_array(collect_list(struct(place, doc_id, chunk_no, chunk))) AS ranked"
    )
    return (
        hits.groupBy("item_id")
        .agg(expr(ranked_sql), F.max("relevance").alias("top_relevance"))
        .select(
            "item_id",
            col("ranked.doc_id").alias("doc_ids"),
            col("ranked.chunk_no").alias("chunk_nos"),
            "top_relevance",
            array_join("ranked.chunk", "\n\n").alias("context"),
        )
    )


def mmr_rerank(
    candidates: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    mmr_lambda: float = 0.5,
) -> DataFrame:
    """Select ``k`` candidates per query by maximal marginal relevance (MMR).

    Each step maximises ``mmr_lambda`` times the cosine similarity to the query, minus
    ``1 - mmr_lambda`` times the highest similarity to an already selected candidate (Carbonell and
    Goldstein, 1998). ``candidates`` comes from a nearest-neighbour search; the result has ``id``,
    ``place``, ``neighbor_id`` and ``relevance``.
    """

    @arrow_udf("array<struct<slot: long, relevance: double>>")
    def select_mmr(query_vectors: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        sizes = candidate_lists.value_lengths().to_numpy()
        query_vectors, vectors = to_matrix(query_vectors), to_matrix(
            candidate_lists.flatten()
        )
        # Pad short lists with their last candidate. The padding is masked out during selection.
        slots = np.arange(sizes.max())
        row_indices = (np.cumsum(sizes) - sizes)[:, None] + np.minimum(
            slots, sizes[:, None] - 1
        )
        results = [
            _greedy_mmr_select(
                query_vectors[batch],
                vectors[row_indices[batch]],
                slots < sizes[batch, None],
                k,
                mmr_lambda,
            )
            for batch in iter_row_slices(len(sizes), vectors.shape[1] * len(slots))
        ]
        counts = np.minimum(sizes, k)
        valid_mask = np.arange(k) < counts[:, None]
        fields = [np.concatenate(field)[valid_mask] for field in zip(*results)]
        selected = pa.StructArray.from_arrays(fields, ["slot", "relevance"])
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), selected
        )

    return (
        candidates.join(corpus.selectExpr("id AS neighbor_id", "vector"), "neighbor_id")
        .groupBy("id")
        .agg(expr("sort_array(collect_list(struct(neighbor_id, vector))) AS offered"))
        .join(queries.select("id", "vector"), "id")
        .select(
            "id",
            "offered.neighbor_id",
            posexplode(select_mmr("vector", "offered.vector")),
        )
        .selectExpr(
            "id",
            "pos + 1 AS place",
            "neighbor_id[col.slot] AS neighbor_id",
            "col.relevance",
        )
    )


def _greedy_mmr_select(
    queries: np.ndarray,
    candidates: np.ndarray,
    available: np.ndarray,
    k: int,
    mmr_lambda: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return selected indices and relevance for a batch of queries. Ties go to the lower index."""
    query_indices = np.arange(len(queries))
    relevance = cosine_similarities(queries[:, None], candidates)
    scores = relevance
    redundancy = np.full_like(relevance, -1.0)
    selected = np.zeros((len(queries), k), dtype=np.int64)
    for rank in range(k):
        selected[:, rank] = best = np.where(available, scores, -np.inf).argmax(axis=1)
        available[query_indices, best] = False
        redundancy = np.maximum(
            redundancy,
            cosine_similarities(candidates[query_indices, best][:, None], candidates),
        )
        scores = mmr_lambda * relevance - (1 - mmr_lambda) * redundancy
    return selected, np.take_along_axis(relevance, selected, axis=1)
