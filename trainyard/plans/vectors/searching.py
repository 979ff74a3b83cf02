"""k-nearest-neighbour (kNN) graphs over embeddings, with derived affinities and reranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trainyard.functions.arrays import is_finite_vector
from trainyard.operators.affinities import conditional_affinities, symmetrize
from trainyard.operators.neighbour_descent import NeighbourDescent
from trainyard.operators.neighbours import build_neighbour_graph
from trainyard.operators.retrieval import mmr_rerank
from trainyard.sources.datasets import EMBEDDINGS

EMBEDDING_DIM = 64
NUM_NEIGHBOURS = 30
PERPLEXITY = 10


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``label`` for finite embeddings of the expected dimension."""
    valid_embeddings = embeddings.filter(is_finite_vector("embedding", EMBEDDING_DIM))
    return valid_embeddings.selectExpr("vec_id AS id", "embedding AS vector", "label")


def _build_knn_graph(vectors: DataFrame, k: int, recall: float | None) -> DataFrame:
    if recall is None:
        return build_neighbour_graph(vectors, k)
    return NeighbourDescent(k, recall).graph(vectors).edges


def link_neighbours(
    spark: SparkSession,
    embeddings: str,
    k: int = NUM_NEIGHBOURS,
    recall: float | None = None,
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours, exactly or to a measured target ``recall``.

    Exact search is quadratic unless the vectors are clustered. Approximate search is subquadratic.
    """
    vectors = filter_valid_vectors(EMBEDDINGS.read(spark, embeddings))
    return _build_knn_graph(vectors, k, recall).withColumnRenamed("id", "vec_id")


def weigh_affinities(
    spark: SparkSession, embeddings: str, recall: float | None = None
) -> DataFrame:
    """Compute symmetric affinities over the 30-NN graph, which is exact unless ``recall`` is set."""
    vectors = filter_valid_vectors(EMBEDDINGS.read(spark, embeddings))
    num_vectors = vectors.count()
    knn_graph = _build_knn_graph(
        vectors.filter(lit(num_vectors > NUM_NEIGHBOURS)), NUM_NEIGHBOURS, recall
    )
    return symmetrize(conditional_affinities(knn_graph, PERPLEXITY), num_vectors)


def diversify_neighbours(
    spark: SparkSession, embeddings: str, recall: float | None = None
) -> DataFrame:
    """Select 10 of each vector's 20 nearest neighbours by MMR; kNN is approximate with ``recall``."""
    vectors = filter_valid_vectors(EMBEDDINGS.read(spark, embeddings))
    vectors = vectors.filter("exists(vector, value -> value != 0)")
    reranked = mmr_rerank(_build_knn_graph(vectors, 20, recall), vectors, vectors, k=10)
    return reranked.selectExpr(
        "id AS query_id", "place", "neighbor_id AS vec_id", "relevance"
    )


def vector_knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 30 exact nearest neighbours."""
    return link_neighbours(spark, EMBEDDINGS.path(data_dir))


def vector_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 30 approximate nearest neighbours, with at least 90% recall."""
    return link_neighbours(spark, EMBEDDINGS.path(data_dir), recall=0.9)


def vector_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symmetric t-SNE affinities, or no rows unless every vector has 30 neighbours."""
    return weigh_affinities(spark, EMBEDDINGS.path(data_dir))


def vector_mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 of each vector's 20 nearest neighbours by maximal marginal relevance (MMR)."""
    return diversify_neighbours(spark, EMBEDDINGS.path(data_dir))
