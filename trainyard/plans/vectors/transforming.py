"""Transformations that prepare feature vectors for modelling or visualization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, exp, expr, posexplode

from trainyard.execution import repartition_if_small
from trainyard.functions.arrays import ACTIVATIONS, as_vector, k_max_pool, log_softmax
from trainyard.functions.core import all_finite
from trainyard.operators.matrices import center_and_scale, with_principal_components
from trainyard.operators.tsne import TsneConfig, fit_tsne
from trainyard.plans.vectors.searching import PERPLEXITY, filter_valid_vectors
from trainyard.sources.datasets import EMBEDDINGS, PAYMENT_COMPONENTS, PAYMENTS


def vector_center_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vector component, centred and scaled so that the largest value is 1."""
    scaled = center_and_scale(filter_valid_vectors(EMBEDDINGS.table(spark, data_dir)))
    return scaled.selectExpr("id AS vec_id", "posexplode(vector) AS (pos, value)")


def vector_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the first two principal components."""
    projected = with_principal_components(
        filter_valid_vectors(EMBEDDINGS.table(spark, data_dir))
    )
    return projected.selectExpr(
        "id AS vec_id", "components[0] AS pc1", "components[1] AS pc2"
    )


def vector_tsne_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-dimensional t-SNE layout of the vectors. Labels do not affect the fit."""
    layout = fit_tsne(
        filter_valid_vectors(EMBEDDINGS.table(spark, data_dir)), TsneConfig(PERPLEXITY)
    )
    return layout.points.selectExpr("id AS vec_id", "label", "x", "y")


def vector_k_max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight largest values of each embedding, in their original order."""
    embeddings = EMBEDDINGS.table(spark, data_dir).filter("embedding IS NOT NULL")
    pooled = embeddings.select("vec_id", k_max_pool("embedding", 8).alias("largest"))
    return pooled.selectExpr(
        "vec_id", "largest.position AS positions", "largest.value AS pooled"
    )


def vector_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply softmax, log-softmax and each function in ``ACTIVATIONS`` to the payment components."""
    valid_payments = repartition_if_small(
        PAYMENTS.table(spark, data_dir).filter(all_finite(PAYMENT_COMPONENTS))
    )
    values_with_log_softmax = arrays_zip("v", log_softmax("v").alias("log_softmax"))
    return (
        valid_payments.select("payment_id", as_vector(PAYMENT_COMPONENTS).alias("v"))
        .select(
            "payment_id", posexplode(values_with_log_softmax).alias("index", "cell")
        )
        .select(
            "payment_id",
            expr("index + 1 AS pos"),
            exp("cell.log_softmax").alias("softmax"),
            "cell.log_softmax",
            *(
                activation_fn(col("cell.v")).alias(name)
                for name, activation_fn in ACTIVATIONS.items()
            ),
        )
    )
