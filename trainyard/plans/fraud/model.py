"""Feature preparation and scoring logic shared by training, evaluation and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trainyard.functions.arrays import as_vector
from trainyard.functions.core import all_finite, sigmoid
from trainyard.models.boosting import BoostedTrees
from trainyard.models.classifiers import Boosting, TrainingSet, with_score
from trainyard.sources.datasets import PAYMENT_FEATURES
from trainyard.storage import exists

# Fraud cases are rare, so deeper trees overfit.
FRAUD_BOOSTING_PARAMS = Boosting(trees=300, depth=3)


def build_labelled_examples(
    payments: DataFrame, feature_cols: Sequence[str] = PAYMENT_FEATURES
) -> DataFrame:
    """Select ``payment_id``, ``label`` and ``features``, requiring 0/1 labels and finite values."""
    valid_df = payments.filter(expr("is_fraud IN (0, 1)") & all_finite(feature_cols))
    return valid_df.select(
        "payment_id",
        col("is_fraud").alias("label"),
        as_vector(feature_cols).alias("features"),
    )


def fit_fraud_model(
    examples: DataFrame, params: Boosting = FRAUD_BOOSTING_PARAMS
) -> BoostedTrees:
    """Fit gradient-boosted trees with balanced class weights."""
    training_set = TrainingSet(examples, "payment_id", len(PAYMENT_FEATURES))
    return training_set.fit_boosted(params, balance=True)


def scorecard_probability(v14: Column) -> Column:
    """Compute a fixed baseline fraud probability from v14, the most predictive feature."""
    return sigmoid(-(5 + 2 * v14))


def load_scorer(model_path: str | None) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``score`` from ``features``, using the scorecard if no model."""
    if model_path is None:
        v14 = col("features")[PAYMENT_FEATURES.index("v14")]
        return lambda payments: payments.withColumn("score", scorecard_probability(v14))
    spark = SparkSession.active()
    is_mllib_model = exists(spark, f"{model_path}/metadata")
    model = (
        GBTClassificationModel.load(model_path)
        if is_mllib_model
        else BoostedTrees.load(spark, model_path)
    )
    return lambda payments: with_score(payments, model)
