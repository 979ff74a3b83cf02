"""Train and compare fraud classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get_json_object, lit, map_from_arrays

from trainyard.execution import run_concurrently, materialize
from trainyard.functions.core import collection_literal
from trainyard.functions.labels import binarize
from trainyard.models.checkpoints import CheckpointStore
from trainyard.models.classifiers import Boosting, TrainingSet, with_score
from trainyard.models.logistic import resume_training, start_training
from trainyard.operators.metrics import binary_report, rank_models
from trainyard.operators.profiles import class_distribution
from trainyard.operators.selection import union_with_source
from trainyard.operators.splits import holdout, stratified_holdout
from trainyard.plans.fraud.loading import FRAUD_TABLE
from trainyard.plans.fraud.model import (
    FRAUD_BOOSTING_PARAMS,
    fit_fraud_model,
    build_labelled_examples,
    load_scorer,
)
from trainyard.sources.datasets import PAYMENT_COMPONENTS, PAYMENT_FEATURES, PAYMENTS
from trainyard.sources.sinks import write_report, write_table
from trainyard.sources.tables import TableStore
from trainyard.storage import new_scratch_folder

# Each function takes a training set and the maximum rounds (ensemble trees or network iterations).
CANDIDATE_CLASSIFIERS: dict[str, Callable[[TrainingSet, int], Transformer]] = {
    "boosted": lambda train, rounds: train.fit_boosted(Boosting(rounds, depth=4)),
    "boosted_shallow": lambda train, rounds: train.fit_boosted(
        Boosting(rounds, depth=2)
    ),
    "bagged_shallow": lambda train, rounds: train.fit_forest(
        rounds, depth=2, row_share=0.6
    ),
    "network": lambda train, rounds: train.fit_network(hidden=[16], iterations=rounds),
}


def train_fraud_model(
    spark: SparkSession,
    tables: str,
    output: str,
    trees: int = FRAUD_BOOSTING_PARAMS.trees,
    depth: int = FRAUD_BOOSTING_PARAMS.depth,
    test_share: float = 0.2,
) -> DataFrame:
    """Train on the stored payments, save the model, and evaluate it on a stratified holdout.

    The returned scores are computed with the model reloaded from ``output/model``.
    """
    examples = build_labelled_examples(TableStore(spark, tables).load(FRAUD_TABLE))
    examples = materialize(
        stratified_holdout(examples, "payment_id", "label", test_share)
    )
    params = replace(FRAUD_BOOSTING_PARAMS, trees=trees, depth=depth)
    fit_fraud_model(examples.filter("split = 'train'"), params).save(f"{output}/model")

    scored_df = load_scorer(f"{output}/model")(examples).select(
        "payment_id",
        col("label").alias("is_fraud"),
        "split",
        "score",
        binarize("score").alias("prediction"),
    )
    scores = write_table(scored_df, f"{output}/scores")
    test = scores.filter("split = 'test'")
    run_concurrently(
        spark,
        lambda: write_report(
            class_distribution(scores, "is_fraud", ["split"]), output, "classes"
        ),
        lambda: write_report(
            binary_report(test, "is_fraud", "score"), output, "test_metrics"
        ),
    )
    return scores


def compare_classifiers(
    examples: DataFrame,
    key_col: str,
    num_features: int,
    test_share: float = 0.33,
    rounds: int = 500,
) -> DataFrame:
    """Fit ``CANDIDATE_CLASSIFIERS`` on one split of any binary dataset and rank by accuracy."""
    examples = materialize(holdout(examples, key_col, test_share))
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    training_set = TrainingSet(train, key_col, num_features)
    fit_tasks = (
        partial(fit, training_set, rounds) for fit in CANDIDATE_CLASSIFIERS.values()
    )
    models = run_concurrently(examples.sparkSession, *fit_tasks)
    scores = union_with_source(
        {
            name: with_score(test, model)
            for name, model in zip(CANDIDATE_CLASSIFIERS, models)
        },
        "model",
    )
    n_train_expr = f"{training_set.size}L AS n_train"
    report = binary_report(scores, "label", "score", ["model"]).selectExpr(
        "model", n_train_expr, "n AS n_test", "tp", "fp", "fn", "tn", "accuracy", "auc"
    )
    return rank_models(report, "accuracy")


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each valid payment with its split and score."""
    output = new_scratch_folder(spark, "fraud-model")
    TableStore(spark, f"{output}/tables").save(
        PAYMENTS.table(spark, data_dir), FRAUD_TABLE
    )
    return train_fraud_model(spark, f"{output}/tables", output)


def fraud_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled payments to an 80/20 train/test split, stratified by label."""
    payments = PAYMENTS.table(spark, data_dir).select("payment_id", "is_fraud")
    return stratified_holdout(payments, "payment_id", "is_fraud")


def tabular_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boosted trees, bagged trees and a neural network on the payments dataset."""
    examples = build_labelled_examples(PAYMENTS.table(spark, data_dir))
    return compare_classifiers(examples, "payment_id", len(PAYMENT_FEATURES))


def training_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression to step 12, resume to step 25, and return its checkpoints."""
    feature_cols = ["bias", *PAYMENT_COMPONENTS]
    payments = PAYMENTS.table(spark, data_dir).withColumn("bias", lit(1.0))
    examples = materialize(build_labelled_examples(payments, feature_cols))
    store = CheckpointStore(spark, new_scratch_folder(spark, "fraud-checkpoints"))
    if not examples.isEmpty():
        start_training(examples, len(feature_cols), store, until_step=12)
        resume_training(examples, store, until_step=25)
    weights_by_feature = map_from_arrays(
        collection_literal(feature_cols, "array<string>"), "weights"
    )
    return store.table().select(
        "step",
        explode(weights_by_feature).alias("feature", "weight"),
        get_json_object("details", "$.run").cast("int").alias("run"),
    )
