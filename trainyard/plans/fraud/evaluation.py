"""Profile the fraud labels and evaluate fraud classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.models.classifiers import TrainingSet
from trainyard.models.inspection import predict_decision_grid
from trainyard.operators.metrics import binary_report, threshold_sweep
from trainyard.operators.profiles import class_distribution
from trainyard.plans.fraud.model import build_labelled_examples, scorecard_probability
from trainyard.sources.datasets import PAYMENTS


def _scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = build_labelled_examples(PAYMENTS.table(spark, data_dir), ["v14"])
    return examples.select(
        "label", scorecard_probability(col("features")[0]).alias("score")
    )


def fraud_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each label to show the class imbalance."""
    return class_distribution(PAYMENTS.table(spark, data_dir), "is_fraud")


def fraud_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scorecard's confusion counts, rates, AUC and log loss on all labelled payments."""
    return binary_report(_scorecard_scores(spark, data_dir), "label", "score")


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scorecard's false negatives and false positives at thresholds from 10% to 90%."""
    thresholds = [percent / 100 for percent in range(10, 100, 10)]
    sweep = threshold_sweep(
        _scorecard_scores(spark, data_dir), "label", "score", thresholds
    )
    return sweep.selectExpr(
        "int(rint(threshold * 100)) AS threshold_pct", "* EXCEPT (threshold)"
    )


def fraud_decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision regions of a shallow tree fitted on v4 and v14, as a 200x200 grid."""
    examples = build_labelled_examples(PAYMENTS.table(spark, data_dir), ["v4", "v14"])
    min_max_exprs = (
        f"struct(min(features[{axis}]), max(features[{axis}]))" for axis in range(2)
    )
    count, *ranges = examples.selectExpr("count(*)", *min_max_exprs).first()
    if not count:
        return spark.createDataFrame(
            [], "i int, j int, v4 double, v14 double, prediction int"
        )
    tree = TrainingSet(examples, "payment_id", width=2).fit_tree(depth=3)
    grid = predict_decision_grid(spark, tree, ranges)
    return grid.selectExpr(
        "i", "j", "features[0] AS v4", "features[1] AS v14", "prediction"
    )
