"""Model evaluation metrics. Every metric is exact and computed by aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    map_from_entries,
    rint,
    row_number,
    size,
    sqrt,
    struct,
    when,
)

from trainyard.execution import materialize
from trainyard.functions.core import ColumnOrName, as_column, collection_literal
from trainyard.operators.ordering import with_running_sums
from trainyard.operators.selection import union_with_source

# Clip probabilities to this minimum so log loss stays finite for confident wrong predictions.
_MIN_PROBABILITY = 1e-15

_RATE_EXPRESSIONS = (
    "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0) AS accuracy",
    "coalesce(try_divide(tp, tp + fp), 0) AS precision",
    "coalesce(try_divide(tp, tp + fn), 0) AS recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
)


def _class_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    is_positive = (col(label_col) == 1).cast("long")
    return df.dropna(subset=[label_col, score_col]).select(
        *by,
        col(score_col).alias("score"),
        is_positive.alias("positives"),
        (1 - is_positive).alias("negatives"),
    )


def _confusion_counts_sql(threshold: float) -> str:
    """Build the SQL aggregate for TP, FP, FN and TN, predicting class 1 above ``threshold``."""
    above_threshold = f"score > {threshold}D"
    return f"""struct(
        {threshold}D AS threshold,
        coalesce(sum(if({above_threshold}, positives, 0)), 0) AS tp,
        coalesce(sum(if({above_threshold}, negatives, 0)), 0) AS fp,
        coalesce(sum(if({above_threshold}, 0, positives)), 0) AS fn,
        coalesce(sum(if({above_threshold}, 0, negatives)), 0) AS tn)"""


def binary_report(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``n``, confusion counts, accuracy, precision, recall, F1, AUC and log loss per group.

    Class 1 is predicted where the score, a probability, is strictly above ``threshold``. Rates with
    a zero denominator are 0. AUC counts tied pairs as 0.5 and is null if only one class is present.
    """
    score_counts_df = materialize(
        _class_counts(df, label_col, score_col, by)
        .groupBy(*by, "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    cumulative_df = with_running_sums(
        score_counts_df, {"negatives_so_far": col("negatives")}, ["score"], by
    )
    auc_sql = """try_divide(
        sum(positives * (negatives_so_far - negatives / 2)),
        double(sum(positives)) * sum(negatives))"""
    log_loss_sql = f"""-sum(
        positives * ln(greatest(score, {_MIN_PROBABILITY}D))
        + negatives * ln(greatest(1 - score, {_MIN_PROBABILITY}D))
    ) / sum(positives + negatives)"""
    return (
        cumulative_df.groupBy(*by)
        .agg(
            expr(_confusion_counts_sql(threshold)).alias("outcomes"),
            expr(auc_sql).alias("auc"),
            expr(log_loss_sql).alias("log_loss"),
        )
        .select(*by, "outcomes.*", "auc", "log_loss")
        .selectExpr(
            *by,
            "tp + fp + fn + tn AS n",
            "tp",
            "fp",
            "fn",
            "tn",
            *_RATE_EXPRESSIONS,
            "auc",
            "log_loss",
        )
    )


def threshold_sweep(
    df: DataFrame, label_col: str, score_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion counts and rates at each ``threshold`` in a single pass."""
    confusion_counts = expr(
        f"array({', '.join(map(_confusion_counts_sql, thresholds))})"
    )
    counts_df = _class_counts(df, label_col, score_col).agg(
        confusion_counts.alias("outcomes")
    )
    return counts_df.select(inline("outcomes")).selectExpr("*", *_RATE_EXPRESSIONS)


def accuracy_report(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``accuracy``, precision@1 and recall@1 per group.

    With one label and one prediction per example, the three metrics are equal.
    """
    accuracy = avg((col(label_col) == col(prediction_col)).cast("int"))
    metric_names = ("accuracy", "precision_at_1", "recall_at_1")
    return df.groupBy(*by).agg(
        count("*").alias("n"), *(accuracy.alias(name) for name in metric_names)
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, classes: Sequence
) -> DataFrame:
    """Compute ``n`` and its row ``share`` per (``actual``, ``predicted``) pair, including zeros."""
    class_array = collection_literal(
        list(classes), f"array<{df.schema[label_col].dataType.simpleString()}>"
    )
    counts_df = (
        df.groupBy(
            col(label_col).alias("actual"), col(prediction_col).alias("predicted")
        )
        .count()
        .groupBy("actual")
        .agg(
            map_from_entries(collect_list(struct("predicted", "count"))).alias("cells"),
            F.sum("count").alias("total"),
        )
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(explode(class_array).alias("actual"))
        .join(counts_df, "actual", "left")
        .withColumn("predicted", explode(class_array))
        .withColumn("n", expr("coalesce(try_element_at(cells, predicted), 0)"))
        .selectExpr("actual", "predicted", "n", "n / total AS share")
    )


def multiclass_report(
    df: DataFrame, class_id_col: str, log_probs_col: str, ks: Sequence[int] = (1,)
) -> DataFrame:
    """Compute ``n``, ``precision`` and ``recall`` at each ``k``, and the mean ``cross_entropy``.

    Ties between classes are broken in favour of the lower class id.
    """
    examples_df = df.select(
        col(class_id_col).cast("int").alias("truth"), col(log_probs_col).alias("scores")
    ).selectExpr(
        "scores[truth] AS own",
        """size(filter(scores, (score, id) ->
            score > scores[truth] OR score = scores[truth] AND id < truth)) AS ahead""",
    )
    recalls_sql = ", ".join(
        f"struct({k} AS k, avg(int(ahead < {k})) AS recall)" for k in ks
    )
    return (
        examples_df.selectExpr(
            "count(*) AS n", "-avg(own) AS loss", f"array({recalls_sql}) AS ks"
        )
        .selectExpr("n", "loss", "inline(ks)")
        .selectExpr(
            "k", "n", "recall / k AS precision", "recall", "loss AS cross_entropy"
        )
    )


def rmse(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the root mean squared error aggregate, skipping rows where either value is null."""
    error = as_column(prediction) - as_column(actual)
    return sqrt(avg(error * error))


def rating_errors(
    df: DataFrame, prediction_col: str = "prediction", actual_col: str = "actual"
) -> DataFrame:
    """Compute RMSE overall, with predictions rounded half to even, and excluding unrated zeros."""
    nonzero_rating = when(col(actual_col) != 0, col(actual_col))
    return df.agg(
        count("*").alias("n"),
        rmse(prediction_col, actual_col).alias("rmse"),
        rmse(rint(prediction_col), actual_col).alias("rmse_rounded"),
        count(nonzero_rating).alias("n_rated"),
        rmse(prediction_col, nonzero_rating).alias("masked_rmse"),
    )


def masked_loss(
    tokens_df: DataFrame, target_col: str, log_prob_col: str, padding
) -> DataFrame:
    """Compute ``n_masked`` and the mean cross-entropy ``loss``, ignoring ``padding`` targets."""
    return tokens_df.filter(col(target_col) != padding).agg(
        count("*").alias("n_masked"), (0 - avg(log_prob_col)).alias("loss")
    )


def mark_best_epoch(history_df: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Add ``is_best`` for each run's ``epoch`` with the highest metric; the earliest wins ties."""
    window = Window.partitionBy(*by).orderBy(desc(metric), "epoch")
    return history_df.withColumn("is_best", row_number().over(window) == 1)


def rank_models(report_df: DataFrame, metric: str) -> DataFrame:
    """Add ``place``, the rank by descending metric, to a per-model report. Ties share a rank."""
    collected_df = report_df.agg(collect_list(struct("*")).alias("_models"))
    better_models = F.filter("_models", lambda other: other[metric] > col(metric))
    return (
        collected_df.select(inline("_models"), "_models")
        .withColumn("place", size(better_models) + 1)
        .drop("_models")
    )


def pivot_best_metrics(
    reports: Mapping[str, DataFrame], by: str, metric: str
) -> DataFrame:
    """Pivot to one row per ``by`` value and one column per report, holding its highest metric."""
    combined_df = union_with_source(
        {name: df.select(by, metric) for name, df in reports.items()}, "strategy"
    )
    return combined_df.groupBy(by).pivot("strategy", list(reports)).max(metric)
