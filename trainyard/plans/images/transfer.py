"""Transfer learning: train classifier heads on top of a frozen feature extractor."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trainyard.execution import run_concurrently, create_local_df, materialize
from trainyard.functions.pictures import LUMINANCE_WEIGHTS
from trainyard.models.checkpoints import Checkpoint, CheckpointStore
from trainyard.models.classifiers import TrainingSet, with_predicted_class
from trainyard.models.probe import ProbeTrainingConfig, fit_probe, evaluate_probe_epochs
from trainyard.operators.encoding import sorted_classes
from trainyard.operators.metrics import (
    accuracy_report,
    pivot_best_metrics,
    mark_best_epoch,
)
from trainyard.operators.selection import union_with_source
from trainyard.plans.images.features import (
    GRID_FEATURES,
    split_features_by_file_name,
    encode_labels,
)
from trainyard.sources.datasets import IMAGES
from trainyard.sources.sinks import write_report
from trainyard.storage import new_scratch_folder

_CELL_LUMINANCE = " + ".join(
    f"{w / 1000}D * features[at + {i}]" for i, w in enumerate(LUMINANCE_WEIGHTS)
)
_FEATURE_DIMS = {"colour": GRID_FEATURES, "gray": GRID_FEATURES // 3}


def train_final_layer(
    spark: SparkSession,
    pictures: str,
    output: str,
    epochs: int = ProbeTrainingConfig.epochs,
    learning_rate: float = ProbeTrainingConfig.learning_rate,
) -> DataFrame:
    """Train softmax layers on frozen colour and grayscale features, saving each one's best epoch.

    Returns the row count, accuracy and mean loss of both splits per ``dataset`` and ``epoch``.
    """
    classes, datasets = _build_datasets(IMAGES.read(spark, pictures))
    config = ProbeTrainingConfig(epochs=epochs, learning_rate=learning_rate)
    return _train_output_layers(spark, classes, datasets, config, output)


def _build_datasets(pictures: DataFrame) -> tuple[list[str], dict[str, DataFrame]]:
    """Return the class names and the train/val examples with colour and grayscale features."""
    features = split_features_by_file_name(pictures)
    classes = sorted_classes(features, "label")
    colour_df = materialize(encode_labels(features, classes))
    gray_features = expr(
        f"transform(sequence(0, size(features) - 1, 3), at -> {_CELL_LUMINANCE})"
    )
    return classes, {
        "colour": colour_df,
        "gray": colour_df.withColumn("features", gray_features),
    }


def _train_output_layers(
    spark: SparkSession,
    classes: list[str],
    datasets: dict[str, DataFrame],
    training: ProbeTrainingConfig,
    output: str,
) -> DataFrame:
    fit_tasks = (
        partial(fit_probe, examples.filter("split = 'train'"), len(classes), training)
        for examples in datasets.values()
    )
    layers = dict(zip(datasets, run_concurrently(spark, *fit_tasks)))
    eval_dfs = {
        name: evaluate_probe_epochs(datasets[name], layers[name], "split")
        for name in datasets
    }
    eval_results = materialize(union_with_source(eval_dfs, "dataset"))
    history = _build_epoch_history(eval_results, list(datasets), training.epochs)
    history = materialize(mark_best_epoch(history, "val_accuracy", ["dataset"]))

    def save_best_checkpoints() -> None:
        for best in history.filter("is_best").collect():
            metadata = {"classes": classes, "val_accuracy": best.val_accuracy}
            store = CheckpointStore(spark, f"{output}/models/{best.dataset}")
            store.save(
                Checkpoint(best.epoch, layers[best.dataset][best.epoch - 1], metadata)
            )

    confusion_counts = eval_results.filter("split = 'val'").drop("split", "loss")
    run_concurrently(
        spark,
        save_best_checkpoints,
        lambda: write_report(confusion_counts, output, "confusion"),
        lambda: write_report(history, output, "epochs"),
    )
    return history


def _build_epoch_history(
    eval_results: DataFrame, datasets: list[str], epochs: int
) -> DataFrame:
    metric_exprs = []
    for split in ("train", "val"):
        n_total = f"sum(if(split = '{split}', n, 0))"
        n_correct = f"sum(if(split = '{split}' AND label = prediction, n, 0))"
        metric_exprs += [
            f"{n_total} AS n_{split}",
            f"coalesce(try_divide({n_correct}, {n_total}), 0) AS {split}_accuracy",
            f"try_divide(sum(if(split = '{split}', loss, 0)), {n_total}) AS {split}_loss",
        ]
    expected_keys = ((name, epoch + 1) for name in datasets for epoch in range(epochs))
    return (
        create_local_df(
            eval_results.sparkSession, expected_keys, "dataset string, epoch int"
        )
        .unionByName(eval_results, allowMissingColumns=True)
        .groupBy("dataset", "epoch")
        .agg(*map(expr, metric_exprs))
    )


def image_transfer_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a final layer on frozen features for 15 epochs and return the accuracy per epoch."""
    output = new_scratch_folder(spark, "final-layer")
    return train_final_layer(spark, IMAGES.path(data_dir), output).select(
        "dataset",
        "epoch",
        "n_train",
        "n_val",
        "train_accuracy",
        "val_accuracy",
        "is_best",
    )


def image_transfer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best validation accuracy per dataset with and without a hidden layer."""
    classes, datasets = _build_datasets(IMAGES.table(spark, data_dir))
    output = new_scratch_folder(spark, "transfer-leaderboard")

    def fit_and_evaluate_mlp(name: str) -> DataFrame:
        train, validation = (
            datasets[name].filter(col("split") == s) for s in ("train", "val")
        )
        network = TrainingSet(
            train, "file_path", _FEATURE_DIMS[name], len(classes)
        ).fit_network()
        return accuracy_report(
            with_predicted_class(validation, network), "label", "prediction"
        )

    history, *reports = run_concurrently(
        spark,
        partial(
            _train_output_layers,
            spark,
            classes,
            datasets,
            ProbeTrainingConfig(),
            output,
        ),
        *(partial(fit_and_evaluate_mlp, name) for name in datasets),
    )
    metrics_by_strategy = {
        "final_layer": history.withColumnRenamed("val_accuracy", "accuracy"),
        "hidden_layer": union_with_source(dict(zip(datasets, reports)), "dataset"),
    }
    return pivot_best_metrics(metrics_by_strategy, "dataset", "accuracy")
