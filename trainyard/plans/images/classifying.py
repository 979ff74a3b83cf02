"""Train and evaluate classifiers on image features."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from trainyard.execution import run_concurrently, create_local_df, materialize
from trainyard.functions.arrays import log_softmax
from trainyard.functions.core import collection_literal
from trainyard.models.centroids import CentroidClassifier
from trainyard.models.classifiers import Boosting, TrainingSet, with_predicted_class
from trainyard.operators.encoding import sorted_classes
from trainyard.operators.metrics import (
    accuracy_report,
    confusion_matrix,
    multiclass_report,
)
from trainyard.operators.selection import union_with_source
from trainyard.operators.splits import holdout
from trainyard.plans.images.features import (
    GRID_FEATURES,
    extract_labelled_features,
    split_features_by_file_name,
    encode_labels,
)
from trainyard.sources.datasets import IMAGES
from trainyard.sources.sinks import write_report, write_table
from trainyard.storage import new_scratch_folder

# Each function takes a training set and the maximum rounds (ensemble trees or network iterations).
CLASSIFIERS: dict[str, Callable[[TrainingSet, int], Transformer]] = {
    "network": lambda train, rounds: train.fit_network(hidden=[32], iterations=rounds),
    "forest": lambda train, rounds: train.fit_forest(rounds, depth=8, row_share=0.6),
    "boosted": lambda train, rounds: train.fit_boosted_multiclass(
        Boosting(rounds, learning_rate=0.3, min_leaf_rows=5)
    ),
}


def train_picture_classifiers(
    spark: SparkSession, pictures: str, output: str, rounds: int = 100
) -> DataFrame:
    """Fit all ``CLASSIFIERS`` on 6/7 of the images and report test accuracy on the rest."""
    features = extract_labelled_features(IMAGES.read(spark, pictures))
    features = materialize(holdout(features, "file_path", test_share=Fraction(1, 7)))
    train = features.filter("split = 'train'")
    classes = sorted_classes(train, "label")
    examples = encode_labels(train, classes)
    training_set = TrainingSet(examples, "file_path", GRID_FEATURES, len(classes))
    fit_tasks = (partial(fit, training_set, rounds) for fit in CLASSIFIERS.values())
    models = run_concurrently(spark, *fit_tasks)

    class_name = get(collection_literal(classes, "array<string>"), "prediction").alias(
        "prediction"
    )
    prediction_dfs = {
        name: with_predicted_class(features, model)
        for name, model in zip(CLASSIFIERS, models)
    }
    predictions = write_table(
        union_with_source(prediction_dfs, "model").select(
            "model", "file_path", "label", "split", class_name
        ),
        f"{output}/predictions",
    )
    test = predictions.filter("split = 'test'")
    write_report(
        accuracy_report(test, "label", "prediction", ["model"]), output, "test"
    )
    return predictions


def publish_class_means(spark: SparkSession, pictures: str, output: str) -> DataFrame:
    """Fit a nearest-centroid model on all images, save it for streaming, and return its classes."""
    model = CentroidClassifier.fit(
        extract_labelled_features(IMAGES.read(spark, pictures))
    )
    model.save(spark, output)
    return create_local_df(spark, enumerate(model.classes), "class_id int, name string")


def _fit_centroid_classifier(
    spark: SparkSession, data_dir: str
) -> tuple[CentroidClassifier, DataFrame]:
    features = split_features_by_file_name(IMAGES.table(spark, data_dir))
    model = CentroidClassifier.fit(features.filter("split = 'train'"))
    return model, features.filter("split = 'val'")


def image_classifiers_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's split and its neural network, forest and boosted tree predictions."""
    output = new_scratch_folder(spark, "picture-classifiers")
    return train_picture_classifiers(spark, IMAGES.path(data_dir), output)


def image_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-centroid classifier's confusion matrix on the validation set."""
    model, validation = _fit_centroid_classifier(spark, data_dir)
    predictions = validation.withColumn("prediction", model.best_labels(1)[0])
    return confusion_matrix(predictions, "label", "prediction", model.classes)


def image_multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest-centroid model's precision and recall at k=1, 3, 5 and cross-entropy."""
    model, validation = _fit_centroid_classifier(spark, data_dir)
    scored_df = validation.withColumn("scores", model.scores()).select(
        model.class_id("label").alias("class_id"),
        log_softmax("scores").alias("log_chances"),
    )
    return multiclass_report(scored_df, "class_id", "log_chances", ks=(1, 3, 5))
