"""Transfer learning on features from a frozen, user-supplied backbone model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from trainyard.execution import repartition_if_small
from trainyard.functions.labels import folder_label
from trainyard.functions.pictures import is_valid_image, to_model_tensor
from trainyard.models.inference import batch_infer
from trainyard.models.softmax import SoftmaxLayer
from trainyard.operators.metrics import accuracy_report
from trainyard.operators.splits import ordered_class_split
from trainyard.sources.datasets import IMAGES
from trainyard.sources.sinks import quarantine, write_report, write_table


@dataclass(frozen=True)
class Backbone:
    """A frozen model. ``load`` returns a function mapping normalized RGB batches to features."""

    load: Callable[[], Callable]
    resize: int = 256
    crop: int = 224
    batch_size: int = 64

    def outputs(self, images: DataFrame) -> DataFrame:
        """Return ``file_path`` and ``features``. Expects valid gray or RGB images of any size."""
        features_col = batch_infer(
            self.load, to_model_tensor(self.resize, self.crop), self.batch_size
        )
        return repartition_if_small(images).select(
            "file_path", features_col.alias("features")
        )

    def features(self, images: DataFrame) -> DataFrame:
        """Return ``file_path``, ``label`` (null if no folder) and ``features`` for valid images."""
        features_df = self.outputs(images.filter(is_valid_image()))
        return features_df.select(
            "file_path", folder_label("file_path").alias("label"), "features"
        )


def run_transfer_learning(
    spark: SparkSession, pictures: str, backbone: Backbone, output: str, top_k: int = 5
) -> DataFrame:
    """Train a softmax head on the first 80% of each class and classify every valid image.

    Saves features to ``output/features`` and the head, also used in streaming, to ``output/model``.
    """
    images = IMAGES.read(spark, pictures)
    quarantine(images.filter(~is_valid_image()), output)
    features = write_table(backbone.features(images), f"{output}/features")
    labelled_df = ordered_class_split(
        features, "label", ["file_path"], {"train": 0.8, "val": 0.2}
    )
    unlabelled_df = features.filter("label IS NULL").withColumn("split", lit("new"))
    SoftmaxLayer.fit(labelled_df.filter("split = 'train'")).save(
        spark, f"{output}/model"
    )

    combined_df = labelled_df.unionByName(unlabelled_df).select(
        "file_path", "label", "split", "features"
    )
    predictions = SoftmaxLayer.load(spark, f"{output}/model").classify(
        combined_df, top_k
    )
    validation = predictions.filter("split = 'val'").withColumn(
        "best", get("top_labels", 0)
    )
    write_report(accuracy_report(validation, "label", "best"), output, "validation")
    return predictions
