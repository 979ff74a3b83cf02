"""Extract image features and embed them in two dimensions with t-SNE."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trainyard.execution import run_concurrently, materialize
from trainyard.functions.labels import folder_label
from trainyard.functions.pictures import grid_means, is_valid_image
from trainyard.operators.encoding import with_class_id
from trainyard.operators.ordering import with_position
from trainyard.operators.splits import ordered_class_split
from trainyard.operators.tsne import TsneConfig, fit_tsne
from trainyard.sources.datasets import IMAGES
from trainyard.sources.sinks import write_report, write_table
from trainyard.storage import new_scratch_folder

# Returns a column expression that maps an image to an array of doubles. For a pretrained network,
# combine ``batch_infer`` with ``to_model_tensor``.
FeatureModel = Callable[[], Column]

# The default feature model outputs mean red, green and blue values for each of 16 grid cells.
GRID_FEATURES = 48


def extract_labelled_features(
    pictures: DataFrame, feature_model: FeatureModel = grid_means
) -> DataFrame:
    """Return ``file_path``, ``label`` and ``features`` for valid images in a class folder."""
    labelled_df = pictures.withColumn("label", folder_label("file_path"))
    valid_df = labelled_df.filter(col("label").isNotNull() & is_valid_image())
    return valid_df.select("file_path", "label", feature_model().alias("features"))


def split_features_by_file_name(
    pictures: DataFrame, feature_model: FeatureModel = grid_means
) -> DataFrame:
    """Extract labelled features and split each class 80/20 into 'train' and 'val' by file path."""
    features = materialize(extract_labelled_features(pictures, feature_model))
    return ordered_class_split(
        features, "label", ["file_path"], {"train": 0.8, "val": 0.2}
    )


def encode_labels(features: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace each ``label`` with its index in ``classes``."""
    indexed_df = with_class_id(features, "label", classes)
    return indexed_df.drop("label").withColumnRenamed("class_id", "label")


def sample_features(
    pictures: DataFrame,
    max_per_class: int = 5000,
    feature_model: FeatureModel = grid_means,
) -> DataFrame:
    """Extract features and flag the first ``max_per_class`` rows of each class as ``in_sample``."""
    features = materialize(extract_labelled_features(pictures, feature_model))
    return with_position(features, ["file_path"], ["label"]).selectExpr(
        "file_path",
        "label",
        "position + 1 AS class_rank",
        f"position < {max_per_class} AS in_sample",
        "features",
    )


def lay_out_pictures(
    spark: SparkSession,
    pictures: str,
    output: str,
    perplexity: float = 10.0,
    sweeps: int = TsneConfig.sweeps,
    *,
    feature_model: FeatureModel = grid_means,
) -> DataFrame:
    """Write t-SNE coordinates for each image and report the divergence during optimization.

    The result is empty if there are too few images for the required number of neighbours.
    """
    config = TsneConfig(perplexity=perplexity, sweeps=sweeps)
    features = materialize(
        extract_labelled_features(IMAGES.read(spark, pictures), feature_model)
    )
    if features.count() <= config.neighbours:
        features = features.filter(lit(False))
    embedding = fit_tsne(features, config, "features")
    coordinates, _ = run_concurrently(
        spark,
        lambda: write_table(embedding.points.drop("features"), f"{output}/layout"),
        lambda: write_report(embedding.history, output, "divergence"),
    )
    return coordinates


def image_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's features and whether it is included in the per-class sample."""
    return sample_features(IMAGES.table(spark, data_dir))


def image_tsne_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D t-SNE embedding that places similar images close together."""
    return lay_out_pictures(
        spark, IMAGES.path(data_dir), new_scratch_folder(spark, "picture-layout")
    )
