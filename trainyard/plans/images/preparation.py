"""Split, convert and augment an image dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    sequence,
    substring,
    when,
)

from trainyard.execution import run_concurrently, repartition_if_small
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.functions.labels import folder_label
from trainyard.functions.picture_augment import ImageAugmenter
from trainyard.functions.pictures import (
    KERNELS,
    apply_kernel,
    to_grayscale,
    is_valid_image,
    to_model_tensors,
)
from trainyard.operators.encoding import sorted_classes, with_class_id
from trainyard.operators.profiles import class_distribution
from trainyard.operators.splits import ordered_class_split
from trainyard.sources.datasets import IMAGES, is_parquet_table
from trainyard.sources.files import scan_labelled_files
from trainyard.sources.sinks import quarantine, write_report, write_table
from trainyard.storage import new_scratch_folder

# Maximum label length that fits a 255-byte folder name with a class id, for any characters.
_MAX_FOLDER_NAME = 58


def class_folder_name() -> Column:
    """Return ``label``, truncated and suffixed with ``class_id`` for uniqueness if too long."""
    truncated = concat_ws("~", substring("label", 1, _MAX_FOLDER_NAME), "class_id")
    return when(length("label") <= _MAX_FOLDER_NAME, col("label")).otherwise(truncated)


def split_picture_folder(
    spark: SparkSession,
    pictures: str,
    output: str,
    train_share: float = 0.8,
    val_share: float = 0.2,
) -> DataFrame:
    """Split each class by file name and write the images partitioned by split and class.

    Files read from a directory tree are copied as raw bytes, without decoding.
    """
    if is_parquet_table(pictures):
        files = IMAGES.read(spark, pictures).withColumn(
            "label", folder_label("file_path")
        )
    else:
        files = scan_labelled_files(spark, pictures)
    files = files.filter("label IS NOT NULL")
    fractions = {"train": train_share, "val": val_share}
    split_df = ordered_class_split(files, "label", ["file_path"], fractions)
    split_df = with_class_id(split_df, "label", sorted_classes(files, "label"))
    # Partition folder names cannot represent every label, so keep the label as a separate column.
    output_df = split_df.withColumn("class", class_folder_name())
    written_df = write_table(output_df, f"{output}/pictures", ["split", "class"])
    write_report(class_distribution(written_df, "label", ["split"]), output, "files")
    new_path = concat_ws("/", "split", "file_path").alias("new_path")
    return written_df.select("file_path", "label", "class_id", "split", new_path)


def convert_to_grayscale(spark: SparkSession, pictures: str, output: str) -> DataFrame:
    """Write a grayscale copy of a dataset, preserving file paths, and quarantine invalid images."""
    images = IMAGES.read(spark, pictures)
    valid_df = repartition_if_small(images.filter(is_valid_image()))
    grayscale_df = valid_df.withColumns({"pixels": to_grayscale(), "channels": lit(1)})
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(grayscale_df, IMAGES.path(output)),
        lambda: quarantine(images.filter(~is_valid_image()), output),
    )
    return written_df.drop("channels")


def augment_pictures(
    spark: SparkSession, pictures: str, copies: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``copies`` randomly augmented, labelled copies of each valid image."""
    augmented = ImageAugmenter().pixels(
        KeyedRandom(seed, "picture", "file_path", "copy_no").bits()
    )
    return (
        repartition_if_small(IMAGES.read(spark, pictures).filter(is_valid_image()))
        .withColumn("copy_no", explode(sequence(lit(1), lit(copies), lit(1))))
        .select(
            "file_path",
            "copy_no",
            folder_label("file_path").alias("label"),
            "height",
            "width",
            "channels",
            augmented.alias("pixels"),
        )
    )


def prepare_tensors(
    spark: SparkSession,
    pictures: str,
    resize: int = 256,
    crop: int = 224,
    training_seed: int | None = None,
) -> DataFrame:
    """Resize and crop each valid image into normalized RGB and raw BGR input tensors.

    Uses a center crop, or a random crop with a 50% horizontal flip if ``training_seed`` is set.
    """
    seed = (
        None
        if training_seed is None
        else KeyedRandom(training_seed, "crop", "file_path").bits()
    )
    tensors = to_model_tensors(resize, crop, [(True, False), (False, True)], seed)
    tensor_size = 3 * crop**2
    valid_df = repartition_if_small(
        IMAGES.read(spark, pictures).filter(is_valid_image())
    )
    return valid_df.withColumn("both", tensors).select(
        "file_path",
        F.slice("both", 1, tensor_size).alias("rgb_normalized"),
        F.slice("both", tensor_size + 1, tensor_size).alias("bgr_raw"),
    )


def image_folder_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's class, split and new path, using 80% of each class for training."""
    output = new_scratch_folder(spark, "picture-splits")
    return split_picture_folder(spark, IMAGES.path(data_dir), output)


def image_grayscale_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid images in grayscale."""
    output = new_scratch_folder(spark, "gray-pictures")
    return convert_to_grayscale(spark, IMAGES.path(data_dir), output)


def image_random_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four copies of each image with random flip, crop, warp, noise and brightness."""
    return augment_pictures(spark, IMAGES.path(data_dir))


def image_tensor_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to 14x14 input tensors in normalized RGB and raw BGR."""
    return prepare_tensors(spark, IMAGES.path(data_dir), resize=16, crop=14)


def image_training_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to 14x14 training tensors with a random crop and 50% horizontal flip."""
    pictures = IMAGES.path(data_dir)
    return prepare_tensors(
        spark, pictures, resize=16, crop=14, training_seed=DEFAULT_SEED
    )


def image_edge_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sharpening, Laplacian and two Sobel filters to each valid image."""
    filtered_cols = (
        apply_kernel(kernel).alias(name) for name, kernel in KERNELS.items()
    )
    valid_df = repartition_if_small(
        IMAGES.table(spark, data_dir).filter(is_valid_image())
    )
    return valid_df.select("file_path", *filtered_cols).unpivot(
        "file_path", None, "kernel", "pixels"
    )
