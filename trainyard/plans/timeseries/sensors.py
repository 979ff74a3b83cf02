"""Data augmentation for three-axis motion sensor recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.draws import DEFAULT_SEED
from trainyard.operators import series_augment
from trainyard.sources.datasets import SENSOR_SAMPLES

AUGMENTATION_METHODS = {
    "jitter": series_augment.jitter,
    "scale": series_augment.scale,
    "magnitude_warp": series_augment.magnitude_warp,
    "time_warp": series_augment.time_warp,
    "rotate": series_augment.rotate,
    "permute": series_augment.permute_segments,
    "resample": series_augment.random_resample,
}


def augment_recordings(
    spark: SparkSession, samples: str, method: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply one of ``AUGMENTATION_METHODS`` to the samples. Each seed gives a different result."""
    if method not in AUGMENTATION_METHODS:
        raise ValueError(
            f"the method must be one of {list(AUGMENTATION_METHODS)}, got {method!r}"
        )
    indexed_samples = series_augment.number_samples(SENSOR_SAMPLES.read(spark, samples))
    return AUGMENTATION_METHODS[method](indexed_samples, seed=seed).drop("n")


def sensor_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add simulated sensor noise to the recordings."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "jitter")


def sensor_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each axis of the recordings to simulate small differences in gain."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "scale")


def sensor_magnitude_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply magnitude warping to simulate smooth gain drift on each axis."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "magnitude_warp")


def sensor_time_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply time warping to simulate motion that speeds up and slows down."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "time_warp")


def sensor_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the recordings to simulate a different sensor orientation."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "rotate")


def sensor_segment_permute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recording into four random segments and randomly permute them."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "permute")


def sensor_random_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each recording from up to 1,000 random samples per axis."""
    return augment_recordings(spark, SENSOR_SAMPLES.path(data_dir), "resample")
