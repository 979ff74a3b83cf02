"""Classify previously unseen images that are uploaded with their pixel data."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from trainyard.functions.pictures import is_valid_image, drop_alpha_channel
from trainyard.models.softmax import SoftmaxLayer
from trainyard.plans.images.backbone import Backbone
from trainyard.sources.datasets import IMAGES
from trainyard.streaming.runner import read_output, read_stream, run_stream

_RESPONSE_SCHEMA = "file_path string, status string, top_labels array<string>, probabilities array<double>"


def classify_uploads(
    spark: SparkSession,
    uploads: str,
    backbone: Backbone,
    model: str,
    output: str,
    top: int = 5,
    poll_seconds: int = 0,
) -> DataFrame:
    """Predict the top-k labels for each upload with a frozen backbone and a saved softmax head.

    Images of any size are classified from their pixels alone, ignoring the alpha channel. Those
    that are incomplete, out of range or not grayscale, RGB or RGBA get a 'bad_request' status and
    are quarantined. The stream is stateless and has no joins, so its cost does not grow with the
    number of uploads already processed.
    """
    head = SoftmaxLayer.load(spark, model)
    is_valid = is_valid_image(min_side=1, channels=(1, 3, 4))

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        features_df = backbone.outputs(
            batch_df.filter(is_valid).withColumns(drop_alpha_channel())
        )
        classified_df = (
            head.classify(features_df, top)
            .drop("features")
            .withColumn("status", lit("ok"))
        )
        rejected_df = batch_df.filter(~is_valid).select(
            "file_path", lit("bad_request").alias("status")
        )
        responses_df = rejected_df.unionByName(classified_df, allowMissingColumns=True)
        return {
            "responses": responses_df.write.format("json"),
            "quarantine": batch_df.filter(~is_valid).write.format("parquet"),
        }

    run_stream(
        read_stream(spark, IMAGES, uploads),
        output,
        build_writers,
        poll_seconds=poll_seconds,
    )
    return read_output(spark, output, "responses", _RESPONSE_SCHEMA, "json").drop(
        "batch"
    )
