"""Serve classification requests for images in an existing collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit

from trainyard.execution import lookup_table
from trainyard.functions.payloads import extract_string_field
from trainyard.models.centroids import CentroidClassifier
from trainyard.models.softmax import SoftmaxLayer
from trainyard.plans.images.backbone import Backbone
from trainyard.plans.images.classifying import publish_class_means
from trainyard.plans.images.features import extract_labelled_features
from trainyard.sources.datasets import IMAGES, REQUESTS
from trainyard.storage import new_scratch_folder
from trainyard.streaming.runner import (
    deduplicate_requests,
    read_output,
    read_request_stream,
    run_stream,
)

ROUTE = "/classify_image"


def classify_pictures(
    spark: SparkSession,
    requests: str,
    pictures: str,
    model: str,
    output: str,
    base_url: str = "http://img.invalid/",
    top: int = 5,
    poll_seconds: int = 0,
    remember_days: float | None = None,
    *,
    backbone: Backbone | None = None,
) -> DataFrame:
    """Respond to each request with the top-k labels for the image at its URL.

    The collection is served under ``base_url``. Predictions are precomputed, so each micro-batch
    joins to a narrow lookup table rather than decoding pixels. ``model`` is the path to the class
    centroids or, with a ``backbone``, to the classification head trained on its outputs.
    """
    images_df = IMAGES.read(spark, pictures)
    if backbone is None:
        top_labels = CentroidClassifier.load(spark, model).best_labels(top)
        classified_df = extract_labelled_features(images_df).withColumn(
            "top_labels", top_labels
        )
    else:
        classified_df = SoftmaxLayer.load(spark, model).classify(
            backbone.features(images_df), top
        )
    url = concat(lit(base_url), "file_path").alias("url")
    label_lookup_df = lookup_table(
        classified_df.select(url, col("top_labels").alias("labels"))
    )
    status_expr = """CASE
        WHEN url IS NULL THEN 'bad_request' WHEN labels IS NULL THEN 'not_found' ELSE 'ok'
    END AS status"""

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        responses_df = batch_df.join(label_lookup_df, "url", "left").selectExpr(
            "request_id", status_expr, "labels"
        )
        return {
            "responses": responses_df.write.format("json"),
            "quarantine": batch_df.filter("url IS NULL")
            .drop("url")
            .write.format("parquet"),
        }

    requests_df = read_request_stream(spark, requests, ROUTE).select(
        "request_id", "payload"
    )
    deduplicated_df = deduplicate_requests(requests_df, remember_days)
    parsed_df = deduplicated_df.withColumn(
        "url", extract_string_field("payload", "url")
    )
    run_stream(parsed_df, output, build_writers, poll_seconds=poll_seconds)
    schema = "request_id long, status string, labels array<string>"
    return read_output(spark, output, "responses", schema, "json").drop("batch")


def image_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the class centroids of all images, then return each request's status and labels."""
    output = new_scratch_folder(spark, "picture-labels")
    images_path = IMAGES.path(data_dir)
    publish_class_means(spark, images_path, f"{output}/model")
    return classify_pictures(
        spark, REQUESTS.path(data_dir), images_path, f"{output}/model", output
    )
