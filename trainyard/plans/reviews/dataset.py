"""Build labelled, cleaned and class-balanced datasets from raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.execution import run_concurrently, materialize, repartition_if_small
from trainyard.functions.core import is_finite
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.functions.labels import NEUTRAL_LABEL, stars_to_label
from trainyard.functions.markup import clean_html
from trainyard.operators.profiles import class_distribution
from trainyard.operators.selection import filter_longer_than
from trainyard.operators.splits import balanced_split
from trainyard.sources.datasets import REVIEW_DUMP
from trainyard.sources.sinks import write_json_lines, write_report
from trainyard.storage import new_scratch_folder

RAW_VIEW = "raw_reviews"


def label_review_polarity(reviews: DataFrame) -> DataFrame:
    """Return the non-neutral reviews, with ``label`` 0 for negative and 1 for positive."""
    labelled = reviews.filter(is_finite("overall")).withColumn(
        "label", stars_to_label("overall")
    )
    return labelled.filter(col("label") != NEUTRAL_LABEL).drop("overall")


def build_review_dataset(
    spark: SparkSession,
    reviews: str,
    output: str,
    min_length: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean JSON reviews and write class-balanced train and test sets.

    Only reviews longer than ``min_length`` after cleaning are kept. The raw reviews are registered
    as the temporary view ``raw_reviews`` for SQL queries.
    """
    raw_reviews = REVIEW_DUMP.read(spark, reviews)
    raw_reviews.createOrReplaceTempView(RAW_VIEW)
    cleaned = repartition_if_small(raw_reviews).select(
        "review_id",
        stars_to_label("overall").alias("label"),
        clean_html("summary", "review_text").alias("sentences"),
    )
    long_reviews = filter_longer_than(materialize(cleaned), "sentences", min_length)
    dataset = balanced_split(long_reviews, "review_id", "label", seed=seed)
    train_test_reviews = dataset.filter("split != 'unused'").drop("review_id")
    run_concurrently(
        spark,
        lambda: write_json_lines(
            train_test_reviews, f"{output}/sets", partition_by=["split"]
        ),
        lambda: write_report(
            class_distribution(long_reviews, "label"), output, "labels"
        ),
    )
    return dataset


def review_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned review with its label and split (train, test or unused)."""
    output = new_scratch_folder(spark, "review-dataset")
    return build_review_dataset(spark, REVIEW_DUMP.path(data_dir), output)
