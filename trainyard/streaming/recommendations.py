"""Predict a user's ratings for the movies listed in each streaming request."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, isnotnull, lit

from trainyard.execution import materialize
from trainyard.functions.payloads import parse_json_object, extract_rating_entries
from trainyard.models.recommender import RatingModel
from trainyard.plans.ratings.recommending import filter_explicit_ratings
from trainyard.sources.datasets import RATINGS, REQUESTS
from trainyard.storage import new_scratch_folder
from trainyard.streaming.runner import (
    deduplicate_requests,
    read_output,
    read_request_stream,
    run_stream,
)

ROUTE = "/recommend"

_PREDICTION_SCHEMA = "request_id long, movie_id long, user_id long, rating double, known boolean, prediction double"


def recommend(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    poll_seconds: int = 0,
    remember_days: float | None = None,
    from_posts: bool = False,
) -> DataFrame:
    """Respond to each request with a JSON map of predicted ratings, and quarantine malformed ones.

    Predictions use the model's stored user factors. With ``from_posts`` the factors are folded in
    from the ratings in each request instead, which also supports cold-start and anonymous users.
    """
    rating_model = RatingModel.load(spark, model)
    is_valid = isnotnull("entries") & (isnotnull("user_id") | lit(from_posts))
    prediction_map_expr = """map_from_entries(sort_array(collect_list(
        if(movie_id IS NULL, NULL, struct(movie_id, prediction))))) AS predictions"""

    def predict_ratings(entries_df: DataFrame) -> DataFrame:
        if not from_posts:
            return rating_model.predict(entries_df)
        # Treat each request as a separate new user, regardless of who sent it.
        fold_in_df = entries_df.withColumns(
            {"caller": col("user_id"), "user_id": col("request_id")}
        )
        scored_df = rating_model.fold_in(fold_in_df, fold_in_df).predict(fold_in_df)
        return scored_df.withColumn("user_id", col("caller")).drop("caller")

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        entries_df = (
            batch_df.filter(is_valid)
            .select("request_id", "user_id", inline_outer("entries"))
            .groupBy("request_id", "user_id", col("item_id").alias("movie_id"))
            .agg(F.max("rating").alias("rating"))
        )
        scored_df = materialize(predict_ratings(entries_df))
        has_prediction = col("prediction").isNotNull()
        predictions_df = scored_df.filter("movie_id IS NOT NULL").withColumn(
            "known", has_prediction
        )
        return {
            "predictions": predictions_df.write.format("parquet"),
            "responses": scored_df.groupBy("request_id")
            .agg(expr(prediction_map_expr))
            .write.format("json"),
            "quarantine": batch_df.filter(~is_valid)
            .drop("entries")
            .write.format("parquet"),
        }

    requests_df = read_request_stream(spark, requests, ROUTE).select(
        "request_id", "user_id", "payload"
    )
    deduplicated_df = deduplicate_requests(requests_df, remember_days)
    parsed_df = deduplicated_df.withColumn(
        "entries", extract_rating_entries(parse_json_object("payload"))
    )
    run_stream(parsed_df, output, build_writers, poll_seconds=poll_seconds)
    return read_output(spark, output, "predictions", _PREDICTION_SCHEMA).drop("batch")


def recommend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all explicit ratings; return a prediction per requested movie."""
    output = new_scratch_folder(spark, "recommendations")
    RatingModel.fit(filter_explicit_ratings(RATINGS.table(spark, data_dir))).save(
        f"{output}/model"
    )
    return recommend(spark, REQUESTS.path(data_dir), f"{output}/model", output)
