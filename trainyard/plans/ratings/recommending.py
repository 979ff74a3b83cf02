"""Train a rating model and evaluate its predictions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from trainyard.execution import run_concurrently, lookup_table, materialize
from trainyard.models.recommender import RatingModel
from trainyard.models.shortlists import TopKRecommender
from trainyard.operators.metrics import rating_errors
from trainyard.operators.ordering import with_position
from trainyard.plans.ratings.splitting import RATING_COLUMNS, hold_out_latest_ratings
from trainyard.sources.datasets import MOVIE_TITLES, RATINGS
from trainyard.sources.files import read_delimited, read_rating_triples
from trainyard.sources.sinks import write_delimited, write_report, write_table
from trainyard.storage import new_scratch_folder

_TIME_SPLIT_CONDITIONS = {"train": "NOT held_out", "holdout": "held_out"}
_ARRIVAL_SPLIT_CONDITIONS = {
    "train": "NOT is_new",
    "posted": "is_new AND NOT held_out",
    "wanted": "is_new AND held_out",
}


def filter_explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings in the range (0, 5]. Zero means that the user gave no rating."""
    return ratings.filter("rating > 0 AND rating <= 5")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated rows of user id, movie id, predicted rating and actual rating."""
    schema = "user_id long, movie_id long, prediction double, actual double"
    return read_delimited(spark, path, schema, separator="\t")


def measure_predictions(spark: SparkSession, predictions: str) -> DataFrame:
    """Compute the RMSE metrics for a prediction file."""
    return rating_errors(read_predictions(spark, predictions))


def train_recommender(
    spark: SparkSession, train: str, holdout: str, output: str
) -> DataFrame:
    """Fit and save a model on files of rating triples, then reload it and score the holdout set.

    Cold-start pairs, whose user or movie is missing from the training set, are dropped.
    """
    RatingModel.fit(read_rating_triples(spark, train)).save(f"{output}/model")
    model = RatingModel.load(spark, f"{output}/model")
    predictions = model.predict(read_rating_triples(spark, holdout))
    valid_predictions = predictions.dropna().select(
        "user_id", "movie_id", "prediction", "rating"
    )
    write_delimited(valid_predictions, f"{output}/predictions", "\t")
    write_report(measure_predictions(spark, f"{output}/predictions"), output, "errors")
    return read_predictions(spark, f"{output}/predictions")


def list_top_movies(
    spark: SparkSession, model: str, seen: str, length: int = 10
) -> DataFrame:
    """Return each user's top ``length`` movies from a saved model, excluding pairs in ``seen``."""
    ratings = read_rating_triples(spark, seen)
    return (
        TopKRecommender(length)
        .best_unseen(RatingModel.load(spark, model), ratings)
        .rows
    )


def predict_for_newcomers(
    spark: SparkSession, model: str, posted: str, wanted: str, output: str
) -> DataFrame:
    """Predict the rating triples in ``wanted`` for users unknown to a saved model.

    Each user is folded in from their ratings in ``posted`` only, without retraining the model.
    Unknown movies are dropped. The error against the actual ratings is written as a report.
    """
    target_ratings = read_rating_triples(spark, wanted).withColumnRenamed(
        "rating", "actual"
    )
    new_user_model = RatingModel.load(spark, model).fold_in(
        target_ratings, read_rating_triples(spark, posted)
    )
    predictions = (
        new_user_model.predict(target_ratings)
        .filter("prediction IS NOT NULL")
        .join(new_user_model.users, "user_id")
        .select("user_id", "movie_id", "n_posted", "prediction", "actual")
    )
    saved_predictions = write_table(predictions, f"{output}/predictions")
    write_report(rating_errors(saved_predictions), output, "errors")
    return saved_predictions


def recommender_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all users' earlier ratings and predict their later ones."""
    output = new_scratch_folder(spark, "recommender")
    train_path, holdout_path = _write_splits(
        _load_ratings_with_holdout_flag(spark, data_dir), _TIME_SPLIT_CONDITIONS, output
    )
    return train_recommender(spark, train_path, holdout_path, output)


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all users' earlier ratings and return each user's top 10 unseen movies and titles."""
    output = new_scratch_folder(spark, "top-movies")
    (train_path,) = _write_splits(
        _load_ratings_with_holdout_flag(spark, data_dir),
        {"train": "NOT held_out"},
        output,
    )
    RatingModel.fit(read_rating_triples(spark, train_path)).save(f"{output}/model")
    titles = lookup_table(
        MOVIE_TITLES.table(spark, data_dir).select("movie_id", "title")
    )
    return (
        list_top_movies(spark, f"{output}/model", train_path)
        .join(titles, "movie_id", "left")
        .select("user_id", "place", "movie_id", "title", "prediction")
    )


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the later ratings of the newest 20% of users with a model trained on the rest."""
    output = new_scratch_folder(spark, "newcomers")
    ratings = _load_ratings_with_holdout_flag(spark, data_dir)
    first_rating_times = lookup_table(
        ratings.groupBy("user_id").agg(F.min("rated_at").alias("since"))
    )
    ranked_users = with_position(first_rating_times, ["since", "user_id"], size="users")
    new_user_flags = ranked_users.selectExpr(
        "user_id", "position >= users - users DIV 5 AS is_new"
    )
    flagged_ratings = ratings.join(lookup_table(new_user_flags), "user_id")
    train_path, fold_in_path, target_path = _write_splits(
        flagged_ratings, _ARRIVAL_SPLIT_CONDITIONS, output
    )
    RatingModel.fit(read_rating_triples(spark, train_path)).save(f"{output}/model")
    return predict_for_newcomers(
        spark, f"{output}/model", fold_in_path, target_path, output
    )


def _load_ratings_with_holdout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest rating per user and movie, and flag each user's later ones as ``held_out``."""
    latest_ratings = (
        filter_explicit_ratings(RATINGS.table(spark, data_dir))
        .filter("rated_at IS NOT NULL")
        .groupBy("user_id", "movie_id")
        .agg(F.max(struct("rated_at", "rating_id", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.*")
    )
    return materialize(hold_out_latest_ratings(materialize(latest_ratings)))


def _write_splits(
    ratings: DataFrame, conditions: Mapping[str, str], output: str
) -> list[str]:
    """Write the rating triples matching each condition and return the output paths."""

    def write_split(name: str) -> str:
        write_delimited(
            ratings.filter(conditions[name]).select(*RATING_COLUMNS),
            f"{output}/{name}",
            "\t",
        )
        return f"{output}/{name}"

    return run_concurrently(
        ratings.sparkSession, *(partial(write_split, name) for name in conditions)
    )
