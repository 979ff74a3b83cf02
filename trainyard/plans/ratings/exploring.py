"""Exploratory analysis of movie ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.core import is_finite
from trainyard.operators.interactions import (
    interaction_stats,
    assign_sparse_batches,
    build_sparse_vectors,
)
from trainyard.operators.joins import lookup_join
from trainyard.operators.selection import union_with_source
from trainyard.sources.datasets import MOVIE_TITLES, RATINGS


def title_ratings(spark: SparkSession, ratings: str, titles: str) -> DataFrame:
    """Left-join ratings to movie titles and release years, leaving nulls for unmatched movies."""
    ratings_df = RATINGS.read(spark, ratings).select(
        "rating_id", "user_id", "movie_id", "rating"
    )
    movies_df = MOVIE_TITLES.read(spark, titles).select(
        "movie_id", "title", "release_year"
    )
    return lookup_join(ratings_df, movies_df, "movie_id")


def rating_titles_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings enriched with movie titles and release years."""
    return title_ratings(spark, RATINGS.path(data_dir), MOVIE_TITLES.path(data_dir))


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the time range of the ratings."""
    return interaction_stats(RATINGS.table(spark, data_dir))


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and per movie containing its sparse rating vector."""
    return _build_rating_profiles(RATINGS.table(spark, data_dir), page_size=None)


def rating_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse rating vectors in pages of up to 1,000 ratings to avoid oversized rows."""
    return _build_rating_profiles(RATINGS.table(spark, data_dir), page_size=1000)


def rating_sparse_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ratings to shuffled user-by-movie batches of 128 users for autoencoder training."""
    valid_df = RATINGS.table(spark, data_dir).filter(is_finite("rating"))
    batches = assign_sparse_batches(valid_df, "user_id", "movie_id", "rating_id")
    return batches.select("rating_id", "batch_no", "row_no", "column_no", "rating")


def _build_rating_profiles(ratings: DataFrame, page_size: int | None) -> DataFrame:
    valid_df = ratings.filter(is_finite("rating"))
    profiles = {
        "user": build_sparse_vectors(
            valid_df, "user_id", "movie_id", "rating_id", page_size
        ),
        "movie": build_sparse_vectors(
            valid_df, "movie_id", "user_id", "rating_id", page_size
        ),
    }
    return union_with_source(profiles, "major")
