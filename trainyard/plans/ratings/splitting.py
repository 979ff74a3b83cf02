"""Split ratings by time, so that a model is evaluated on ratings made after its training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from trainyard.execution import run_concurrently, materialize
from trainyard.functions.core import is_finite
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.encoding import decode, encode, first_seen_dictionaries
from trainyard.operators.interactions import SplitPeriod, split_by_period
from trainyard.operators.joins import drop_cold_start
from trainyard.operators.splits import hold_out_latest, assign_valid_or_test
from trainyard.plans.ratings.parsing import parse_rating_files
from trainyard.sources.datasets import RATING_FILES, RATINGS
from trainyard.sources.sinks import (
    quarantine,
    write_delimited,
    write_report,
    write_table,
)
from trainyard.storage import new_scratch_folder

# Date ranges of the standard benchmarks, keyed by the length of the training period.
PERIOD_PRESETS = {
    "full": SplitPeriod("1999-12-01", "2005-11-30", "2005-12-01", "2005-12-31"),
    "1y": SplitPeriod("2004-06-01", "2005-05-31", "2005-06-01", "2005-06-30"),
    "6m": SplitPeriod("2005-06-01", "2005-11-30", "2005-12-01", "2005-12-31"),
    "3m": SplitPeriod("2005-09-01", "2005-11-30", "2005-12-01", "2005-12-31"),
}
TRAIN_FRACTION = 0.7
RATING_COLUMNS = ("user_id", "movie_id", "rating")

_ENTITY_TYPES = ("user", "movie")


def hold_out_latest_ratings(
    ratings: DataFrame, train_share: float = TRAIN_FRACTION, min_ratings: int = 1
) -> DataFrame:
    """Add ``held_out``, which is false for the earliest ``train_share`` of each user's ratings."""
    order_by = ["rated_at", "rating_id"]
    return hold_out_latest(ratings, ["user_id"], order_by, train_share, min_ratings)


def split_ratings_by_date(
    spark: SparkSession, rating_files: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split per-movie rating files into train, valid and test sets for all ``PERIOD_PRESETS``."""
    parsed = parse_rating_files(RATING_FILES.read(spark, rating_files))
    lines = materialize(
        parsed.withColumn("line", expr("if(status = 'ok', NULL, line)"))
    )
    splits = split_by_period(lines.filter("status = 'ok'"), PERIOD_PRESETS).select(
        "preset",
        "file_id",
        "line_no",
        *RATING_COLUMNS,
        "held_out",
        assign_valid_or_test(
            KeyedRandom(seed, "holdout", "preset", "file_id", "line_no")
        ).alias("split"),
    )
    rejected = lines.filter("status != 'ok'").select(
        "file_id", "line_no", "status", "line"
    )
    _write_split_outputs(splits, ["preset", "split"], rejected, output)
    return splits


def split_ratings_by_user(
    spark: SparkSession,
    ratings: str,
    output: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user's earliest ratings to train, and the rest all to valid or all to test."""
    raw_ratings = RATINGS.read(spark, ratings)
    is_valid = (is_finite("rating") & col("rated_at").isNotNull()).eqNullSafe(True)
    flagged_ratings = materialize(
        hold_out_latest_ratings(
            raw_ratings.filter(is_valid), train_share, min_ratings=2
        )
    )
    split = assign_valid_or_test(KeyedRandom(seed, "holdout", "user_id")).alias("split")
    splits = drop_cold_start(flagged_ratings, ["movie_id"]).select(
        "rating_id", *RATING_COLUMNS, "held_out", split
    )
    _write_split_outputs(splits, ["split"], raw_ratings.filter(~is_valid), output)
    return splits


def _write_split_outputs(
    splits: DataFrame, partition_cols: Sequence[str], rejected: DataFrame, output: str
) -> None:
    triples = splits.select(*RATING_COLUMNS, *partition_cols)
    split_counts = splits.groupBy(*partition_cols).agg(
        count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users")
    )
    run_concurrently(
        splits.sparkSession,
        lambda: write_delimited(
            triples, f"{output}/sets", "\t", partition_by=partition_cols
        ),
        lambda: write_report(split_counts, output, "sets"),
        lambda: quarantine(rejected, output),
    )


def index_rating_ids(
    spark: SparkSession, ratings: str, output: str, strict: bool = False
) -> DataFrame:
    """Fit dense user and movie indices on the training ratings and apply them to all ratings.

    The mappings are written to ``output/id_maps``. An id that appears only in held-out ratings
    gets a null index and its row is flagged ``unseen``; with ``strict`` the job fails instead.
    """
    timestamped_ratings = (
        RATINGS.read(spark, ratings).filter("rated_at IS NOT NULL").drop("rating")
    )
    indexed = materialize(hold_out_latest_ratings(timestamped_ratings))
    id_columns = {entity: [f"{entity}_id"] for entity in _ENTITY_TYPES}
    id_maps = first_seen_dictionaries(
        indexed.filter("NOT held_out"), id_columns, "rating_id"
    )
    id_maps = write_table(id_maps, f"{output}/id_maps")
    for entity in _ENTITY_TYPES:
        indexed = encode(
            indexed, id_maps, entity, f"{entity}_id", f"{entity}_index", strict
        )
    unseen_expr = "user_index IS NULL OR movie_index IS NULL AS unseen"
    result = indexed.selectExpr(
        "rating_id", "held_out", "user_index", "movie_index", unseen_expr
    )
    return write_table(result, f"{output}/ratings")


def restore_rating_ids(indexed: DataFrame, id_maps: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``movie_id`` by decoding ``user_index`` and ``movie_index``."""
    for entity in _ENTITY_TYPES:
        indexed = decode(indexed, id_maps, entity, f"{entity}_index", f"{entity}_id")
    return indexed


def rating_time_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's split for each date preset, excluding cold-start users and movies."""
    output = new_scratch_folder(spark, "rating-date-splits")
    return split_ratings_by_date(spark, RATING_FILES.path(data_dir), output)


def rating_user_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's split, using the earliest 70% of each user's ratings for training."""
    output = new_scratch_folder(spark, "rating-user-splits")
    return split_ratings_by_user(spark, RATINGS.path(data_dir), output)


def rating_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's dense user and movie indices, fitted on the training ratings."""
    return index_rating_ids(
        spark, RATINGS.path(data_dir), new_scratch_folder(spark, "rating-ids")
    )
