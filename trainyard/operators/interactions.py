"""Operators for rating logs: tables with ``user_id``, ``movie_id``, ``rating`` and ``rated_at``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    when,
)

from trainyard.execution import lookup_table, materialize
from trainyard.functions.core import integer_divide
from trainyard.functions.dates import epoch_to_date
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.operators.encoding import encode, first_seen_dictionaries
from trainyard.operators.joins import drop_cold_start, lookup_join
from trainyard.operators.ordering import (
    collect_ordered_lists,
    with_position,
    with_random_position,
)


class SplitPeriod(NamedTuple):
    """Inclusive training and holdout date ranges, formatted as ``YYYY-MM-DD``."""

    train_from: str
    train_until: str
    holdout_from: str
    holdout_until: str


def interaction_stats(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rating, user and movie counts and the first and last rating time per group."""
    return ratings.groupBy(*by).agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        epoch_to_date(F.min("rated_at")).alias("first_date"),
        epoch_to_date(F.max("rated_at")).alias("last_date"),
    )


def split_by_period(
    ratings: DataFrame, periods: Mapping[str, SplitPeriod]
) -> DataFrame:
    """Return each rating once per ``preset`` that covers its date, with a ``held_out`` flag.

    Training takes precedence where the ranges overlap. Held-out ratings are dropped if their user
    or movie is missing from the preset's training rows (cold start).
    """
    day = col("_day")
    split_assignments = (
        struct(
            lit(name).alias("preset"),
            when(day.between(period.train_from, period.train_until), False)
            .when(day.between(period.holdout_from, period.holdout_until), True)
            .alias("held_out"),
        )
        for name, period in periods.items()
    )
    split_ratings = (
        ratings.withColumn("_day", epoch_to_date("rated_at"))
        .select(*ratings.columns, inline(array(*split_assignments)))
        .filter(col("held_out").isNotNull())
    )
    return drop_cold_start(split_ratings, ["user_id", "movie_id"], by=["preset"])


def build_sparse_vectors(
    ratings: DataFrame,
    major: str,
    minor: str,
    tie_break: str,
    page_size: int | None = None,
) -> DataFrame:
    """Build a sparse vector per ``major_id``: entry count ``n``, ``minor_ids`` and ``ratings``.

    Each vector is one row, which must fit in a task's memory. If a single user or movie is too
    large, set ``page_size`` to split every vector into rows numbered by ``page``.
    """
    keys, order_by = [major], [minor, tie_break]
    if page_size is not None:
        numbered = with_position(ratings, order_by, keys, position="page")
        ratings = materialize(
            numbered.withColumn("page", integer_divide("page", page_size))
        )
        keys = [major, "page"]
    return collect_ordered_lists(ratings, [minor, "rating"], order_by, keys).select(
        col(major).alias("major_id"),
        *keys[1:],
        size(minor).cast("long").alias("n"),
        col(minor).alias("minor_ids"),
        col("rating").alias("ratings"),
    )


def assign_sparse_batches(
    ratings: DataFrame,
    major: str,
    minor: str,
    order_by: str,
    batch_size: int = 128,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each rating's sparse training batch coordinates: ``batch_no``, ``row_no``, ``column_no``.

    A batch is a matrix with one row for each of ``batch_size`` random ``major`` keys and one column
    per ``minor`` key, in order of first appearance. It stays in coordinate (COO) format, so no
    vector is ever collected into a single row.
    """
    major_keys = with_random_position(
        materialize(ratings.select(major).distinct()), major, seed
    )
    row_index = major_keys.select(
        major,
        integer_divide("position", batch_size).alias("batch_no"),
        (col("position") % batch_size).cast("int").alias("row_no"),
    )
    column_index = lookup_table(
        first_seen_dictionaries(ratings, {minor: [minor]}, order_by)
    )
    batched_ratings = lookup_join(ratings, lookup_table(row_index), major)
    return encode(
        batched_ratings, column_index, domain=minor, column=minor, to="column_no"
    )
