"""Joins between a large fact table and its dimension tables.

None of these joins forces a broadcast. Spark broadcasts a side that is known to be small, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trainyard.execution import run_concurrently, lookup_table, get_parallelism
from trainyard.operators.ordering import with_position


def lookup_join(fact_df: DataFrame, dim_df: DataFrame, on: str) -> DataFrame:
    """Left join facts to a dimension table. The join key ``on`` must be unique in ``dim_df``."""
    dim_cols = (name for name in dim_df.columns if name != on)
    return fact_df.join(dim_df, on, "left").select(*fact_df.columns, *dim_cols)


def lookup_join_by_role(
    fact_df: DataFrame, dim_df: DataFrame, key: str, roles: Sequence[str]
) -> DataFrame:
    """Join a role-playing dimension on each role column, adding ``<role>_<column>`` columns."""
    for role in roles:
        aliases = (role if name == key else f"{role}_{name}" for name in dim_df.columns)
        fact_df = lookup_join(fact_df, dim_df.toDF(*aliases), role)
    return fact_df


def drop_cold_start(
    df: DataFrame, id_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Drop ``held_out`` rows with an id that does not appear in their group's training rows.

    A model cannot predict for unseen ids. Only held-out rows and distinct ids are shuffled.
    """
    train_df = df.filter(~col("held_out"))
    held_out_df = df.filter(col("held_out"))
    tasks = (
        partial(lookup_table, train_df.select(*by, name).distinct()) for name in id_cols
    )
    for train_ids_df in run_concurrently(df.sparkSession, *tasks):
        held_out_df = held_out_df.join(train_ids_df, train_ids_df.columns, "left_semi")
    return train_df.unionByName(held_out_df)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> DataFrame:
    """Inner join on keys that are skewed on both sides, aliasing the sides ``l`` and ``r``.

    A hot key costs the product of its row counts, which adaptive query execution cannot detect
    from partition sizes. Its rows are salted into buckets of about ``tile_rows`` on each side, and
    each bucket is replicated once per bucket of the other side. All other rows are shuffled once.
    """
    spark = left.sparkSession
    salt_cols = ("_left_band", "_right_band")
    tasks = (partial(lookup_table, df.dropna(subset=on)) for df in (left, right))
    left, right = run_concurrently(spark, *tasks)
    num_buckets = ceil(count("*") / tile_rows)
    counts = [
        df.groupBy(*on).agg(num_buckets.alias(name))
        for df, name in zip((left, right), salt_cols)
    ]
    hot_keys_df = lookup_table(
        counts[0].join(counts[1], list(on)).filter(greatest(*salt_cols) > 1)
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(hot_keys_df, list(on), "left")
            .fillna(1, salt_cols)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(get_parallelism(spark), *on, *salt_cols)
        )

    left, right = salt_and_replicate(left, *salt_cols), salt_and_replicate(
        right, *reversed(salt_cols)
    )
    return left.alias("l").join(right.alias("r"), [*on, *salt_cols])


class RowPool:
    """A table indexed by row number, so each event can sample a row without a cross join."""

    def __init__(self, df: DataFrame, order_by: Sequence[str]):
        self._rows = lookup_table(with_position(df, order_by, position="_slot"))
        self._size = self._rows.count()

    def attach(self, events_df: DataFrame, index: Column) -> DataFrame:
        """Join each event to the row at ``index`` modulo the pool size, or nulls if it is empty.

        Passing random bits as ``index`` samples rows uniformly.
        """
        slot = pmod(index, max(self._size, 1))
        return (
            events_df.withColumn("_slot", slot)
            .join(self._rows, "_slot", "left")
            .drop("_slot")
        )
