"""Train, validation and test splits.

Each operator adds a column for the caller to filter on. Random assignments depend only on the row
key and the seed, so they are deterministic across reruns, repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    struct,
    when,
)

from trainyard.execution import (
    MAX_CLASSES,
    collect_bounded,
    create_local_df,
    lookup_table,
)
from trainyard.functions.core import ColumnOrName, exact_share, floor_fraction
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.ordering import with_position, with_random_position

SplitFractions = Mapping[str, float | Fraction]


def random_split(
    df: DataFrame, key: str, fractions: SplitFractions, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``position`` and a ``split`` column with exact split sizes.

    Splits are consecutive position ranges in the order of ``fractions``. Each ends at its
    cumulative fraction of the row count, rounded down.
    """
    bounds = _cumulative_fractions(fractions)
    conditions = {
        name: col("position") < floor_fraction("_size", bound)
        for name, bound in bounds.items()
    }
    shuffled_df = with_random_position(df, key, seed, size="_size")
    return shuffled_df.withColumn("split", _first_matching_name(conditions)).drop(
        "_size"
    )


def holdout(
    df: DataFrame, key: str, test_share: float | Fraction, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_share * n)`` random rows, else 'train'."""
    fraction = exact_share(test_share)
    return random_split(df, key, {"train": 1 - fraction, "test": fraction}, seed).drop(
        "position"
    )


def stratified_holdout(
    df: DataFrame,
    key: str,
    label_col: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like ``holdout``, but keep each class within one row of its proportional allocation.

    Rows with a null label are dropped.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    class_counts = sorted(
        collect_bounded(labelled_df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    )
    sizes = [size for _, size in class_counts]
    quotas = _apportion(math.ceil(exact_share(test_share) * sum(sizes)), sizes)
    quota_df = create_local_df(
        df.sparkSession,
        zip((value for value, _ in class_counts), quotas),
        f"_class {df.schema[label_col].dataType.simpleString()}, _quota long",
    )
    sort_key = KeyedRandom(seed, "stratified", key).bits()
    return (
        with_position(labelled_df, [sort_key, key], [label_col], position="_position")
        .join(broadcast(quota_df), col(label_col) == col("_class"))
        .withColumn("split", expr("if(_position < _quota, 'test', 'train')"))
        .drop("_position", "_class", "_quota")
    )


def ordered_class_split(
    df: DataFrame,
    label_col: str,
    order_by: Sequence[ColumnOrName],
    fractions: SplitFractions,
) -> DataFrame:
    """Add ``split`` by dividing each class, in order, at its rounded cumulative fractions.

    Only the keys are sorted, to find the last key of each split. The full rows, which may contain
    images, are then compared with those boundary keys. Rows with a null label are dropped.
    """
    sort_key = struct(*order_by)
    bounds = {
        name: bround(col("size") * float(bound))
        for name, bound in _cumulative_fractions(fractions).items()
    }
    last_keys = (
        F.max(when(col("position") < bound, col("key"))) for bound in bounds.values()
    )
    boundaries_df = (
        with_position(
            df.select(label_col, sort_key.alias("key")),
            ["key"],
            [label_col],
            size="size",
        )
        .filter((col("position") + 1).isin(*bounds.values()))
        .groupBy(label_col)
        .agg(array(*last_keys).alias("_last_keys"))
    )
    conditions = {
        name: sort_key <= col("_last_keys")[index] for index, name in enumerate(bounds)
    }
    split = _first_matching_name(conditions).alias("split")
    return df.join(lookup_table(boundaries_df), label_col).select(*df.columns, split)


def hold_out_latest(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    train_share: float,
    min_rows: int = 1,
) -> DataFrame:
    """Add ``held_out``: false for the first ``floor(train_share * n)`` rows of each group.

    Groups with fewer than ``min_rows`` rows are dropped.
    """
    return (
        with_position(df, order_by, by, position="_position", size="_size")
        .filter(col("_size") >= min_rows)
        .withColumn("held_out", col("_position") >= floor(col("_size") * train_share))
        .drop("_position", "_size")
    )


def assign_valid_or_test(rng: KeyedRandom) -> Column:
    """Assign ``held_out`` rows to 'valid' or 'test' with equal probability, others to 'train'."""
    holdout_split = when(rng.below(2) == 0, "valid").otherwise("test")
    return when(col("held_out"), holdout_split).otherwise("train")


def balanced_split(
    df: DataFrame,
    key: str,
    label_col: str,
    classes: Sequence = (0, 1),
    train_share: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: 'train', 'test' or 'unused', downsampling to the minority class size.

    The smallest of ``classes`` is used in full. Rows of any unlisted class are 'unused'.
    """
    class_filters = [col(label_col) == value for value in classes]
    sizes = df.agg(*(count_if(in_class) for in_class in class_filters)).first()
    sampling_rate = coalesce(
        *(
            when(in_class, min(sizes) / max(size, 1))
            for in_class, size in zip(class_filters, sizes)
        )
    )
    rng = KeyedRandom(seed, "balance", key)
    split = when(rng.fork("side").uniform() < train_share, "train").otherwise("test")
    return df.withColumn(
        "split", when(rng.uniform() < sampling_rate, split).otherwise("unused")
    )


def _cumulative_fractions(fractions: SplitFractions) -> dict[str, Fraction]:
    """Return the cumulative fraction of rows at the end of each split."""
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"split shares must be non-negative and sum to 1, got {dict(fractions)}"
        )
    *inner_bounds, _ = accumulate(map(exact_share, fractions.values()))
    return dict(zip(fractions, [*inner_bounds, Fraction(1)]))


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def _apportion(total_quota: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total_quota`` by the largest remainder method. Ties go to earlier entries."""
    total_size = sum(sizes)
    quotas = [total_quota * size // total_size for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(total_quota * sizes[index] % total_size)
    )
    for index in by_remainder[: total_quota - sum(quotas)]:
        quotas[index] += 1
    return quotas
