"""Column selection, row filtering, sampling and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct

from trainyard.functions.arrays import as_vector
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom


def select_features(
    df: DataFrame,
    label_col: str,
    keep_cols: Sequence[str] = (),
    exclude_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep_cols``, ``label`` and a ``features`` array of the rest, sorted by name."""
    feature_cols = sorted(set(df.columns) - {label_col, *keep_cols, *exclude_cols})
    return df.select(
        *keep_cols,
        col(label_col).alias("label"),
        as_vector(feature_cols).alias("features"),
    )


def filter_longer_than(df: DataFrame, text_col: str, code_points: int = 0) -> DataFrame:
    """Keep rows whose text is longer than the given number of code points."""
    return df.filter(length(text_col) > code_points)


def sample_rows(
    df: DataFrame, key: str, sample_size: int, row_count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of ``sample_size`` of ``row_count`` rows, in random order."""
    sort_key = KeyedRandom(seed, "sample", key).uniform()
    # Pre-filter with a safety margin, or every partition would send ``sample_size`` rows.
    oversample_size = 2 * sample_size + 64
    return (
        df.filter(sort_key * row_count < oversample_size)
        .orderBy(sort_key)
        .limit(sample_size)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a column naming each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def distinct_entities(
    df: DataFrame, roles: Iterable[Sequence[str]], output_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct entities across all roles, such as home and away teams.

    Each role lists its columns in the order of ``output_cols``.
    """
    entities = (
        struct(
            *(
                col(column).alias(name)
                for column, name in zip(role, output_cols, strict=True)
            )
        )
        for role in roles
    )
    return df.select(inline(array(*entities))).distinct()
