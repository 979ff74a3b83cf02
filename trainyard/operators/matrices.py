"""Matrix operations on DataFrames that store one feature vector per row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    expr,
    posexplode,
    stddev_pop,
    transform,
    zip_with,
)

from trainyard.batches import sum_over_partitions, to_matrix
from trainyard.functions.arrays import dot
from trainyard.functions.core import collection_literal


class ComponentStats(NamedTuple):
    """The vector count and the per-component mean, standard deviation and maximum."""

    count: int
    mean: np.ndarray
    deviation: np.ndarray
    high: np.ndarray


def compute_component_stats(df: DataFrame, vector_col: str) -> ComponentStats:
    """Summarise equal-length vectors in one pass, collecting one row per component."""
    rows = sorted(
        df.select(posexplode(col(vector_col).cast("array<double>")))
        .groupBy("pos")
        .agg(F.count("*"), avg("col"), stddev_pop("col"), F.min("col"), F.max("col"))
        .collect()
    )
    _, count, mean, stddev, minimum, maximum = (
        np.array(rows, dtype=float).reshape(-1, 6).T
    )
    # Clipping makes the mean of a constant component exact.
    return ComponentStats(
        int(count.max(initial=0)), np.clip(mean, minimum, maximum), stddev, maximum
    )


def _subtract_constants(vector_col: str, values: np.ndarray) -> Column:
    return zip_with(
        vector_col,
        collection_literal(values.tolist(), "array<double>"),
        lambda a, b: a - b,
    )


def center_and_scale(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Subtract each component's mean, then divide by the largest signed centred value."""
    stats = compute_component_stats(df, vector_col)
    scale = float((stats.high - stats.mean).max(initial=0.0)) or 1.0
    return df.withColumn(
        vector_col,
        transform(_subtract_constants(vector_col, stats.mean), lambda v: v / scale),
    )


def with_principal_components(
    df: DataFrame, k: int = 2, vector_col: str = "vector"
) -> DataFrame:
    """Add ``components``, each centred vector projected onto the top ``k`` principal axes."""
    mean = compute_component_stats(df, vector_col).mean
    dim = len(mean)

    def compute_scatter_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        centred = (to_matrix(batch[vector_col]) - mean for batch in batches)
        return sum((matrix.T @ matrix for matrix in centred), np.zeros((dim, dim)))

    scatter_matrix = sum_over_partitions(
        df.select(vector_col), compute_scatter_matrix, dim * dim
    ).reshape(dim, dim)
    directions = principal_directions(scatter_matrix, k)
    projections = (
        dot("_centred", collection_literal(row.tolist(), "array<double>"))
        for row in directions
    )
    return (
        df.withColumn("_centred", _subtract_constants(vector_col, mean))
        .withColumn("components", array(*projections))
        .drop("_centred")
    )


def evaluate_elementwise(
    df: DataFrame, key: str, operand_cols: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Evaluate SQL ``expressions`` over ``operand_cols`` for each ``key`` and ``pos``.

    Each operand is an array column holding one matrix row. Exploding to one element per row makes
    the expressions scalar arithmetic, which whole-stage codegen fuses into a single loop.
    """
    exploded_df = df.select(
        key, posexplode(arrays_zip(*operand_cols)).alias("pos", "_cell")
    )
    result_cols = (
        expr(expression).alias(name) for name, expression in expressions.items()
    )
    return exploded_df.select(key, "pos", "_cell.*").select(key, "pos", *result_cols)


def principal_directions(scatter_matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` eigenvectors as rows, each with its largest-magnitude entry positive."""
    directions = np.zeros((k, len(scatter_matrix)))
    for i, direction in enumerate(
        np.linalg.eigh(scatter_matrix).eigenvectors.T[::-1][:k]
    ):
        directions[i] = direction * np.sign(direction[np.abs(direction).argmax()])
    return directions
