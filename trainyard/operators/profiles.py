"""Summary statistics for profiling a dataset before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    map_from_entries,
    percentile_approx,
    sort_array,
    stddev,
    struct,
    when,
)

from trainyard.functions.core import is_finite


def class_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``share`` of each class per group, excluding null labels."""
    counts = (
        df.filter(col(label).isNotNull()).groupBy(*by, label).agg(count("*").alias("n"))
    )
    return (
        counts.groupBy(*by)
        .agg(
            collect_list(struct(label, "n")).alias("classes"), F.sum("n").alias("total")
        )
        .select(*by, "total", inline("classes"))
        .select(*by, label, "n", expr("n / total AS share"))
    )


def label_impurity(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute label impurity per group: ``n``, ``class_counts``, ``gini`` and ``entropy``."""
    counts = df.filter(col(label).isNotNull()).groupBy(*by, label).count()
    class_counts = map_from_entries(sort_array(collect_list(struct(label, "count"))))
    proportions = "transform(map_values(class_counts), size -> size / n)"
    return (
        counts.groupBy(*by)
        .agg(F.sum("count").alias("n"), class_counts.alias("class_counts"))
        .selectExpr(
            "*",
            f"aggregate({proportions}, 0D, (total, p) -> total + p * (1 - p)) AS gini",
            f"aggregate({proportions}, 0D, (total, p) -> total - p * log2(p)) AS entropy",
        )
    )


def describe_texts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``n_distinct``, ``top_value`` and ``top_count`` per group and ``field``.

    ``top_value`` is the most frequent value, with ties broken by the smallest value.
    """
    grouped = df.unpivot(list(by), list(fields), "field", "value").groupBy(
        *by, "field", "value"
    )
    return (
        grouped.agg(count("value").alias("times"))
        .groupBy(*by, "field")
        .agg(
            F.sum("times").alias("n"),
            count("value").alias("n_distinct"),
            expr("min(struct(-times, value)).value AS top_value"),
            F.max("times").alias("top_count"),
        )
    )


def describe_numbers(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null count and summary statistics of finite values per group and ``field``."""
    unpivoted = df.select(*by, *fields).unpivot(
        list(by), list(fields), "field", "value"
    )
    finite_value = when(is_finite("value"), col("value").cast("double"))
    return unpivoted.groupBy(*by, "field").agg(
        count("value").alias("n_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean"),
        stddev(finite_value).alias("deviation"),
        percentile_approx(finite_value, [0.25, 0.5, 0.75]).alias(
            "approximate_quartiles"
        ),
    )
