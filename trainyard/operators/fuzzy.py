"""Fuzzy joins on name similarity that find every match without a cross join.

A ``NameIndex`` generates the candidate pairs that could meet the threshold. Only those are scored,
once per distinct pair of names. Both joins forward extra keyword arguments to the index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from trainyard.execution import lookup_table
from trainyard.functions.similarity import edit_similarity, matching_ratio
from trainyard.operators.name_index import (
    NGRAM_MIN_SIMILARITY,
    NameIndex,
    choose_ngram_length,
)
from trainyard.operators.selection import union_all

SCORERS = {"ratio": matching_ratio, "levenshtein": edit_similarity}


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    threshold: float = 0.6,
    block: Sequence[str] = (),
    scorer: str = "ratio",
    **index_settings: int,
) -> DataFrame:
    """Join each distinct left name to all right rows with a ``similarity`` above ``threshold``.

    The ``block`` columns are blocking keys and must be equal on both sides. Null and empty names
    never match. The result has ``left_name``, ``similarity`` and the columns of ``right``.
    """
    _validate_threshold(threshold)
    q = choose_ngram_length(threshold)
    index = NameIndex(
        _distinct_names(right, right_name, block), [q], block, **index_settings
    )
    queries = _distinct_names(left, left_name, block).withColumn(
        "floor", lit(float(threshold))
    )
    return (
        index.candidates(queries, q, threshold)
        .select(
            *block, col("name").alias(left_name), col("match.name").alias(right_name)
        )
        .withColumn("similarity", SCORERS[scorer](left_name, right_name))
        .filter(col("similarity") > threshold)
        .join(right, [*block, right_name])
    )


def fuzzy_best_match(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    tie_break: str,
    threshold: float = 0.6,
    scorer: str = "ratio",
    **index_settings: int,
) -> DataFrame:
    """Like ``fuzzy_join``, but keep only the best match; the lowest ``tie_break`` wins ties.

    The search is best-first. Exact matches are resolved immediately. The remaining names start at a
    high similarity cutoff, where long, selective n-grams make lookups cheap, and only unresolved
    names continue to lower cutoffs. Each name's best score so far is a lower bound for its search.
    """
    _validate_threshold(threshold)
    row_number = F.row_number().over(Window.partitionBy(right_name).orderBy(tie_break))
    deduplicated = (
        right.filter(col(right_name) != "")
        .withColumn("_place", row_number)
        .filter("_place = 1")
    )
    deduplicated = lookup_table(deduplicated.drop("_place"))
    targets = deduplicated.select(
        col(right_name).alias("name"), col(tie_break).alias("tie")
    )
    cutoffs = {
        q: max(min_similarity, threshold)
        for q, min_similarity in NGRAM_MIN_SIMILARITY.items()
        if q >= choose_ngram_length(threshold)
    }
    index = NameIndex(targets, list(cutoffs), **index_settings)

    exact_matches = targets.select(
        "name", _match_sort_key(lit(1.0), struct("name", "tie"))
    )
    pending = _distinct_names(left, left_name).join(exact_matches, "name", "left")
    score = coalesce(-col("best.cost"), lit(0.0))
    resolved = []
    previous_cutoff = 1.0
    for q, cutoff in cutoffs.items():
        pending = lookup_table(pending)
        resolved.append(pending.filter(score >= previous_cutoff))
        pending = pending.filter(score < previous_cutoff)
        previous_cutoff = cutoff
        queries = pending.select("name", greatest(score, lit(cutoff)).alias("floor"))
        similarity = SCORERS[scorer]("name", "match.name")
        candidates = index.candidates(queries, q, cutoff).select(
            "name", _match_sort_key(similarity, col("match"))
        )
        pending = (
            pending.union(candidates).groupBy("name").agg(F.min("best").alias("best"))
        )
    return (
        union_all([*resolved, pending])
        .filter(score > threshold)
        .select("name", "best.name", score)
        .toDF(left_name, right_name, "similarity")
        .join(deduplicated, right_name)
    )


def _match_sort_key(similarity: Column, match: Column) -> Column:
    """Build a struct sort key whose minimum is the best match."""
    tie_break = match["tie"].alias("tie")
    name = match["name"].alias("name")
    return struct((-similarity).alias("cost"), tie_break, name).alias("best")


def _validate_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")


def _distinct_names(
    df: DataFrame, name_col: str, block: Sequence[str] = ()
) -> DataFrame:
    return (
        df.select(*block, col(name_col).alias("name")).filter("name != ''").distinct()
    )
