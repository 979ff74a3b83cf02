"""Tests for fuzzy joins: correctness against brute force and candidate pair pruning."""

import random
import string
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.support import collect_sorted_tuples
from trainyard.execution import create_local_df
from trainyard.operators.fuzzy import fuzzy_best_match, fuzzy_join
from trainyard.operators.joins import tiled_join
from trainyard.operators.name_index import NameIndex

BROADCAST = {}
IN_TILES = {"max_broadcast_bytes": 0, "tile_rows": 16}


def matching_ratio(a, b):
    return SequenceMatcher(None, a, b).ratio()


def edit_similarity(a, b):
    costs = range(len(b) + 1)
    for row, x in enumerate(a, start=1):
        prev_costs, costs = costs, [row]
        for column, y in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (x != y),
                )
            )
    return 1 - costs[-1] / max(len(a), len(b))


SIMILARITY_FUNCTIONS = {"levenshtein": edit_similarity, "ratio": matching_ratio}


def names(seed, count=120, alphabet="aaebZ 🙂\0", length_range=(1, 12)):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
            for _ in range(count)
        }
    )


def generate_misspellings(originals, max_edits):
    rng, misspellings = random.Random(0), set()
    for name in originals:
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "x"])
                + name[pos + rng.randint(0, 1) :]
            )
        misspellings.add(name or "x")
    return sorted(misspellings)


@pytest.mark.parametrize(
    "scorer, threshold, settings",
    [
        ("ratio", 0.0, BROADCAST),
        ("ratio", 0.6, IN_TILES),
        ("ratio", 0.8, BROADCAST),
        ("ratio", 0.9, BROADCAST),
        ("levenshtein", 0.5, BROADCAST),
    ],
)
def test_fuzzy_join_matches_brute_force(spark, scorer, threshold, settings):
    right = names(2)
    score_fn = SIMILARITY_FUNCTIONS[scorer]
    left = {*names(1), *generate_misspellings(right, 2)}
    dfs = create_local_df(spark, zip(left), "a string"), create_local_df(
        spark, zip(right), "b string"
    )
    result_df = fuzzy_join(*dfs, "a", "b", threshold, (), scorer, **settings)
    expected = sorted(
        (a, b, s) for a in left for b in right if (s := score_fn(a, b)) > threshold
    )
    assert (
        expected
        and collect_sorted_tuples(result_df["a", "b", "similarity"]) == expected
    )


def test_tiled_fuzzy_join_returns_all_matches_for_skewed_key(spark):
    countries = ["hot"] * 6 + ["rare", None]
    left, right = (
        [(countries[n % 8], name) for n, name in enumerate(names(seed))]
        for seed in (3, 4)
    )
    dfs = (
        create_local_df(
            spark,
            [*rows, ("hot", None), ("hot", "")],
            f"country string, {name_col} string",
        )
        for rows, name_col in ((left * 2, "a"), (right, "b"))
    )
    result_df = fuzzy_join(*dfs, "a", "b", 0.5, ["country"], **IN_TILES)
    pairs = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key and left_key == right_key
    ]
    assert collect_sorted_tuples(result_df["country", "a", "b"]) == sorted(
        p for p in pairs if matching_ratio(*p[1:]) > 0.5
    )


def test_tiled_join_bounds_tile_size_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("greatest(id, 200) AS key", f"id AS {n}")
        for n in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    tile_counts_df = joined_df.groupBy("key", "_left_band", "_right_band").agg(
        count_distinct("a", "b"), F.count("*")
    )
    *_, distinct_counts, tile_sizes = zip(*tile_counts_df.collect())
    assert (
        sum(distinct_counts) == sum(tile_sizes) == 201**2 + 99
        and max(tile_sizes) < 40**2
    )


@pytest.mark.parametrize(
    "scorer, threshold, settings",
    [("ratio", 0.6, BROADCAST), ("levenshtein", 0.75, IN_TILES)],
)
def test_best_match_equals_brute_force_including_ties(
    spark, scorer, threshold, settings
):
    right = list(enumerate([None, "", *names(5)[::-1], *names(5)[:9]]))
    left = {*names(6), *generate_misspellings(names(5), 3)}
    expected = []
    for a in sorted(left):
        neg_score, right_id, b = min(
            (-SIMILARITY_FUNCTIONS[scorer](a, b), right_id, b)
            for right_id, b in right
            if b
        )
        expected += [(a, b, right_id, -neg_score)] * (-neg_score > threshold)
    dfs = (
        create_local_df(spark, zip([*left, None, ""] * 2), "a string"),
        create_local_df(spark, right, "number int, b string"),
    )
    result_df = fuzzy_best_match(
        *dfs, "a", "b", "number", threshold, scorer, **settings
    )
    assert (
        collect_sorted_tuples(result_df["a", "b", "number", "similarity"]) == expected
    )


def test_best_first_search_joins_far_fewer_rows_than_cross_join(spark, monkeypatch):
    right = names(7, 2000, string.ascii_lowercase + "aeiou ", (12, 20))
    left = generate_misspellings(right[::2], 2)
    join_row_counts = []
    original_meetings = NameIndex.meetings

    def spy_meetings(*args):
        join_row_counts.append((candidates_df := original_meetings(*args)).count())
        return candidates_df

    monkeypatch.setattr(NameIndex, "meetings", spy_meetings)
    dfs = create_local_df(spark, zip(left), "a string"), create_local_df(
        spark, zip(right), "b string"
    )
    assert fuzzy_best_match(*dfs, "a", "b", tie_break="b").count() == len(left)
    assert len(join_row_counts) == 3 and sum(join_row_counts) < 0.02 * len(left) * len(
        right
    )
