"""Tests for sliced window operators (compared with standard windows) and dataset splits."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_tuples
from trainyard.operators import ordering, splits


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows with tied timestamps: half share a hot key and a sixth have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot é' WHEN id % 3 = 0 THEN NULL ELSE string(id % 97) END AS g",
        "timestamp_micros(id % 3) AS time",
        "array(double('nan'), -1.5D, NULL, double('inf'), 0.1D)[id % 5] AS number",
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_running_sums_match_standard_window(skewed, by):
    order_cols = ["time", "number", "id"]
    window = Window.partitionBy(*by or [col("id") < 0])
    expected = skewed.select(
        "id", F.sum("id").over(window.orderBy(order_cols)), F.sum("id").over(window)
    )
    actual = ordering.with_running_sums(skewed, {"sum": col("id")}, order_cols, by)
    assert collect_sorted_tuples(
        actual.select("id", "sum", "sum_total")
    ) == collect_sorted_tuples(expected)


def test_skewed_group_is_split_into_small_slices(skewed):
    sliced = ordering._slice_if_skewed(skewed, ["time", "id"], ["g"])
    assert (
        max(size for *_, size in sliced.groupBy("_slice", "g").count().collect()) < 500
    )


def test_balanced_groups_are_not_sliced(spark):
    balanced_df = spark.range(3000).selectExpr("id", "id % 500 AS g")
    assert ordering._slice_if_skewed(balanced_df, ["id"], ["g"]) is balanced_df


def test_positions_are_correct_when_large_table_is_presampled(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "_LARGE_TABLE_BYTES", 0)
    assert ordering.with_position(skewed, ["id"]).filter("position != id").isEmpty()


def test_query_planning_scales_to_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    numbered = ordering.with_position(session.range(0, 20_000, 1, 1), ["id"])
    assert numbered.filter("position = id").count() == 20_000


def test_trailing_window_spans_block_boundaries(spark):
    actual = ordering.with_trailing_window(
        spark.range(50),
        lambda window: {"sum": F.sum("id").over(window.rowsBetween(-9, 0))},
        reach=9,
        position="id",
        rows_per_block=4,
    )
    assert collect_sorted_tuples(actual) == [
        (n, sum(range(max(n - 9, 0), n + 1))) for n in range(50)
    ]


@pytest.mark.parametrize(
    ("count", "drop_last", "kept"), [(7, False, 7), (7, True, 6), (6, True, 6)]
)
def test_drop_last_only_drops_incomplete_batch(spark, count, drop_last, kept):
    batches = ordering.assign_batches(spark.range(count), ["id"], 3, drop_last)
    assert collect_sorted_tuples(batches) == [(n, n // 3) for n in range(kept)]


def test_cap_per_class_limits_row_count(spark):
    capped = ordering.cap_per_class(
        spark.range(20).selectExpr("id", "id > 0 AS c"), "c", ["id"], 2
    )
    assert collect_sorted_tuples(capped) == [(0, False), (1, True), (2, True)]


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    def run_split(num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(0, 30, 1, num_partitions)
        return collect_sorted_tuples(
            splits.random_split(df, "id", {"a": 0.1, "none": 0, "b": 0.9}, seed)
        )

    baseline = run_split(1, seed=1)
    assert baseline == run_split(11, seed=1) != run_split(1, seed=2)
    assert Counter(name for *_, name in baseline) == {"a": 3, "b": 27}


def test_apportion_uses_largest_remainder_method():
    assert splits._apportion(3, [5, 5, 2]) == [1, 1, 1]
    assert splits._apportion(1, [2, 2]) == [1, 0]


def test_stratified_holdout_is_exact_for_single_class(spark):
    split_df = splits.stratified_holdout(
        spark.range(100).withColumn("c", lit("x")), "id", "c"
    )
    assert collect_sorted_tuples(split_df.groupBy("split").count()) == [
        ("test", 20),
        ("train", 80),
    ]


def test_ordered_split_rounds_cumulative_fractions(spark):
    df = spark.range(7).withColumn("c", lit(0))
    split_df = splits.ordered_class_split(
        df, "c", ["id"], {"a": 0.47, "b": 0.33, "c": 0.2}
    )
    assert "".join(name for *_, name in collect_sorted_tuples(split_df)) == "aaabbbc"
    with pytest.raises(ValueError, match="sum to 1"):
        splits.ordered_class_split(df, "c", ["id"], {"a": 0.5, "b": 0.4})
