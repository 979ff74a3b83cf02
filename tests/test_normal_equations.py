"""Tests for the normal-equation aggregates used in the rating model's ridge regressions."""

from tests.support import collect_sorted_tuples
from trainyard.models.recommender import _normal_equations


def test_aggregates_upper_triangle_without_object_hash_aggregate(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS user_id", "double(id) AS a", "2D AS b", "3D AS y"
    )
    means_df = df.groupBy("user_id").agg(
        _normal_equations(["a", "b"], "y", averaged=True)
    )
    assert collect_sorted_tuples(means_df) == [
        (0, [2, 2, 3, 4, 6]),
        (1, [5, 4, 6, 4, 6]),
    ]
    assert (
        "ObjectHashAggregate"
        not in means_df._jdf.queryExecution().executedPlan().toString()
    )
