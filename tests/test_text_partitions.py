"""Tests that term vector partitions stay bounded in size as the text volume grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from trainyard.models.text import repartition_by_text_size


@pytest.mark.parametrize("count", [300, 3000])
def test_text_size_per_partition_is_bounded(spark, count):
    texts = spark.range(0, count, 1, 1).selectExpr(
        "string(NULL) title", "repeat('a', 99) body"
    )
    repartitioned = repartition_by_text_size(
        texts, "title", "body", characters_per_task=10_000
    )
    sizes = [
        size
        for _, size in repartitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == count and max(sizes) <= 100
