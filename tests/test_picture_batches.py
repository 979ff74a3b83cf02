"""Tests for splitting image batches into sub-batches within a task."""

import numpy as np
from pyspark.sql.functions import element_at, size

from tests.support import collect_sorted_tuples
from trainyard.functions.pictures import map_images


def test_map_images_limits_batch_size_for_small_images_with_large_outputs(spark):
    def enlarge(batch, _):
        results = np.full((len(batch), 5000 * batch.shape[1]), len(batch))
        results[:, 0] = batch[:, 0, 0, 0]
        return results

    images = spark.range(0, 200, 1, 1).selectExpr(
        "id",
        "int(if(id = 7, 6, 4 + id % 2)) AS height",
        "4 AS width",
        "1 AS channels",
        "array_repeat(smallint(id), 4 * height) AS pixels",
    )
    enlarged = images.withColumn("large", map_images(enlarge, "smallint"))
    first_and_last = element_at("large", 1), element_at("large", -1)
    rows = collect_sorted_tuples(
        enlarged.select("id", "height", size("large"), *first_and_last)
    )
    assert len(rows) == 200
    for image_id, height, length, pixel, batch_size in rows:
        assert (length, pixel) == (
            5000 * height,
            image_id,
        ) and batch_size * length <= 1 << 18
