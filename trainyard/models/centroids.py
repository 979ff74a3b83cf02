"""Nearest-centroid classifier, fitted with a single aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    expr,
    posexplode_outer,
    transform,
)

from trainyard.execution import (
    MAX_CLASSES,
    collect_bounded,
    run_concurrently,
    create_local_df,
)
from trainyard.functions.arrays import squared_distance, top_k_labels
from trainyard.functions.core import collection_literal
from trainyard.sources.files import read_label_list
from trainyard.sources.sinks import write_label_list

_MEANS_SCHEMA = "class_id int, mean array<double>"


@dataclass(frozen=True)
class CentroidClassifier:
    """Sorted class names and their mean feature vectors, both indexed by class id."""

    classes: list[str]
    means: list[list[float]]

    @classmethod
    def fit(cls, examples: DataFrame) -> CentroidClassifier:
        """Compute the mean ``features`` vector for each ``label``."""
        means_df = (
            examples.select("label", posexplode_outer("features"))
            .groupBy("label", "pos")
            .agg(avg("col").alias("mean"))
            .groupBy("label")
            .agg(expr("sort_array(collect_list(struct(pos, mean))).mean"))
        )
        rows = sorted(collect_bounded(means_df, MAX_CLASSES, "classes"))
        return cls([label for label, _ in rows], [mean for _, mean in rows])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidClassifier:
        """Load a classifier written by ``save``."""
        names, means = run_concurrently(
            spark,
            read_label_list(spark, f"{path}/labels").collect,
            spark.read.schema(_MEANS_SCHEMA).parquet(f"{path}/means").collect,
        )
        return cls(
            [name for _, name in sorted(names)], [mean for _, mean in sorted(means)]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids keyed by class id, and the class names as a label list."""
        means_df = create_local_df(
            spark, enumerate(self.means), _MEANS_SCHEMA
        ).coalesce(1)
        run_concurrently(
            spark,
            lambda: means_df.write.parquet(f"{path}/means"),
            lambda: write_label_list(spark, self.classes, f"{path}/labels"),
        )

    def class_id(self, label_col: str) -> Column:
        """Map the class name in ``label_col`` to its class id."""
        return (
            array_position(
                collection_literal(self.classes, "array<string>"), col(label_col)
            )
            - 1
        )

    def scores(self, features_col: str = "features") -> Column:
        """Return the negative squared distance to each centroid, indexed by class id."""
        means = collection_literal(self.means, "array<array<double>>")
        return transform(means, lambda mean: -squared_distance(features_col, mean))

    def best_labels(self, k: int, features_col: str = "features") -> Column:
        """Return the names of the ``k`` nearest classes, ordered by distance and then by name."""
        return top_k_labels(
            self.scores(features_col),
            collection_literal(self.classes, "array<string>"),
            k,
        )
