"""A linear softmax classifier over fixed features, stored with its class names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.execution import MAX_CLASSES, collect_bounded
from trainyard.functions.arrays import top_k, top_k_labels
from trainyard.functions.core import collection_literal
from trainyard.models.classifiers import CLASSIFIER_COLUMNS, PROBABILITY, VECTOR
from trainyard.operators.encoding import sorted_classes, with_class_id
from trainyard.sources.files import read_label_list
from trainyard.sources.sinks import write_label_list


@dataclass(frozen=True)
class SoftmaxLayer:
    """Sorted class names and the fitted model, which is ``None`` with fewer than two classes."""

    classes: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, iterations: int = 100, penalty: float = 0.01
    ) -> SoftmaxLayer:
        """Fit a model that predicts ``label`` from ``features``, using full-batch gradients."""
        classes = sorted_classes(examples, "label")
        if len(classes) < 2:
            return cls(classes, None)
        encoded_df = with_class_id(examples, "label", classes).select(
            array_to_vector(col("features")).alias(VECTOR),
            col("class_id").alias("label"),
        )
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=iterations,
            regParam=penalty,
            **CLASSIFIER_COLUMNS,
        )
        return cls(classes, estimator.fit(encoded_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoftmaxLayer:
        """Load a model written by ``save``."""
        labels = collect_bounded(
            read_label_list(spark, f"{path}/labels"), MAX_CLASSES, "classes"
        )
        model = (
            LogisticRegressionModel.load(f"{path}/weights") if len(labels) > 1 else None
        )
        return cls([name for _, name in sorted(labels)], model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the class names as a label list, along with the model weights if there are any."""
        write_label_list(spark, self.classes, f"{path}/labels")
        if self.model is not None:
            self.model.save(f"{path}/weights")

    def classify(self, df: DataFrame, k: int = 5) -> DataFrame:
        """Add ``top_labels`` and their ``probabilities``, highest first, breaking ties by name."""
        if self.model is None:
            scored_df = df
            probs = collection_literal([1.0] * len(self.classes), "array<double>")
        else:
            scored_df = self.model.transform(
                df.withColumn(VECTOR, array_to_vector(col("features")))
            )
            probs = vector_to_array(col(PROBABILITY))
        return scored_df.select(
            *df.columns,
            top_k_labels(
                probs, collection_literal(self.classes, "array<string>"), k
            ).alias("top_labels"),
            top_k(probs, k)["value"].alias("probabilities"),
        )
