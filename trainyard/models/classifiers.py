"""Tree ensembles and small neural networks with a common scoring interface."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MaxAbsScaler, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from trainyard.execution import run_concurrently, create_local_df
from trainyard.functions.core import clip
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.models.bagging import BaggedTrees
from trainyard.models.boosting import BoostedTrees, Boosting
from trainyard.models.perceptron import fit_weights
from trainyard.models.shards import training_shards

logger = logging.getLogger(__name__)

# Input and output vector columns shared by the classifiers in this package.
VECTOR, PROBABILITY = "_vector", "_probability"
CLASSIFIER_COLUMNS = {
    "featuresCol": VECTOR,
    "probabilityCol": PROBABILITY,
    "rawPredictionCol": "",
    "predictionCol": "",
}

# Regressor output is clipped to [margin, 1 - margin] when used as a probability.
_SCORE_MARGIN = 0.0001

_VALIDATES, _VALIDATION_SHARE = "validates", 0.1

Model = Transformer | BoostedTrees


class TrainingSet:
    """Training examples with a unique ``key``, ``width`` features and labels below ``classes``."""

    # MLlib's forest caches a count per row and tree. Above 512 MB, use histogram-based bagging.
    max_bag_counts = 1 << 27
    # Above this many feature values, network training is slow enough to benefit from cached blocks.
    max_unblocked_values = 1 << 23

    def __init__(self, examples: DataFrame, key: str, width: int, classes: int = 2):
        self._spark = examples.sparkSession
        self._width = width
        self._classes = max(classes, 2)
        self.size = examples.count()
        if self.size:
            examples = training_shards(examples, key, self.size * width)
        else:
            logger.warning(
                "there are no training examples, so the model will be a constant"
            )
            dummy_rows = [([0.0] * width, 0)]
            examples = create_local_df(
                self._spark, dummy_rows, "features array<double>, label int"
            )
        # Key the split on the features so duplicates cannot leak from training into validation.
        is_validation = (
            KeyedRandom(DEFAULT_SEED, "validation", "features").uniform()
            < _VALIDATION_SHARE
        )
        self._examples = examples.select(
            col("features").cast("array<double>"),
            "label",
            is_validation.alias(_VALIDATES),
        )

    @cached_property
    def _validated(self) -> DataFrame:
        """Examples for boosting. If the train or validation split is empty, both use all rows."""
        examples = self._examples.withColumn("weight", lit(1.0))
        if examples.select(_VALIDATES).distinct().count() == 2:
            return examples
        return examples.withColumn(_VALIDATES, explode(lit([False, True])))

    def _classified(self) -> DataFrame:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self._classes}}
        vector = array_to_vector(col("features")).alias(VECTOR)
        return self._examples.select(vector, "label").withMetadata(
            "label", label_metadata
        )

    def fit_tree(
        self, depth: int, max_bins: int = 256
    ) -> DecisionTreeClassificationModel:
        """Fit a single decision tree using Gini impurity."""
        tree = DecisionTreeClassifier(
            maxDepth=depth,
            maxBins=max_bins,
            minInfoGain=1e-12,
            seed=DEFAULT_SEED,
            **CLASSIFIER_COLUMNS,
        )
        return tree.fit(self._classified())

    def fit_forest(self, trees: int, depth: int, row_share: float = 0.6) -> Transformer:
        """Fit bagged trees, each on a random fraction ``row_share`` of the examples."""
        if depth and self.size * trees > self.max_bag_counts:
            return _BaggedTreesModel(
                BaggedTrees.fit(self._examples, self._classes, trees, depth, row_share)
            )
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            subsamplingRate=row_share,
            bootstrap=False,
            seed=DEFAULT_SEED,
            **CLASSIFIER_COLUMNS,
        )
        return forest.fit(self._classified())

    def fit_boosted(self, params: Boosting, balance: bool = False) -> BoostedTrees:
        """Fit a binary boosted-tree classifier. ``balance`` gives the classes equal total weight."""
        examples = with_class_weights(self._validated) if balance else self._validated
        return BoostedTrees.fit(examples, params, logistic=True)

    def fit_boosted_multiclass(self, params: Boosting) -> Transformer:
        """Fit a one-vs-rest boosted ensemble for each class, concurrently."""
        examples = self._validated

        def fit_one_vs_rest(label: int) -> BoostedTrees:
            binary_examples = examples.withColumn(
                "label", expr(f"int(label = {label})")
            )
            return BoostedTrees.fit(binary_examples, params, logistic=True)

        fit_tasks = (partial(fit_one_vs_rest, label) for label in range(self._classes))
        return _ProbabilisticOneVsRestModel(run_concurrently(self._spark, *fit_tasks))

    def fit_boosted_regressor(self, params: Boosting) -> BoostedTrees:
        """Fit boosted regression trees, treating the label as a continuous target."""
        return BoostedTrees.fit(self._validated, params, logistic=False)

    def fit_network(
        self, hidden: Sequence[int] = (32,), iterations: int = 40
    ) -> Transformer:
        """Fit a multilayer perceptron on standardised features."""
        network = MultilayerPerceptronClassifier(
            layers=[self._width, *hidden, self._classes],
            maxIter=iterations,
            seed=DEFAULT_SEED,
            **(CLASSIFIER_COLUMNS | {"featuresCol": "_standardised"}),
        )
        # Rescale to [-1, 1] first, because the variance of very large finite values would overflow.
        max_abs_scaler = MaxAbsScaler(inputCol=VECTOR, outputCol="_bounded")
        standard_scaler = StandardScaler(
            withMean=True, inputCol="_bounded", outputCol="_standardised"
        )
        if self.size * self._width <= self.max_unblocked_values:
            return Pipeline(stages=[max_abs_scaler, standard_scaler, network]).fit(
                self._classified()
            )

        scaling_model = Pipeline(stages=[max_abs_scaler, standard_scaler]).fit(
            self._classified()
        )
        scaled_df = scaling_model.transform(self._classified())
        features = vector_to_array(col("_standardised"), "float32").alias("features")
        # With maxIter=0, MLlib only initialises random weights or wraps the given ones in a model.
        dummy_df = create_local_df(
            self._spark, [([0.0] * self._width,)], "features array<double>"
        ).select(
            array_to_vector(col("features")).alias("_standardised"),
            lit(0).alias("label"),
        )
        initial_weights = network.setMaxIter(0).fit(dummy_df).weights.toArray()
        examples = scaled_df.select(features, "label")
        weights = fit_weights(
            examples, self.size, network.getLayers(), initial_weights, iterations
        )
        return PipelineModel(
            [*scaling_model.stages, network.setInitialWeights(weights).fit(dummy_df)]
        )


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to half the row count for each ``label``, 0 or 1."""
    num_rows, num_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    class_size = when(col("label") == 1, num_positives).otherwise(
        num_rows - num_positives
    )
    return examples.withColumn("weight", num_rows / 2 / class_size)


class _BaggedTreesModel(Transformer):
    """Adapter that outputs bagged-tree probabilities in the same format as MLlib's forests."""

    def __init__(self, model: BaggedTrees):
        super().__init__()
        self._model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PROBABILITY, array_to_vector(self._model.output("features"))
        )


class _ProbabilisticOneVsRestModel(Transformer):
    """Like MLlib's ``OneVsRestModel``, but outputs class probabilities."""

    def __init__(self, models: Sequence[BoostedTrees]):
        super().__init__()
        self._models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = (model.output("features") for model in self._models)
        normalize_expr = (
            "transform(_chances, p -> p / aggregate(_chances, 0D, (sum, q) -> sum + q))"
        )
        dataset = dataset.withColumn("_chances", array(*probabilities))
        return dataset.withColumn(PROBABILITY, array_to_vector(expr(normalize_expr)))


def _apply_model(model: Model, df: DataFrame) -> DataFrame:
    if isinstance(model, BoostedTrees):
        probabilities = array_to_vector(expr("array(1 - _chance, _chance)"))
        return df.withColumn("_chance", model.output("features")).withColumn(
            PROBABILITY, probabilities
        )
    return model.transform(df.withColumn(VECTOR, array_to_vector(col("features"))))


def with_predicted_class(df: DataFrame, classifier: Model) -> DataFrame:
    """Add ``prediction``: the most probable class for ``features``, or the lowest id on ties."""
    scored_df = _apply_model(classifier, df).withColumn(
        "_chances", vector_to_array(col(PROBABILITY))
    )
    prediction = expr(
        "int(array_position(_chances, array_max(_chances))) - 1 AS prediction"
    )
    return scored_df.select(*df.columns, prediction)


def with_score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``score``: a classifier's probability of class 1, or a regressor's clipped output."""
    if isinstance(model, BoostedTrees):
        scored_df = df.withColumn("score", model.output("features"))
        clipped_score = clip("score", _SCORE_MARGIN, 1 - _SCORE_MARGIN)
        return (
            scored_df
            if model.logistic
            else scored_df.withColumn("score", clipped_score)
        )
    score = vector_to_array(col(PROBABILITY))[1]
    return _apply_model(model, df).select(*df.columns, score.alias("score"))
