"""Linear text classifiers that use feature hashing, so model size is independent of vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, length, lower, substring, when

from trainyard.execution import repartition_if_small
from trainyard.functions.characters import WINDOW_LENGTH
from trainyard.functions.core import let_bind
from trainyard.functions.text import char_ngrams, join_texts, tokens, word_bigrams
from trainyard.models.classifiers import CLASSIFIER_COLUMNS, PROBABILITY, VECTOR
from trainyard.storage import exists

_MODEL_FOLDERS = {LogisticRegressionModel: "logistic", NaiveBayesModel: "naive_bayes"}
_NGRAM_LENGTH = 5
# A term vector takes up to twelve bytes per character, so this is about 50 MB.
_CHARACTERS_PER_TASK = 1 << 22


def word_terms(*text_cols: str) -> Column:
    """Return the lowercased word unigrams and bigrams of the concatenated text columns."""
    words = tokens(lower(join_texts(" ", *text_cols)), separators=",")
    return let_bind(words, lambda unigrams: concat(unigrams, word_bigrams(unigrams)))


def character_terms(*text_cols: str, window: int | None = WINDOW_LENGTH) -> Column:
    """Return the character n-grams of the first ``window`` characters, or all text if ``None``.

    A non-empty text shorter than the n-gram length is returned as a single term.
    """
    text = join_texts(" ", *text_cols)
    text = lower(text if window is None else substring(text, 1, window))
    return let_bind(
        text,
        lambda s: when(length(s).between(1, _NGRAM_LENGTH - 1), array(s)).otherwise(
            char_ngrams(s, _NGRAM_LENGTH, _NGRAM_LENGTH)
        ),
    )


def repartition_by_text_size(
    df: DataFrame, *text_cols: str, characters_per_task: int = _CHARACTERS_PER_TASK
) -> DataFrame:
    """Repartition by total text length to keep each partition's term vectors small at any scale.

    Spark sizes partitions by the compressed text, which is many times smaller than its vectors.
    """
    total_chars = df.agg(F.sum(length(join_texts(" ", *text_cols)))).first()[0] or 0
    if total_chars <= characters_per_task:
        return repartition_if_small(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(total_chars / characters_per_task / cores))


def with_term_vector(df: DataFrame, terms: Column, buckets: int = 1 << 18) -> DataFrame:
    """Add a sparse binary feature vector built by hashing each of the ``terms`` to a bucket.

    This is the expensive part of both fitting and scoring, so materialize the result to do both.
    """
    hashing_tf = HashingTF(
        numFeatures=buckets, binary=True, inputCol="_terms", outputCol=VECTOR
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


@dataclass(frozen=True)
class TextClassifier:
    """Predicts a ``label`` from 0 to ``n_classes - 1`` for rows from ``with_term_vector``."""

    model: LogisticRegressionModel | NaiveBayesModel

    @classmethod
    def fit_logistic(
        cls,
        examples: DataFrame,
        n_classes: int = 2,
        iterations: int = 15,
        penalty: float = 0.001,
    ) -> TextClassifier:
        """Fit logistic regression, which is well calibrated but takes one pass per iteration."""
        estimator = LogisticRegression(
            maxIter=iterations,
            regParam=penalty,
            standardization=False,
            **CLASSIFIER_COLUMNS,
        )
        return cls(estimator.fit(_with_smoothing_examples(examples, n_classes)))

    @classmethod
    def fit_naive_bayes(
        cls, examples: DataFrame, n_classes: int = 2, smoothing: float = 0.1
    ) -> TextClassifier:
        """Fit multinomial naive Bayes in a single pass, regardless of the number of classes."""
        estimator = NaiveBayes(smoothing=smoothing, **CLASSIFIER_COLUMNS)
        return cls(estimator.fit(_with_smoothing_examples(examples, n_classes)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a model written by ``save``."""
        for model_type, name in _MODEL_FOLDERS.items():
            if exists(spark, f"{path}/{name}"):
                return cls(model_type.load(f"{path}/{name}"))
        raise FileNotFoundError(f"there is no text classifier in {path}")

    @property
    def buckets(self) -> int:
        """The number of hash buckets, i.e. the term vector size that the model expects."""
        return self.model.numFeatures

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.model.save(f"{path}/{_MODEL_FOLDERS[type(self.model)]}")

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Replace the term vector with a ``probabilities`` array, indexed by label."""
        probabilities = vector_to_array(col(PROBABILITY)).alias("probabilities")
        return self.model.transform(df).select(*df.drop(VECTOR).columns, probabilities)


def _with_smoothing_examples(examples: DataFrame, n_classes: int) -> DataFrame:
    """Append one empty text per class so that classes without examples still get a prior."""
    buckets = examples.schema[VECTOR].metadata["ml_attr"]["num_attrs"]
    labels = examples.sparkSession.range(n_classes, numPartitions=1).toDF("label")
    empty_texts = with_term_vector(labels, array().cast("array<string>"), buckets)
    return examples.select("label", VECTOR).unionByName(empty_texts)
