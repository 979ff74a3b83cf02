"""Word vectors computed as the mean of their subword vectors (Bojanowski et al., 2017).

Subwords are shared across words, so a rare or out-of-vocabulary word gets a vector from similarly
spelled words. Training uses the skip-gram objective from ``word_vectors``: each epoch averages the
subword vectors into word vectors, computes the word gradients and backpropagates them to the
subwords. All intermediate results stay in DataFrames.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    transform,
    xxhash64,
)

from trainyard.execution import run_concurrently, create_local_df, lookup_table
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.functions.text import char_ngrams
from trainyard.models.word_vectors import (
    SkipGram,
    optimize_vectors,
    init_random_vectors,
    vector_sum,
)

_SUBWORD_CONFIG_SCHEMA = "shortest int, longest int, slots int, dimensions int"


@dataclass(frozen=True)
class SubwordConfig:
    """N-gram length range for ``<word>``, number of hash buckets (``slots``) and vector size."""

    shortest: int = 3
    longest: int = 6
    slots: int = 2_000_000
    dimensions: int = 50

    def piece_ids(self) -> Column:
        """Return the subword ids of ``word``: negative n-gram hashes, plus ``word_id`` if set."""
        wrapped = concat(lit("<"), "word", lit(">"))
        ngram_ids = transform(
            array_distinct(char_ngrams(wrapped, self.shortest, self.longest)),
            lambda ngram: (-1 - pmod(xxhash64(ngram), lit(self.slots))).cast("int"),
        )
        return array_compact(array_append(ngram_ids, col("word_id")))


@dataclass(frozen=True)
class SubwordModel:
    """A ``vocabulary`` of ``word`` and ``word_id``, with its subword vectors in ``pieces``."""

    vocabulary: DataFrame
    pieces: DataFrame
    spelling: SubwordConfig

    @classmethod
    def fit(
        cls,
        skip_gram: SkipGram,
        config: SubwordConfig = SubwordConfig(),
        epochs: int = 12,
        seed: int = DEFAULT_SEED,
    ) -> SubwordModel:
        """Train subword vectors. Context vectors are per whole word and are then discarded."""
        word_subwords = lookup_table(
            skip_gram.vocabulary.select(
                "word_id", config.piece_ids().alias("ids")
            ).selectExpr(
                "word_id AS whole_id",
                "explode(ids) AS word_id",
                "1 / size(ids) AS part",
            )
        )
        contexts = skip_gram.shares.select("word_id", lit(True).alias("is_context"))
        subwords = (
            word_subwords.select("word_id")
            .distinct()
            .withColumn("is_context", lit(False))
        )

        def compute_gradients(vectors: DataFrame, epoch: int) -> DataFrame:
            means = (
                vectors.filter("NOT is_context")
                .join(word_subwords, "word_id")
                .groupBy(col("whole_id").alias("word_id"), "is_context")
                .agg(vector_sum("vector", config.dimensions, "part").alias("vector"))
            )
            word_vectors = means.unionByName(
                vectors.filter("is_context").select(means.columns)
            )
            word_grads = skip_gram.slopes(word_vectors, epoch, config.dimensions)
            subword_weights = word_subwords.withColumn("is_context", lit(False))
            return (
                word_grads.withColumnRenamed("word_id", "whole_id")
                .join(subword_weights, ["whole_id", "is_context"], "left")
                .groupBy(coalesce("word_id", "whole_id").alias("word_id"), "is_context")
                .agg(
                    vector_sum("slope", config.dimensions, "coalesce(part, 1D)").alias(
                        "slope"
                    )
                )
            )

        initial_df = init_random_vectors(
            subwords.union(contexts), config.dimensions, seed
        )
        with skip_gram.resident_tiles():
            trained_df = optimize_vectors(
                initial_df, compute_gradients, epochs if skip_gram.size else 0
            ).filter("NOT is_context")
        pieces = trained_df.selectExpr("word_id AS piece_id", "vector")
        return cls(skip_gram.vocabulary.select("word", "word_id"), pieces, config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordModel:
        """Load a model written by ``save``."""
        tables = (
            spark.read.parquet(f"{path}/{n}")
            for n in ("vocabulary", "pieces", "spelling")
        )
        vocabulary, pieces, config_df = tables
        return cls(vocabulary, pieces, SubwordConfig(**config_df.first().asDict()))

    def save(self, path: str) -> None:
        """Write the vocabulary, subword vectors and config as Parquet to a new directory."""
        spark = self.pieces.sparkSession
        config_df = create_local_df(
            spark, [asdict(self.spelling).values()], _SUBWORD_CONFIG_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: self.vocabulary.write.parquet(f"{path}/vocabulary"),
            lambda: self.pieces.write.parquet(f"{path}/pieces"),
            lambda: config_df.write.parquet(f"{path}/spelling"),
        )

    def embed(self, words: DataFrame) -> DataFrame:
        """Add ``in_vocabulary`` and ``vector``, the mean of the trained subwords of each ``word``.

        A null word, or one that shares no subword with the vocabulary, gets a zero vector.
        """
        word_ids = words.select("word").distinct().join(self.vocabulary, "word", "left")
        total = vector_sum("vector", self.spelling.dimensions)
        mean = expr("transform(total, value -> float(value / n_pieces))")
        vectors = (
            word_ids.select(
                "word", "word_id", explode(self.spelling.piece_ids()).alias("piece_id")
            )
            .join(self.pieces, "piece_id")
            .groupBy("word", "word_id")
            .agg(total.alias("total"), count("*").alias("n_pieces"))
            .select(
                "word",
                isnotnull("word_id").alias("in_vocabulary"),
                mean.alias("vector"),
            )
        )
        zeros = array_repeat(lit(0).cast("float"), self.spelling.dimensions)
        return (
            words.drop("in_vocabulary", "vector")
            .join(vectors, "word", "left")
            .fillna(False, "in_vocabulary")
            .withColumn("vector", coalesce("vector", zeros))
        )
