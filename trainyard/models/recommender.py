"""Biased matrix factorisation for explicit ratings (Koren, Bell and Volinsky, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, ceil, coalesce, col, explode, expr

from trainyard.batches import from_matrix, to_matrix
from trainyard.execution import (
    run_concurrently,
    lookup_table,
    materialize,
    get_parallelism,
)
from trainyard.functions.arrays import dot
from trainyard.functions.core import clip
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.ordering import with_running_sums

_SIDES = ("user", "movie")
_SIDE_SCHEMA = "{0}_id long, {0}_index int, {0}_bias double, {0}_factors array<float>"
_MIN_RATINGS_PER_BLOCK = 25_000


@dataclass(frozen=True)
class RatingModel:
    """User and movie tables, each holding the original id, dense index, bias and latent factors.

    Both tables stay distributed and also serve as id mappings. Movie biases include the global
    mean rating.
    """

    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 8,
        iterations: int = 6,
        penalty: float = 0.2,
        bias_damping: float = 4.0,
        max_ratings_per_index: int = 20_000,
        seed: int = DEFAULT_SEED,
    ) -> RatingModel:
        """Fit damped biases on ``user_id``, ``movie_id`` and ``rating``, then ALS on the residuals.

        Duplicate ratings of a pair are averaged. ALS only accepts 32-bit indexes and processes all
        ratings of an index in one task, so skewed users and movies are salted across several
        indexes. The ALS factors only initialise a final alternating step, which refits every user
        and then every movie on all of its ratings.
        """
        spark = ratings.sparkSession
        pairs = ratings.groupBy("user_id", "movie_id").agg(
            avg("rating").alias("rating")
        )
        pairs = materialize(pairs)
        count, mean = pairs.agg(F.count("*"), avg("rating")).first()
        if not count:
            return cls(
                *(spark.createDataFrame([], _SIDE_SCHEMA.format(s)) for s in _SIDES)
            )

        def damped_mean(residual: Column) -> Column:
            return F.sum(residual) / (F.count("*") + bias_damping)

        movie_bias = mean + damped_mean(col("rating") - mean)
        movies = _build_entity_index(pairs, "movie", movie_bias, max_ratings_per_index)
        pairs = pairs.join(movies, "movie_id")
        user_bias = damped_mean(expr("rating - movie_bias"))
        users = _build_entity_index(pairs, "user", user_bias, max_ratings_per_index)
        residuals = pairs.join(users, "user_id").select(
            "user_id",
            "movie_id",
            _salted_index("user", seed).alias("user"),
            _salted_index("movie", seed).alias("item"),
            expr("rating - movie_bias - user_bias AS rating"),
        )
        residuals = materialize(residuals)

        als = ALS(rank=rank, maxIter=iterations, regParam=penalty, seed=seed)
        n_blocks = min(get_parallelism(spark), count // _MIN_RATINGS_PER_BLOCK + 1)
        als_model = als.setNumBlocks(n_blocks).fit(residuals)
        initial_movies = lookup_table(
            _with_mean_factors(movies, "movie", als_model.itemFactors)
        )
        users = _fit_ridge_factors(
            users, "user", residuals.join(initial_movies, "movie_id"), rank, penalty
        )
        movies = _fit_ridge_factors(
            movies, "movie", residuals.join(users, "user_id"), rank, penalty
        )
        return cls(users, movies)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a model written by ``save``."""
        return cls(
            *(
                spark.read.schema(_SIDE_SCHEMA.format(s)).parquet(f"{path}/{s}s")
                for s in _SIDES
            )
        )

    def save(self, path: str) -> None:
        """Write both tables as Parquet to a new directory."""
        run_concurrently(
            self.users.sparkSession,
            lambda: self.users.write.parquet(f"{path}/users"),
            lambda: self.movies.write.parquet(f"{path}/movies"),
        )

    def fold_in(
        self,
        new_users: DataFrame,
        ratings: DataFrame,
        bias_damping: float = 3.0,
        penalty: float = 1.5,
        rating_range: tuple[float, float] = (0.0, 5.0),
    ) -> RatingModel:
        """Return a model for ``new_users``, fitted only on ``ratings`` with the movies held fixed.

        Each ``user_id`` gets a bias and factors from a ridge regression on its ``n_posted`` ratings
        of known movies, or zeros if it has none. Ratings are clipped to ``rating_range`` and
        duplicates are averaged. The normal equations are sums, so no single task has to collect
        all of a user's ratings.
        """
        rank = self.movies.selectExpr("coalesce(max(size(movie_factors)), 0)").first()[
            0
        ]
        pairs = (
            ratings.filter("NOT isnan(rating)")
            .groupBy("user_id", "movie_id")
            .agg(avg(clip("rating", *rating_range)).alias("rating"))
            .dropna()
            .join(self.movies, "movie_id")
        )
        features = ["1D", *(f"double(movie_factors[{dim}])" for dim in range(rank))]
        sums = _normal_equations(features, "(rating - movie_bias)")
        equations = pairs.groupBy("user_id").agg(
            sums.alias("sums"), F.count("*").alias("n_posted")
        )
        solution = _solve_ridge("sums", [bias_damping, *[penalty] * rank]).alias(
            "solution"
        )
        users = (
            new_users.select("user_id")
            .distinct()
            .join(equations.select("user_id", "n_posted", solution), "user_id", "left")
            .withColumn(
                "solution", coalesce("solution", expr(f"array_repeat(0F, {rank + 1})"))
            )
            .selectExpr(
                "user_id",
                "coalesce(n_posted, 0) AS n_posted",
                "double(solution[0]) AS user_bias",
                f"slice(solution, 2, {rank}) AS user_factors",
            )
        )
        return RatingModel(lookup_table(users), self.movies)

    def predict(
        self, pairs: DataFrame, rating_range: tuple[float, float] = (0.0, 5.0)
    ) -> DataFrame:
        """Add ``prediction``, clipped to ``rating_range``; null for an unknown user or movie."""
        estimate = expr("movie_bias + user_bias") + dot("user_factors", "movie_factors")
        return (
            pairs.join(self.users, "user_id", "left")
            .join(self.movies, "movie_id", "left")
            .select(*pairs.columns, clip(estimate, *rating_range).alias("prediction"))
        )


def _build_entity_index(
    pairs: DataFrame, side: str, bias: Column, max_ratings: int
) -> DataFrame:
    """Return each id's bias and salted index range, as its first ``index`` and size ``parts``."""
    parts = ceil(F.count("*") / max_ratings).alias("parts")
    entities = materialize(pairs.groupBy(f"{side}_id").agg(bias.alias("bias"), parts))
    indexed_df = with_running_sums(
        entities, {"used": col("parts")}, [f"{side}_id"]
    ).selectExpr(
        f"{side}_id",
        f"int(used - parts) AS {side}_index",
        f"bias AS {side}_bias",
        f"int(parts) AS {side}_parts",
    )
    return lookup_table(indexed_df)


def _salted_index(side: str, seed: int) -> Column:
    """Pick a salted index at random per pair, which keeps all indexes in the same factor space."""
    rng = KeyedRandom(seed, f"{side} index", "user_id", "movie_id")
    return col(f"{side}_index") + rng.below(col(f"{side}_parts"))


def _with_mean_factors(entities: DataFrame, side: str, factors: DataFrame) -> DataFrame:
    """Replace ``parts`` with the factors averaged over each entity's salted indexes."""
    mean = Summarizer.mean(array_to_vector(col("features")))
    indexes = expr(f"sequence({side}_index, {side}_index + {side}_parts - 1)")
    return (
        entities.withColumn("id", explode(indexes))
        .join(factors, "id")
        .groupBy(f"{side}_id", f"{side}_index", f"{side}_bias")
        .agg(vector_to_array(mean, "float32").alias(f"{side}_factors"))
    )


def _fit_ridge_factors(
    entities: DataFrame, side: str, residuals: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Replace ``parts`` with factors fitted by ridge regression on the other side's factors.

    The normal equations are sums, so no single task has to collect all ratings of a hot key. As in
    ALS, the penalty scales with the number of ratings.
    """
    (other_side,) = set(_SIDES) - {side}
    features = [f"double({other_side}_factors[{dim}])" for dim in range(rank)]
    means = _normal_equations(features, "rating", averaged=True)
    equations = residuals.groupBy(f"{side}_id").agg(means.alias("means"))
    factors = _solve_ridge("means", [penalty] * rank).alias(f"{side}_factors")
    factors_df = equations.select(f"{side}_id", factors)
    return lookup_table(entities.drop(f"{side}_parts").join(factors_df, f"{side}_id"))


def _normal_equations(
    features: Sequence[str], target: str, averaged: bool = False
) -> Column:
    """Aggregate the upper triangle of a group's normal equations, with the right-hand side last.

    Plain sums stay in whole-stage codegen; a vector aggregate would serialise an object per group.
    """
    columns = (*features, target)
    divisor = " / count(*)" if averaged else ""
    products = (
        f"{row} * {column}" for i, row in enumerate(features) for column in columns[i:]
    )
    return expr(
        f"array({', '.join(f'sum({product}){divisor}' for product in products)})"
    )


def _solve_ridge(equations_col: str, penalties: Sequence[float]) -> Column:
    @arrow_udf("array<float>")
    def solve(terms: pa.Array) -> pa.Array:
        size = len(penalties)
        rows, columns = np.triu_indices(size, m=size + 1)
        systems = np.zeros((len(terms), size + 1, size + 1))
        systems[:, rows, columns] = systems[:, columns, rows] = to_matrix(terms)
        solutions = np.linalg.solve(
            systems[:, :-1, :-1] + np.diag(penalties), systems[:, :-1, -1:]
        )
        return from_matrix(solutions[..., 0].astype(np.float32))

    return solve(equations_col)
