"""Top-k unseen movies per user under a rating model, using exact maximum inner product search.

A prediction is bounded above by the two biases plus the product of the factor norms (Teflioudi,
Gemulla and Mykytiuk, 2015). Movies are sorted by that bound at the mean user norm and split into
blocks, which are searched in waves of increasing size. For each user, blocks whose bound cannot
beat the current k-th result are pruned, and the search stops once no candidate blocks remain. Most
users are therefore scored against only the head of the catalogue, regardless of its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from trainyard.batches import iter_row_slices, to_matrix
from trainyard.execution import lookup_table, get_parallelism
from trainyard.functions.arrays import dot
from trainyard.functions.core import clip, collection_literal, integer_divide
from trainyard.models.recommender import RatingModel
from trainyard.operators.distances import kth_smallest
from trainyard.operators.ordering import with_position
from trainyard.operators.selection import union_all

# ``cost`` is the negated prediction, so an ascending sort breaks ties by the lower movie id.
_TOP_K_LIST_TYPE = "array<struct<cost: double, movie_id: long>>"
_BLOCK_BOUNDS_TYPE = "array<struct<block: long, promise: double, shortest: double, longest: double, id: long>>"
_WAVE_GROWTH, _MAX_WAVE_BLOCKS = 4, 256
_ROUNDING_MARGIN = 1e-5


class TopKRecommendations(NamedTuple):
    """Rows of ``user_id``, ``movie_id``, ``prediction`` and ``place``, with search statistics.

    A visit is one user scored against one block of movies.
    """

    rows: DataFrame
    visits: int
    skipped_visits: int


@dataclass(frozen=True)
class TopKRecommender:
    """Recommends ``length`` movies per user, scoring tiles of ``band_users`` x ``block_movies``."""

    length: int = 10
    scale: tuple[float, float] = (0.0, 5.0)
    block_movies: int = 512
    band_users: int = 8192

    def best_unseen(self, model: RatingModel, seen: DataFrame) -> TopKRecommendations:
        """Return each user's top-k movies, excluding ``seen`` pairs; ties go to the lower id."""
        users = model.users.withColumns(
            {"norm": _factor_norm("user"), "best": array().cast(_TOP_K_LIST_TYPE)}
        )
        n_users, mean_norm = users.selectExpr(
            "count(*)", "coalesce(avg(norm), 0)"
        ).first()
        movies = model.movies.withColumn("norm", _factor_norm("movie"))
        movies = movies.withColumn(
            "promise", col("movie_bias") + mean_norm * col("norm")
        )
        ranked = with_position(movies, [-col("promise"), "movie_id"])
        block = integer_divide("position", self.block_movies)
        catalogue = lookup_table(ranked.withColumn("block", block))
        seen = seen.select("user_id", "movie_id").dropna()
        seen = lookup_table(
            seen.join(catalogue["movie_id", "block"], "movie_id").distinct()
        )

        finished_dfs, visits, start, size = [], 0, 0, 1
        while True:
            stop = start + size
            candidates = self._hopeful_blocks(
                _block_bounds(catalogue, start, stop), mean_norm
            )
            users = users.withColumn("blocks", candidates)
            finished_dfs.append(
                users.filter("size(blocks) = 0").select("user_id", "best")
            )
            wave_blocks = array_remove("blocks", stop)
            users = users.filter("size(blocks) > 0").withColumn("blocks", wave_blocks)
            n_active, wave_visits = users.selectExpr(
                "count(*)", "sum(size(blocks))"
            ).first()
            if not n_active:
                break
            in_wave = col("block").between(start, stop - 1)
            wave_movies = catalogue.filter(in_wave)
            wave_seen = seen.filter(in_wave)
            users = lookup_table(
                self._after_wave(users, n_active, wave_movies, wave_seen)
            )
            visits = visits + wave_visits
            start = stop
            size = min(_WAVE_GROWTH * size, _MAX_WAVE_BLOCKS)

        entries = union_all(finished_dfs).selectExpr(
            "user_id", "posexplode(best) AS (at, entry)"
        )
        rows = entries.selectExpr(
            "user_id",
            "entry.movie_id",
            "0 - entry.cost AS prediction",
            "at + 1 AS place",
        )
        n_blocks = math.ceil(catalogue.count() / self.block_movies)
        return TopKRecommendations(rows, visits, n_users * n_blocks - visits)

    def _hopeful_blocks(self, bounds: Column, mean_norm: float) -> Column:
        """Return the ids of the candidate blocks that could still improve a user's top-k list."""

        def is_candidate(bound: Column) -> Column:
            norm_delta = col("norm") - mean_norm
            adjustment = greatest(
                norm_delta * bound["shortest"], norm_delta * bound["longest"]
            )
            upper_bound = col("user_bias") + bound["promise"] + adjustment
            max_score = clip(upper_bound + _ROUNDING_MARGIN, *self.scale)
            kth_best = get("best", self.length - 1)
            wins_tie = (-max_score == kth_best["cost"]) & (
                bound["id"] < kth_best["movie_id"]
            )
            return kth_best.isNull() | (-max_score < kth_best["cost"]) | wins_tie

        return F.filter(bounds, is_candidate)["block"]

    def _after_wave(
        self, users: DataFrame, n_users: int, wave_movies: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Score each user's candidate ``blocks`` and merge the results into their top-k list."""
        n_bands = math.ceil(n_users / self.band_users)
        band = pmod(xxhash64(col("user_id").cast("long")), lit(n_bands)).alias("band")
        # Union in the seen pairs to shuffle them straight to their tile; only they have a movie_id.
        user_rows = users.select(
            "user_id",
            "user_bias",
            "user_factors",
            coalesce(get("best", self.length - 1)["cost"], lit(math.inf)).alias(
                "last_cost"
            ),
            band,
            explode("blocks").alias("block"),
        ).unionByName(seen.select("*", band), allowMissingColumns=True)
        movie_rows = wave_movies.withColumn(
            "band", expr(f"explode(sequence(0L, {n_bands - 1}L))")
        )

        def search_tile(band: pa.Table, block: pa.Table) -> pa.Table:
            return self._best_in_tile(band, block)

        n_partitions = get_parallelism(users.sparkSession)
        left, right = (
            df.repartition(n_partitions, "band", "block").groupBy("band", "block")
            for df in (user_rows, movie_rows)
        )
        candidates = (
            left.cogroup(right)
            .applyInArrow(search_tile, "user_id long, cost double, movie_id long")
            .groupBy("user_id")
            .agg(collect_list(struct("cost", "movie_id")).alias("found"))
        )
        merged = F.slice(sort_array(concat("best", "found")), 1, self.length)
        joined = users.join(candidates, "user_id", "left")
        return joined.withColumn("best", coalesce(merged, "best")).drop(
            "found", "blocks"
        )

    def _best_in_tile(self, band: pa.Table, movies: pa.Table) -> pa.Table:
        users = band.filter(band["movie_id"].is_null()).sort_by("user_id")
        seen = band.select(["user_id", "movie_id"]).drop_null()
        movies = movies.sort_by("movie_id")
        user_ids = users["user_id"].to_numpy()
        movie_ids = movies["movie_id"].to_numpy()
        seen = seen.filter(np.isin(seen["user_id"].to_numpy(), user_ids))
        seen_user_idx = user_ids.searchsorted(seen["user_id"].to_numpy())
        unseen = np.ones((len(users), len(movies)), bool)
        unseen[seen_user_idx, movie_ids.searchsorted(seen["movie_id"].to_numpy())] = (
            False
        )

        movie_factors = to_matrix(movies["movie_factors"])
        movie_bias = movies["movie_bias"].to_numpy()
        user_factors = to_matrix(users["user_factors"])
        user_bias = users["user_bias"].to_numpy()
        max_costs = users["last_cost"].to_numpy()
        results = [(user_ids[:0], max_costs[:0], movie_ids[:0])]
        for chunk in iter_row_slices(len(users), 32 * len(movies)):
            scores = user_factors[chunk] @ movie_factors.T
            scores += user_bias[chunk, None] + movie_bias
            costs = np.negative(scores.clip(*self.scale, out=scores), out=scores)
            rows, columns = _select_lowest_costs(
                costs, unseen[chunk], max_costs[chunk], self.length
            )
            results.append(
                (user_ids[chunk][rows], costs[rows, columns], movie_ids[columns])
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["user_id", "cost", "movie_id"]
        )


def _select_lowest_costs(
    costs: np.ndarray, allowed: np.ndarray, max_costs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of each row's ``k`` lowest allowed costs, up to its ``max_costs`` entry.

    The result is not sorted by cost. Ties go to the lower column index.
    """
    selected = allowed & (costs <= max_costs[:, None])
    overflow_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    candidates = np.where(selected[overflow_rows], costs[overflow_rows], np.inf)
    kth_cost = kth_smallest(candidates, k)[:, None]
    below = candidates < kth_cost
    tied = candidates == kth_cost
    tie_slots = k - np.count_nonzero(below, axis=1, keepdims=True)
    selected[overflow_rows] = below | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= tie_slots
    )
    return np.divmod(np.flatnonzero(selected), costs.shape[1])


def _factor_norm(side: str) -> Column:
    return sqrt(dot(f"{side}_factors", f"{side}_factors"))


def _block_bounds(catalogue: DataFrame, start: int, stop: int) -> Column:
    """Return pruning bounds for each block in a wave; entry ``stop`` covers all later blocks."""
    bounds_df = (
        catalogue.filter(col("block") >= start)
        .groupBy(least("block", lit(stop)).alias("block"))
        .agg(
            F.max("promise").alias("promise"),
            F.min("norm").alias("shortest"),
            F.max("norm").alias("longest"),
            F.min("movie_id").alias("id"),
        )
    )
    return collection_literal(
        [row.asDict() for row in bounds_df.collect()], _BLOCK_BOUNDS_TYPE
    )
