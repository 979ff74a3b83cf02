"""Tests for top-k recommendations (compared with brute force) and cold-start predictions."""

import numpy as np
import pytest

from tests.support import collect_sorted_tuples
from trainyard.execution import create_local_df
from trainyard.models.recommender import RatingModel
from trainyard.models.shortlists import TopKRecommender, _select_lowest_costs

FACTOR_SCHEMA_TEMPLATE = "{0}_id long, {0}_bias double, {0}_factors array<float>"
PAIR_SCHEMA = "user_id long, movie_id long"


def build_rating_model(spark, user_bias, user_factors, movie_bias, movie_factors):
    params_by_entity = {
        "user": (user_bias, user_factors),
        "movie": (movie_bias, movie_factors),
    }
    return RatingModel(
        *(
            create_local_df(
                spark,
                zip(range(len(bias)), bias, factors.tolist()),
                FACTOR_SCHEMA_TEMPLATE.format(entity),
            )
            for entity, (bias, factors) in params_by_entity.items()
        )
    )


def test_top_k_matches_brute_force_and_prunes_most_of_catalogue(spark):
    rng = np.random.default_rng(0)

    def sample_quantized_normal(stddev, *shape):
        # Sums and products of multiples of 1/8 are exact in floating point, so many scores tie.
        return np.rint(rng.normal(0, 8 * stddev, shape)) / 8

    user_bias = sample_quantized_normal(0.3, 80)
    user_factors = sample_quantized_normal(0.25, 80, 4)
    movie_bias = 2.5 + sample_quantized_normal(0.6, 1500)
    movie_factors = sample_quantized_normal(0.25, 1500, 4)
    # Users 0 and 1 have all predictions clipped to a bound of the rating scale, so they tie.
    # Users 2 and 3 have seen all or nearly all movies.
    user_bias[:2] = 9, -9
    seen = rng.random((80, 1500)) < 0.1
    seen[2], seen[3, 4:] = True, True
    scores = (user_factors @ movie_factors.T + user_bias[:, None] + movie_bias).clip(
        0, 5
    )
    expected = [
        (user, movie, scores[user, movie], rank)
        for user, ranking in enumerate(np.argsort(-scores, kind="stable"))
        for rank, movie in enumerate(ranking[~seen[user, ranking]][:10], 1)
    ]

    model = build_rating_model(
        spark, user_bias, user_factors, movie_bias, movie_factors
    )
    seen_pairs = create_local_df(
        spark, [*np.argwhere(seen).tolist() * 2, (0, -7), (-7, 0)], PAIR_SCHEMA
    )
    result = TopKRecommender(block_movies=32, band_users=30).best_unseen(
        model, seen_pairs
    )
    assert collect_sorted_tuples(result.rows) == sorted(expected)
    assert result.visits + result.skipped_visits == 80 * 47
    assert result.skipped_visits > 4 * result.visits


def test_select_lowest_costs_matches_stable_sort():
    rng = np.random.default_rng(2)
    costs = rng.integers(6, size=(200, 30)).astype(float)
    allowed = rng.random((200, 30)) < 0.6
    limits = rng.choice([-1, 0, 2, np.inf], 200)
    expected = [
        (row, column)
        for row, ranking in enumerate(costs.argsort(kind="stable"))
        for column in [
            c for c in ranking if allowed[row, c] and costs[row, c] <= limits[row]
        ][:4]
    ]
    assert list(zip(*_select_lowest_costs(costs, allowed, limits, 4))) == sorted(
        expected
    )


def test_model_without_movies_returns_no_recommendations(spark):
    model = build_rating_model(spark, [0.5], np.ones((1, 2)), [], np.ones((0, 2)))
    assert (
        TopKRecommender()
        .best_unseen(model, create_local_df(spark, [], PAIR_SCHEMA))
        .rows.isEmpty()
    )


def test_fold_in_matches_ridge_regression_on_posted_ratings_of_known_movies(spark):
    rng = np.random.default_rng(1)
    bias = 3 + rng.normal(0, 0.3, 6)
    factors = rng.normal(0, 0.5, (6, 2))
    ratings = [4.0, 1.0, 5.0]
    model = build_rating_model(spark, [2.0], np.ones((1, 2)), bias, factors)
    posted_ratings = [
        (user, movie, rating) for user in (0, 7) for movie, rating in enumerate(ratings)
    ]
    posted_ratings += [(7, 99, 1.0), (7, 2, 1e300), (7, 3, None), (8, 99, 5.0)]
    query_pairs = create_local_df(
        spark, [(0, 5), (7, 5), (8, 5), (9, 5), (9, 99)], PAIR_SCHEMA
    )
    fold_in_model = model.fold_in(
        query_pairs,
        create_local_df(spark, posted_ratings, f"{PAIR_SCHEMA}, rating double"),
        3.0,
        1.5,
    )

    design = np.column_stack([np.ones(6), factors])
    normal_matrix = design[:3].T @ design[:3] + np.diag([3.0, 1.5, 1.5])
    fitted = bias[5] + design[5] @ np.linalg.solve(
        normal_matrix, design[:3].T @ (ratings - bias[:3])
    )
    predictions = [
        row[2] for row in collect_sorted_tuples(fold_in_model.predict(query_pairs))
    ]
    assert predictions == pytest.approx(
        [fitted, fitted, bias[5], bias[5], None], abs=1e-5
    )
    assert collect_sorted_tuples(fold_in_model.users["user_id", "n_posted"]) == [
        (0, 3),
        (7, 3),
        (8, 0),
        (9, 0),
    ]
