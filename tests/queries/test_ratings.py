"""Tests for rating dataset splits and rating prediction."""

from collections import Counter

import pytest

from tests.brute_force import HELD_OUT_SQL, get_ratings_with_split_flags
from tests.support import are_finite, group_rows, index_rows, is_plausible_count, query
from trainyard.plans.ratings import exploring, recommending, splitting
from trainyard.statements import read_statements


def drop_split_column(rows):
    assert all((row["split"] == "train") != row["held_out"] for row in rows)
    return sorted(tuple(row.values())[:-1] for row in rows)


def to_sorted_tuples(table):
    return sorted(tuple(row.values()) for row in table.to_pylist())


@query(splitting.rating_time_splits)
def test_presets_split_by_date_and_drop_cold_starts(rows, tables):
    expected = tables.sql(
        f"""WITH covered AS (
            SELECT preset, file_id, line_no, user_id, movie_id, rating, day > last AS held_out
            FROM (
                SELECT *, make_timestamp(rated_at * 1000000)::DATE::VARCHAR AS day
                FROM ({read_statements()["rating_files_parse"]})
            )
            JOIN (VALUES
                ('full', '1999-12-01', '2005-11-30', '2005-12-31'),
                ('6m', '2005-06-01', '2005-11-30', '2005-12-31'),
                ('3m', '2005-09-01', '2005-11-30', '2005-12-31'),
                ('1y', '2004-06-01', '2005-05-31', '2005-06-30')
            ) AS presets(preset, first, last, final) ON day BETWEEN first AND final
        )
        SELECT * FROM covered
        WHERE (preset, user_id) IN (SELECT preset, user_id FROM covered WHERE NOT held_out)
            AND (preset, movie_id) IN (SELECT preset, movie_id FROM covered WHERE NOT held_out)"""
    )
    assert drop_split_column(rows) == to_sorted_tuples(expected)
    splits = [row["split"] for row in rows if row["held_out"]]
    assert set(splits) <= {"valid", "test"} and is_plausible_count(
        splits.count("valid"), len(splits), 0.5
    )


@query(splitting.rating_user_splits)
def test_train_split_contains_earliest_ratings_per_user(rows, tables):
    expected = tables.sql(
        f"""WITH marked AS (
            SELECT rating_id, user_id, movie_id, rating, {HELD_OUT_SQL}
            FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
        )
        SELECT * FROM marked WHERE movie_id IN (SELECT movie_id FROM marked WHERE NOT held_out)"""
    )
    assert drop_split_column(rows) == to_sorted_tuples(expected)
    user_splits = {(row["user_id"], row["split"]) for row in rows if row["held_out"]}
    assert len(user_splits) == len(dict(user_splits))
    assert is_plausible_count(
        list(dict(user_splits).values()).count("valid"), len(user_splits), 0.5
    )


@pytest.fixture(scope="module")
def marked(tables):
    return get_ratings_with_split_flags(tables)


@query(recommending.recommend_top_movies)
def test_ranks_top_ten_unseen_movies_per_user(rows, marked, tables):
    seen = {(r["user_id"], r["movie_id"]) for r in marked if not r["held_out"]}
    train_movies = {movie for _, movie in seen}
    movies_by_id = index_rows(tables.rows("movies"), "movie_id")
    recs_by_user = group_rows(
        sorted(rows, key=lambda row: (-row["prediction"], row["movie_id"])), "user_id"
    )
    for user in {user for user, _ in seen} | set(recs_by_user):
        unseen = {movie for movie in train_movies if (user, movie) not in seen}
        assert [row["place"] for row in recs_by_user[user]] == list(
            range(1, min(len(unseen), 10) + 1)
        )
        assert set(index_rows(recs_by_user[user], "movie_id")) <= unseen
    assert all(
        row["title"] == movies_by_id.get(row["movie_id"], {}).get("title")
        for row in rows
    )


@query(recommending.recommend_new_users)
def test_predicts_held_out_ratings_for_new_users(rows, marked):
    train_movies = {rating["movie_id"] for rating in marked if not rating["is_new"]}
    new_user_ratings = [
        rating
        for rating in marked
        if rating["is_new"] and rating["movie_id"] in train_movies
    ]
    posted_counts = Counter(
        rating["user_id"] for rating in new_user_ratings if not rating["held_out"]
    )
    assert sorted(
        (r["user_id"], r["movie_id"], r["n_posted"], r["actual"]) for r in rows
    ) == sorted(
        (r["user_id"], r["movie_id"], posted_counts[r["user_id"]], r["rating"])
        for r in new_user_ratings
        if r["held_out"]
    )
    assert rows and all(are_finite(row["prediction"]) for row in rows)


@query(recommending.recommender_train_predict)
def test_predictions_cover_holdout_set(rows, marked):
    train = [rating for rating in marked if not rating["held_out"]]
    users, movies = (
        {rating[column] for rating in train} for column in ("user_id", "movie_id")
    )
    assert {
        pair: row["actual"]
        for pair, row in index_rows(rows, "user_id", "movie_id").items()
    } == {
        (r["user_id"], r["movie_id"]): r["rating"]
        for r in marked
        if r["held_out"] and r["user_id"] in users and r["movie_id"] in movies
    }
    assert all(are_finite(row["prediction"]) for row in rows)


@query(exploring.rating_profile_pages)
def test_pages_are_slices_of_full_profiles(rows, tables):
    expected = []
    for profile in tables.sql(read_statements()["rating_profiles"]).to_pylist():
        for page, start in enumerate(range(0, profile["n"], 1000)):
            ids, ratings = (
                profile[name][start : start + 1000] for name in ("minor_ids", "ratings")
            )
            expected.append(
                (profile["major"], profile["major_id"], page, len(ids), ids, ratings)
            )
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


@query(exploring.rating_sparse_batches)
def test_sparse_batches_map_users_to_rows_and_movies_to_columns(rows, tables):
    ratings = tables.sql(
        "FROM ratings WHERE isfinite(rating) ORDER BY rating_id"
    ).to_pylist()
    cells = index_rows(rows, "rating_id")
    user_positions = {}
    movie_columns = {}
    assert len(cells) == len(ratings)
    for rating in ratings:
        cell = cells[rating["rating_id"]]
        position = cell["batch_no"], cell["row_no"]
        assert cell["rating"] == rating["rating"]
        assert cell["column_no"] == movie_columns.setdefault(
            rating["movie_id"], len(movie_columns)
        )
        assert position == user_positions.setdefault(rating["user_id"], position)
    assert sorted(user_positions.values()) == [
        divmod(i, 128) for i in range(len(user_positions))
    ]
