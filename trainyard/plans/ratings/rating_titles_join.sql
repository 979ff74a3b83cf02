SELECT rating_id, user_id, movie_id, rating, title, release_year
FROM ratings LEFT JOIN movies USING (movie_id)
