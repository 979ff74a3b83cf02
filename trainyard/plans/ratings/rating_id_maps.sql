WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY rated_at, rating_id)
            > floor(0.7::DOUBLE * count(*) OVER (PARTITION BY user_id)) AS held_out
    FROM ratings
    WHERE rated_at IS NOT NULL
),
user_map AS (
    SELECT user_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS user_index
    FROM marked WHERE NOT held_out GROUP BY user_id
),
movie_map AS (
    SELECT movie_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS movie_index
    FROM marked WHERE NOT held_out GROUP BY movie_id
)
SELECT
    rating_id, held_out, user_index, movie_index,
    user_index IS NULL OR movie_index IS NULL AS unseen
FROM marked LEFT JOIN user_map USING (user_id) LEFT JOIN movie_map USING (movie_id)
