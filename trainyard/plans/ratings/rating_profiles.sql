SELECT
    major,
    major_id,
    count(*) AS n,
    list(minor_id ORDER BY minor_id, rating_id) AS minor_ids,
    list(rating ORDER BY minor_id, rating_id) AS ratings
FROM (
    SELECT 'user' AS major, user_id AS major_id, movie_id AS minor_id, rating_id, rating FROM ratings
    UNION ALL
    SELECT 'movie', movie_id, user_id, rating_id, rating FROM ratings
)
WHERE isfinite(rating)
GROUP BY major, major_id
