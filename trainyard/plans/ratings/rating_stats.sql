SELECT
    count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies,
    min(rated_at) AS first_at,
    max(rated_at) AS last_at,
    CASE WHEN first_at BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(first_at * 1000000)::DATE END AS first_date,
    CASE WHEN last_at BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(last_at * 1000000)::DATE END AS last_date
FROM ratings
