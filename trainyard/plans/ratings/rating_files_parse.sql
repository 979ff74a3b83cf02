WITH files AS (
    SELECT
        movie_id AS file_id,
        [regexp_replace(line, '^\s+|\s+$', '', 'g') FOR line IN split(rating_file, chr(10))] AS lines
    FROM movies
),
lines AS (
    SELECT
        file_id,
        try_cast(regexp_extract(lines[1], '^([0-9]{1,18}):$', 1) AS BIGINT) AS header,
        generate_subscripts(lines, 1)::INTEGER AS line_no,
        unnest(lines) AS line
    FROM files
),
checked AS (
    SELECT
        *,
        try_cast(split_part(line, ',', 3) AS DATE) AS day,
        coalesce(
            header IS NOT NULL AND year(day) >= 1
            AND regexp_full_match(line, '\d{1,18},\d+(\.\d+)?,\d{4}-\d\d-\d\d'),
            false
        ) AS ok
    FROM lines
    WHERE line <> '' AND NOT (line_no = 1 AND header IS NOT NULL)
)
SELECT
    file_id,
    line_no,
    CASE WHEN ok THEN 'ok' WHEN header IS NULL THEN 'bad_file' ELSE 'bad_line' END AS status,
    CASE WHEN ok THEN header END AS movie_id,
    CASE WHEN ok THEN split_part(line, ',', 1)::BIGINT END AS user_id,
    CASE WHEN ok THEN split_part(line, ',', 2)::DOUBLE END AS rating,
    CASE WHEN ok THEN epoch(day)::BIGINT END AS rated_at
FROM checked
