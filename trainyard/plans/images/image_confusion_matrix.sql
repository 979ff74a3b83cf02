WITH classes AS (SELECT list(DISTINCT label) AS names FROM {{image_sample_features}}),
cells AS (
    SELECT actual, unnest(names) AS predicted FROM (SELECT names, unnest(names) AS actual FROM classes)
)
SELECT
    actual,
    predicted,
    count(file_path) AS n,
    count(file_path) / nullif(sum(count(file_path)) OVER (PARTITION BY actual), 0) AS share
FROM cells LEFT JOIN {{validation_distances}} ON label = actual AND candidate = predicted AND place = 1
GROUP BY actual, predicted
