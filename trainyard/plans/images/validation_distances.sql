WITH pictures AS (
    SELECT *, class_rank <= round(0.8 * count(*) OVER (PARTITION BY label)) AS trains
    FROM {{image_sample_features}}
),
classes AS (
    SELECT label AS candidate, list(mean ORDER BY feature) AS centre
    FROM (
        SELECT label, feature, avg(features[feature]) AS mean
        FROM (SELECT *, unnest(range(1, 49)) AS feature FROM pictures WHERE trains)
        GROUP BY ALL
    )
    GROUP BY label
)
SELECT
    file_path,
    label,
    candidate,
    list_distance(features, centre) ^ 2 AS squared,
    row_number() OVER (PARTITION BY file_path ORDER BY squared, candidate) AS place
FROM pictures JOIN classes ON NOT trains
