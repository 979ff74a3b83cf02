WITH cells AS (
    SELECT
        file_path,
        12 * (4 * pixel_row // height) + 3 * (4 * pixel_column // width) + colour AS feature,
        avg(value) / 255 AS mean
    FROM {{picture_values}}
    WHERE contains(file_path, '/')
    GROUP BY ALL
),
pictures AS (
    SELECT file_path, split_part(file_path, '/', 1) AS label, list(mean ORDER BY feature) AS features
    FROM cells
    GROUP BY file_path
)
SELECT
    file_path,
    label,
    row_number() OVER (PARTITION BY label ORDER BY file_path) AS class_rank,
    class_rank <= 5000 AS in_sample,
    features
FROM pictures
