SELECT file_path, height, width, list(gray::SMALLINT ORDER BY pixel_row, pixel_column) AS pixels
FROM (
    SELECT
        file_path, height, width, pixel_row, pixel_column,
        (sum([299, 587, 114][colour + 1] * value) + 500) // 1000 AS gray
    FROM {{picture_values}}
    GROUP BY ALL
)
GROUP BY ALL
