SELECT
    * EXCLUDE (place),
    place // channels // width AS pixel_row,
    place // channels % width AS pixel_column,
    unnest(if(channels = 1, [0, 1, 2], [place % 3])) AS colour
FROM (
    SELECT * EXCLUDE (pixels), generate_subscripts(pixels, 1) - 1 AS place, unnest(pixels) AS value
    FROM {{usable_pictures}}
)
