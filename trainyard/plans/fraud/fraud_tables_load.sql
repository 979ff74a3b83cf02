WITH points AS (
    SELECT regexp_extract(
        coordinates, '([-+]?[0-9]*\.?[0-9]+) ([-+]?[0-9]*\.?[0-9]+)', ['longitude', 'latitude']
    ) AS point
    FROM venues
),
locations AS (
    SELECT
        try_cast(point.latitude AS DOUBLE) AS latitude,
        try_cast(point.longitude AS DOUBLE) AS longitude
    FROM points
),
fraud AS (SELECT COLUMNS(* EXCLUDE (payment_id))::DOUBLE FROM card_payments),
listed AS (
    SELECT 'fraud' AS table_name, *
    FROM (SELECT coalesce(list(COLUMNS(*)), []) AS "\0" FROM fraud)
    UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations', *
    FROM (SELECT coalesce(list(COLUMNS(*)), []) AS "\0" FROM locations)
    UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    len(cells) AS n_rows,
    list_count(cells) AS n_values,
    list_min([cell FOR cell IN cells IF isfinite(cell)]) AS min_value,
    list_max([cell FOR cell IN cells IF isfinite(cell)]) AS max_value
FROM listed
