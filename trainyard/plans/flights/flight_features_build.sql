WITH carriers AS (
    SELECT unique_carrier AS code, row_number() OVER (ORDER BY min(flight_id)) - 1 AS id
    FROM flights
    WHERE code IS NOT NULL
    GROUP BY code
),
airports AS (
    SELECT code, row_number() OVER (ORDER BY min([pass, flight_id])) - 1 AS id
    FROM (
        SELECT origin AS code, 0 AS pass, flight_id FROM flights
        UNION ALL
        SELECT dest, 1, flight_id FROM flights
    )
    WHERE code IS NOT NULL
    GROUP BY code
),
wide AS (
    SELECT
        flight_id, flight_year, flight_month, day_of_month, day_of_week, crs_dep_time,
        crs_arr_time, c.id AS carrier_id, flight_num, actual_elapsed_time, o.id AS origin_id,
        d.id AS dest_id, distance_miles, diverted, arr_delay, (arr_delay > 0)::INTEGER AS delayed
    FROM flights
    LEFT JOIN carriers c ON c.code = unique_carrier
    LEFT JOIN airports o ON o.code = origin
    LEFT JOIN airports d ON d.code = dest
)
SELECT
    flight_id,
    try_cast(COLUMNS(* EXCLUDE (flight_id, cells)) AS SMALLINT),
    coalesce(list_min(cells) < -32768 OR list_max(cells) > 32767, false) AS overflow
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (flight_id))) AS cells FROM wide)
