WITH segments AS (
    SELECT feature, code, count(*) AS n, count(*) FILTER (arr_delay > 0) AS n_delayed
    FROM flights UNPIVOT (code FOR feature IN (unique_carrier, origin, dest))
    WHERE arr_delay IS NOT NULL
    GROUP BY feature, code
)
SELECT
    * EXCLUDE (p),
    2 * p * (1 - p) AS gini,
    CASE WHEN p IN (0, 1) THEN 0 ELSE -p * log2(p) - (1 - p) * log2(1 - p) END AS entropy
FROM (SELECT *, n_delayed / n AS p FROM segments)
