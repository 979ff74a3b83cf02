WITH pictures AS (
    SELECT
        any_value(place) FILTER (candidate = label) AS true_place,
        any_value(squared) FILTER (candidate = label) + ln(sum(exp(-squared))) AS loss
    FROM {{validation_distances}}
    GROUP BY file_path
)
SELECT
    k,
    count(loss) AS n,
    avg((true_place <= k)::INTEGER) / k AS "precision",
    avg((true_place <= k)::INTEGER) AS recall,
    avg(loss) AS cross_entropy
FROM (VALUES (1), (3), (5)) AS ks(k) LEFT JOIN pictures ON true
GROUP BY k
