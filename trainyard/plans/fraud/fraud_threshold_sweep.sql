WITH outcomes AS (
    SELECT
        percent::INTEGER AS threshold_pct,
        count(*) FILTER (fraud AND score > percent / 100) AS tp,
        count(*) FILTER (NOT fraud AND score > percent / 100) AS fp,
        count(*) FILTER (fraud AND score <= percent / 100) AS fn,
        count(*) FILTER (NOT fraud AND score <= percent / 100) AS tn
    FROM range(10, 100, 10) AS cuts(percent)
    LEFT JOIN {{scorecard_scores}} ON true
    GROUP BY percent
)
SELECT
    *,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM outcomes
