WITH largest AS (
    SELECT *
    FROM (
        SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS pos, unnest(embedding) AS value
        FROM embeddings
    )
    WHERE isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY value DESC, pos) <= 8
)
SELECT
    vec_id,
    coalesce(list(pos::INTEGER ORDER BY pos) FILTER (pos IS NOT NULL), []) AS positions,
    coalesce(list(value ORDER BY pos) FILTER (pos IS NOT NULL), []) AS pooled
FROM embeddings LEFT JOIN largest USING (vec_id)
WHERE embedding IS NOT NULL
GROUP BY vec_id
