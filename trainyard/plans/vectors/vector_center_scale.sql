SELECT vec_id, pos, coalesce(centred / nullif(max(centred) OVER (), 0), 0) AS value
FROM (
    SELECT vec_id, pos::INTEGER AS pos, value - avg(value) OVER (PARTITION BY pos) AS centred
    FROM (SELECT vec_id, unnest(range(64)) AS pos, unnest(vector) AS value FROM {{finite_embeddings}})
)
