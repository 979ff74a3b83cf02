WITH vectors AS {{finite_embeddings}}
SELECT
    vec_id,
    row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INTEGER AS place,
    neighbor_id,
    distance
FROM (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
)
QUALIFY place <= 30
