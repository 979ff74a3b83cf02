WITH points AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS point
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND coalesce(list_sum(list_transform(point, lambda x: x * x)), 0) < 9.2e18
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_positive,
        list_dot_product(a.point[:len(b.point)], b.point[:len(a.point)])::BIGINT AS score
    FROM points a, points b WHERE a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
), positives AS (
    FROM scores WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_positive AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
