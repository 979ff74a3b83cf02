SELECT vec_id, embedding::DOUBLE[] AS vector, label
FROM embeddings
WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
