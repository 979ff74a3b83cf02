SELECT conv_id, turn, coalesce(text, '') AS reply
FROM (SELECT DISTINCT conv_id FROM conversations)
LEFT JOIN (
    SELECT DISTINCT ON (conv_id) *
    FROM conversations
    WHERE role = 'assistant' AND turn IS NOT NULL AND text IS NOT NULL
    ORDER BY conv_id, turn DESC, text DESC
) USING (conv_id)
