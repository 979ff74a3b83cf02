SELECT
    conv_id,
    (row_number() OVER so_far - 1)::INTEGER AS message_no,
    turn,
    role,
    text,
    bool_or(role = 'user' AND regexp_matches(text, 'exit|quit|bye', 'i')) OVER so_far AS has_ended
FROM (SELECT DISTINCT * FROM conversations WHERE COLUMNS(*) IS NOT NULL)
WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn, role, text)
