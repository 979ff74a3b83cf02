SELECT
    review_id,
    (overall > 3)::INTEGER AS label,
    translate(
        coalesce(COLUMNS('summary|review_text'), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS "\0",
    'abcdefghijklmnopqrstuvwxyz0123456789-,;.!?:''"/\|_@#$%^&*~`+ =<>()[]{}' AS alphabet
FROM reviews
WHERE isfinite(overall) AND overall <> 3
