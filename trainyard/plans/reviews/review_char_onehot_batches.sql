WITH numbered AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY review_id) - 1) // 128 AS batch_no,
        count(*) OVER () // 128 AS complete_batches,
        list_reverse(regexp_extract_all(summary || ' ' || review_text, '(?s).')[:1014]) AS chars
    FROM {{polar_reviews}}
)
SELECT
    review_id,
    batch_no,
    label,
    list_filter(
        list_transform(chars, lambda c, i: 69 * (i - 1) + nullif(instr(alphabet, c), 0) - 1),
        lambda cell: cell IS NOT NULL
    )::INTEGER[] AS hot
FROM numbered
WHERE batch_no < complete_batches
