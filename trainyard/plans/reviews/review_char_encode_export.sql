SELECT
    review_id,
    label,
    list_resize([instr(alphabet, c) FOR c IN list_reverse(chars[:1014])], 1014, 0)::SMALLINT[]
        AS char_ids
FROM (SELECT *, regexp_extract_all(summary || review_text, '(?s).') AS chars FROM {{polar_reviews}})
