WITH words AS (
    SELECT review_id, generate_subscripts(runs, 1) AS place, lower(unnest(runs)) AS word
    FROM (SELECT review_id, regexp_extract_all(review_text, '[A-Za-z]+') AS runs FROM reviews)
),
encoded AS (
    SELECT review_id, list(word_id ORDER BY place DESC) AS last_first
    FROM words JOIN {{review_vocabulary}} USING (word)
    GROUP BY review_id
)
SELECT
    review_id,
    coalesce(len(last_first), 0)::INTEGER AS n_words,
    list_reverse(list_resize(coalesce(last_first, []), 100, 0)) AS word_ids
FROM reviews LEFT JOIN encoded USING (review_id)
