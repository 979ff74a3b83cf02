SELECT
    word,
    row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS word_id,
    count(*) AS n_occurrences
FROM (SELECT lower(unnest(regexp_extract_all(review_text, '[A-Za-z]+'))) AS word FROM reviews)
GROUP BY word
QUALIFY word_id <= 20000
