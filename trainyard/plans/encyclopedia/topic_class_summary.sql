WITH counted AS (
    SELECT topic, field, value, count(value) AS times
    FROM wiki_pages UNPIVOT INCLUDE NULLS (value FOR field IN (title, description))
    WHERE topic IS NOT NULL
    GROUP BY topic, field, value
)
SELECT
    topic,
    field,
    CASE WHEN topic >= 1 THEN [
        'Company', 'EducationalInstitution', 'Artist', 'Athlete', 'OfficeHolder',
        'MeanOfTransportation', 'Building', 'NaturalPlace', 'Village', 'Animal', 'Plant', 'Album',
        'Film', 'WrittenWork'
    ][topic] END AS topic_name,
    sum(times)::BIGINT AS n,
    count(value) AS n_distinct,
    first(value ORDER BY times DESC, value) AS top_value,
    max(times) AS top_count
FROM counted
GROUP BY topic, field
