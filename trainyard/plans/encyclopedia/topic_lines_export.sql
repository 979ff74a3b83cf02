SELECT
    page_id,
    concat(
        '__label__', topic,
        ' , ', regexp_replace(title, '[,\r\n]', ' ', 'g'),
        ' , ', regexp_replace(description, '[,\r\n]', ' ', 'g'),
        ' '
    ) AS line
FROM wiki_pages
WHERE topic IS NOT NULL
