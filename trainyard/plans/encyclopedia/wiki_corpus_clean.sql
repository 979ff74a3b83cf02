WITH bodies AS (
    SELECT page_id, regexp_extract_all(page_xml, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1)[1] AS body
    FROM wiki_pages
),
visible AS (
    SELECT
        page_id,
        body.replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>')
            .regexp_replace('<ref[^<]*</ref>', '', 'g')
            .regexp_replace('<[^>]*>', '', 'g')
            .regexp_replace('\[http:[^\] ]*', '[', 'g')
            .regexp_replace('\|thumb', '', 'gi')
            .regexp_replace('\|left', '', 'gi')
            .regexp_replace('\|right', '', 'gi')
            .regexp_replace('\|[0-9]+px', '', 'gi')
            .regexp_replace('\[\[image:[^\[\]]*\|', '', 'gi')
            .regexp_replace('\[\[category:([^|\]]*)[^\]]*\]\]', '[[\1]]', 'gi')
            .regexp_replace('\[\[[a-z-]*:[^\]]*\]\]', '', 'g')
            .regexp_replace('\[\[[^|\]]*\|', '[[', 'g')
            .regexp_replace('\{\{[^}]*\}\}', '', 'g')
            .regexp_replace('\{[^}]*\}', '', 'g')
            .regexp_replace('[\[\]]', '', 'g')
            .regexp_replace('&[^;]*;', ' ', 'g')
            .regexp_extract_all('[A-Za-z]+|[0-9]') AS runs,
        ['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine'] AS digits
    FROM bodies
    WHERE NOT regexp_matches(body, '#redirect', 'i')
)
SELECT
    page_id,
    coalesce(
        array_to_string([if(run < 'A', digits[ascii(run) - 47], lower(run)) FOR run IN runs], ' '),
        ''
    ) AS clean_text,
    len(runs)::INTEGER AS n_words
FROM visible
