"""Plain Python versions of steps that several tests compare with."""

import re
from collections import Counter, defaultdict

from trainyard.statements import read_statements

HELD_OUT_SQL = """row_number() OVER (PARTITION BY user_id ORDER BY rated_at, rating_id)
    > floor(0.7::DOUBLE * count(*) OVER (PARTITION BY user_id)) AS held_out"""


def get_ratings_with_split_flags(tables):
    """The latest rating per pair, whether it is ``held_out``, and whether its user ``is_new``."""
    return tables.sql(f"""WITH latest AS (
            SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
            WHERE rating > 0 AND rating <= 5 AND rated_at IS NOT NULL
            ORDER BY rated_at DESC, rating_id DESC
        ), users AS (
            SELECT user_id, count(*) OVER () // 5
                >= row_number() OVER (ORDER BY min(rated_at) DESC, user_id DESC) AS is_new
            FROM latest GROUP BY user_id
        )
        SELECT *, {HELD_OUT_SQL} FROM latest JOIN users USING (user_id)""").to_pylist()


def split_text(text, separators=("\n\n", "\n", " "), overlap=0):
    """Untrimmed chunks of at most 500 code points."""
    while separators and separators[0] not in text:
        separators = separators[1:]
    if separators:
        head, *others = text.split(separators[0])
        pieces = [head, *(separators[0] + piece for piece in others)]
    else:
        pieces = list(text)
    chunks, current = [], []
    for piece in pieces:
        if len(piece) >= 500:
            chunks += ["".join(current), *split_text(piece, separators[1:], overlap)]
            current = []
            continue
        if len("".join(current) + piece) > 500:
            chunks.append("".join(current))
            while len("".join(current)) > min(overlap, 500 - len(piece)):
                del current[0]
        current.append(piece)
    return [*chunks, "".join(current)]


def position(venue):
    """A venue's latitude and longitude."""
    found = re.search(r"([-+]?\d*\.?\d+) ([-+]?\d*\.?\d+)", venue["coordinates"] or "")
    return (float(found[2]), float(found[1])) if found else (None, None)


def count_word_topics(tables):
    """How often each frequent word of the dump occurs under each topic."""
    corpus = f"FROM ({read_statements()['wiki_corpus_clean']}) JOIN wiki_pages USING (page_id)"
    counts = defaultdict(Counter)
    for page in tables.sql(corpus).to_pylist():
        for word in page["clean_text"].split():
            counts[word][page["topic"]] += 1
    return {word: count for word, count in counts.items() if count.total() >= 5}
