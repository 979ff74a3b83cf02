"""Tests for topic classification, text augmentation and word vectors."""

import math
import re
import unicodedata
from collections import Counter

from tests.brute_force import count_word_topics
from tests.sentences import assert_deleted, assert_swapped, tokenize_abstracts
from tests.support import (
    parametrize_queries,
    are_finite,
    group_rows,
    index_rows,
    is_plausible_count,
    query,
)
from trainyard.plans.encyclopedia import augmenting, topics, words
from trainyard.statements import read_statements


@query(topics.topic_text_normalize)
def test_text_normalization_matches_reference(rows, tables):
    translation_table = str.maketrans(
        dict.fromkeys(",:;", " ") | {c: f" {c} " for c in "'.()!?"} | {'"': ""}
    )
    expected = {}
    for page in tables.rows("wiki_pages"):
        cleaned = (
            page["description"]
            and page["description"].translate(translation_table).lower()
        )
        folded = cleaned and "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", cleaned))
        )
        expected[page["page_id"]] = {
            "page_id": page["page_id"],
            "cleaned": cleaned,
            "folded": folded,
        }
    assert index_rows(rows, "page_id") == expected


@query(topics.topic_ngram_features)
def test_ngrams_are_counted_and_hashed_into_buckets(rows, tables):
    expected = Counter()
    for page in tables.rows("wiki_pages"):
        page_id, text = page["page_id"], (page["description"] or "").encode()
        tokens = [token.decode() for token in text.lower().split()]
        expected.update((page_id, "word", token) for token in tokens)
        expected.update(
            (page_id, "pair", f"{a} {b}") for a, b in zip(tokens, tokens[1:])
        )
        for padded in (f"<{token}>" for token in tokens):
            spans = (
                (start, size)
                for size in range(3, 7)
                for start in range(len(padded) - size + 1)
            )
            expected.update(
                (page_id, "subword", padded[start : start + size])
                for start, size in spans
            )
    assert {
        k: row["n"] for k, row in index_rows(rows, "page_id", "kind", "gram").items()
    } == expected

    buckets = {(row["kind"], row["gram"]): row["bucket"] for row in rows}
    assert all(
        0 <= row["bucket"] == buckets[row["kind"], row["gram"]] < 2_000_000
        for row in rows
    )
    assert is_plausible_count(
        sum(bucket < 500_000 for bucket in buckets.values()), len(buckets), 0.25
    )


@parametrize_queries(topics.topic_classifier_train, topics.topic_char_classifier_train)
def test_classifier_returns_top_three_topics(name, rows, tables):
    topic_by_page = {
        p["page_id"]: p["topic"]
        for p in tables.rows("wiki_pages")
        if p["topic"] in range(1, 15)
    }
    assert {row["page_id"]: row["topic"] for row in rows} == topic_by_page
    for predictions in group_rows(rows, "page_id").values():
        predictions.sort(key=lambda row: (-row["probability"], row["predicted_topic"]))
        assert [row["place"] for row in predictions] == [1, 2, 3]
        assert (
            len({row["predicted_topic"] for row in predictions} & set(range(1, 15)))
            == 3
        )
        assert 0 < sum(row["probability"] for row in predictions) <= 1 + 1e-12
    assert len(group_rows(rows, "split")["test"]) == 3 * math.ceil(
        len(topic_by_page) / 10
    ), name


@query(augmenting.text_random_swap)
def test_random_swap_preserves_words(rows, tables):
    assert {
        row["page_id"]: row["original"].split() for row in rows
    } == tokenize_abstracts(tables)
    for row in rows:
        assert_swapped(row["original"].split(), row["variant"].split())
    assert sum(row["original"] != row["variant"] for row in rows) >= len(rows) // 2


@query(augmenting.text_random_delete)
def test_random_delete_removes_about_ten_percent_of_words(rows, tables):
    assert {
        row["page_id"]: row["original"].split() for row in rows
    } == tokenize_abstracts(tables)
    pairs = [(row["original"].split(), row["variant"].split()) for row in rows]
    for original, variant in pairs:
        assert_deleted(original, variant)
    n_before, n_after = (
        sum(len(pair[i]) for pair in pairs if len(pair[0]) > 4) for i in (0, 1)
    )
    assert is_plausible_count(n_before - n_after, n_before, 0.1)


@query(words.wiki_word_vectors_train)
def test_word_vectors_cover_all_frequent_words(rows, tables):
    counts = count_word_topics(tables)
    rows_by_word = index_rows(rows, "word")
    assert {w: row["n_occurrences"] for w, row in rows_by_word.items()} == {
        word: count.total() for word, count in counts.items()
    }
    assert all(
        len(r["vector"]) == 50 and are_finite(*r["vector"]) and any(r["vector"])
        for r in rows
    )


@query(words.wiki_subword_vectors_train)
def test_subword_vectors_cover_rare_and_unseen_words(rows, tables):
    pages = tables.sql(read_statements()["wiki_corpus_clean"])["clean_text"].to_pylist()
    counts = Counter(word for text in pages for word in text.split())
    abstracts = " ".join(
        page["description"] or "" for page in tables.rows("wiki_pages")
    )
    all_words = {*counts, *map(str.lower, re.findall("[A-Za-z]+", abstracts))}
    assert {
        w: (r["n_occurrences"], r["in_vocabulary"])
        for w, r in index_rows(rows, "word").items()
    } == {word: (counts[word], counts[word] >= 5) for word in all_words}

    def extract_trigrams(word):
        return {f"<{word}>"[start : start + 3] for start in range(len(word))}

    trained_trigrams = {
        trigram
        for word, count in counts.items()
        if count >= 5
        for trigram in extract_trigrams(word)
    }
    for row in rows:
        assert len(row["vector"]) == 50 and are_finite(*row["vector"])
        assert (
            any(row["vector"]) or not extract_trigrams(row["word"]) & trained_trigrams
        )


@query(words.word_map_layout)
def test_layout_assigns_distinct_coordinates_to_frequent_words(rows, tables):
    assert len(index_rows(rows, "word")) == min(len(count_word_topics(tables)), 10_000)
    assert all(are_finite(row["x"], row["y"]) for row in rows)
    assert len({(row["x"], row["y"]) for row in rows}) == len(rows)
