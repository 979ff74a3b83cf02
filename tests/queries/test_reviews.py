"""Tests for review text cleaning and sentiment classification."""

import html
import html.entities
import math
from collections import Counter

import regex

from tests.support import (
    parametrize_queries,
    are_finite,
    index_rows,
    is_plausible_count,
    query,
)
from trainyard.plans.reviews import dataset, sentiment


def unescape(text):
    def decode(match):
        is_entity = match[0][1] == "#" or match[0][1:] in html.entities.html5
        return html.unescape(match[0]) if is_entity else match[0]

    return regex.sub(r"&(#\d+|#[xX][[:xdigit:]]+|\w+);", decode, text)


@query(dataset.review_dataset_build)
def test_reviews_are_cleaned_and_balanced(rows, tables):
    expected = {}
    for review in tables.rows("reviews"):
        text = f"{review['summary'] or ''} {review['review_text'] or ''}"
        text = unescape(regex.sub("(?s)<!--.*?-->|</?[A-Za-z].*?>", "", text)).lower()
        text = regex.sub(r"\p{White_Space}+", " ", text).strip(" ")
        stars = 3 if review["overall"] is None else review["overall"]
        if len(text) > 100:
            expected[review["review_id"]] = (
                0 if stars < 3 else 1 if stars > 3 else -1,
                text,
            )
    assert {
        k: (r["label"], r["sentences"])
        for k, r in index_rows(rows, "review_id").items()
    } == expected

    counts = Counter(row["label"] for row in rows)
    sampled_counts = Counter(row["label"] for row in rows if row["split"] != "unused")
    assert sampled_counts[-1] == 0
    for label in (0, 1):
        assert is_plausible_count(
            sampled_counts[label],
            counts[label],
            min(counts[0], counts[1]) / max(counts[label], 1),
        )
    assert is_plausible_count(
        sum(row["split"] == "train" for row in rows), sampled_counts.total(), 0.5
    )


@parametrize_queries(
    sentiment.review_char_sentiment_train, sentiment.review_word_sentiment_train
)
def test_classifier_scores_every_non_neutral_review(name, rows, tables):
    non_neutral = [
        r
        for r in tables.rows("reviews")
        if are_finite(r["overall"]) and r["overall"] != 3
    ]
    reviews = index_rows(non_neutral, "review_id")
    assert index_rows(rows, "review_id").keys() == reviews.keys()
    prob_by_text = {}
    for row in rows:
        review = reviews[row["review_id"]]
        prob = row["probability"]
        assert row["label"] == (review["overall"] > 3)
        assert 0 <= prob <= 1 and row["prediction"] == (prob > 0.5)
        assert (
            prob_by_text.setdefault((review["summary"], review["review_text"]), prob)
            == prob
        )
    assert sum(row["split"] == "test" for row in rows) == math.ceil(
        len(rows) / 10
    ), name


@query(sentiment.page_title_sentiment)
def test_predicts_sentiment_for_every_title(rows, tables):
    expected = {}
    for page in tables.rows("pages"):
        title, closing_tag, _ = (
            (page["html"] or "").partition("<title>")[2].partition("</title>")
        )
        expected[page["page_id"]] = unescape(title) if closing_tag else None
    assert {
        key: row["title"] for key, row in index_rows(rows, "page_id").items()
    } == expected
    for row in rows:
        if row["title"] is None:
            assert row["sentiment"] is None and row["certainty"] is None
        else:
            assert (
                row["sentiment"] in ("Negative", "Positive")
                and 0.5 <= row["certainty"] <= 1
            )
