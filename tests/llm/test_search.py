"""Test BM25 search against a brute-force reference that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii, generate_words
from tests.support import collect_sorted_tuples
from trainyard.llm.search import TERM_PATTERN, BM25Search

ITEM_SCHEMA = "item_id long, text string"


def brute_force_search(docs, items, top_k):
    term_freqs = [
        (doc_id, Counter(re.findall(TERM_PATTERN, lower_ascii(text))))
        for doc_id, text in docs
    ]
    term_freqs = [(doc_id, tf) for doc_id, tf in term_freqs if tf]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(t for _, tf in term_freqs for t in tf)

    def score_term(tf, term):
        idf = math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 75 + 25 * tf.total() * len(term_freqs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))

    ranked = []
    for item_id, text in items:
        terms = re.findall(TERM_PATTERN, lower_ascii(text))
        neg_scores = sorted(
            (-sum(score_term(tf, term) for term in terms), doc_id)
            for doc_id, tf in term_freqs
        )
        top_docs = enumerate(neg_scores[:top_k], 1)
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_docs
            if neg_score
        ]
    return ranked


@pytest.mark.parametrize(
    "search",
    [BM25Search(owners=1), BM25Search(7, owners=4, bundle_items=5, shard_documents=16)],
)
def test_ranking_matches_brute_force_regardless_of_partitioning(spark, search):
    rng = random.Random(0)
    words = [*generate_words(0, 300), "É", "é", "日本🙂", "x_1", "A B"]
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]

    def generate_text(length):
        return "".join(
            w + rng.choice(" ,\n\x00")
            for w in rng.choices(words, zipf_weights, k=length)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000),
        *[generate_text(9)] * 40,
        *(generate_text(n % 50) for n in range(200)),
    ]
    items = [
        *EDGE_CASE_TEXTS,
        "unheard",
        texts[8],
        texts[9].upper(),
        *(generate_text(12) for _ in range(8)),
    ]
    rows = [*enumerate(items), (9, items[9]), (None, "one")]
    actual_df = search.rank(
        documents(spark, texts, [3])
        .selectExpr("*", "0 AS term", "0 AS shard")
        .repartition(3),
        spark.createDataFrame(rows, ITEM_SCHEMA).selectExpr(
            "*", "0 AS slot", "0 AS doc_id"
        ),
    )
    docs = [*enumerate(texts), (3, texts[3])]
    assert collect_sorted_tuples(actual_df) == brute_force_search(
        docs, enumerate(items), search.top
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(0, "one")]), (["one"], []), ([None], [(0, "one")])]
)
def test_empty_or_null_input_returns_no_rows(spark, texts, items):
    assert (
        BM25Search()
        .rank(documents(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA))
        .isEmpty()
    )
