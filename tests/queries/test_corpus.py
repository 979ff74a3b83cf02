"""Tests for chunking, retrieval and masked language modelling."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.brute_force import split_text
from tests.support import group_rows, index_rows, is_plausible_count, query
from trainyard.functions.text import WHITESPACE
from trainyard.plans.corpus import masked_language, questions
from trainyard.streaming.passages import passage_index_stream


def build_expected_passages(tables, overlap=0):
    passages = {}
    for document in tables.rows("documents"):
        chunks = split_text(document["text"] or "", overlap=overlap)
        trimmed = filter(None, (chunk.strip(WHITESPACE) for chunk in chunks))
        passages |= {
            (document["doc_id"], chunk_no): chunk
            for chunk_no, chunk in enumerate(trimmed)
        }
    return passages


@query(questions.document_chunks)
def test_document_chunks_match_reference(rows, tables):
    assert {
        k: row["chunk"] for k, row in index_rows(rows, "doc_id", "chunk_no").items()
    } == build_expected_passages(tables)


@query(passage_index_stream)
def test_streaming_index_contains_overlapping_chunks_and_embeddings(rows, tables):
    actual = index_rows(rows, "doc_id", "chunk_no")
    assert {
        key: row["chunk"] for key, row in actual.items()
    } == build_expected_passages(tables, overlap=100)
    for row in rows:
        bigram_counts = Counter(
            bigram.lower() for bigram in re.findall("(?=([A-Za-z]{2}))", row["chunk"])
        )
        assert row["norm"] == pytest.approx(math.hypot(*bigram_counts.values()))


def count_letter_bigrams(text):
    bigrams = re.findall(b"(?=([a-z]{2}))", text.encode().lower())
    return np.bincount(
        [26 * (a - 97) + b - 97 for a, b in bigrams], minlength=676
    ).astype(float)


@query(questions.question_context_build)
def test_contexts_contain_most_relevant_passages(rows, tables):
    texts = {
        key: text
        for key, text in build_expected_passages(tables).items()
        if re.search("[A-Za-z]{2}", text)
    }
    keys = sorted(texts)
    vectors = np.array([count_letter_bigrams(texts[key]) for key in keys]).reshape(
        -1, 676
    )
    squared_norms = np.square(vectors).sum(axis=1)
    question_vectors = {
        item["item_id"]: count_letter_bigrams(item["text"])
        for item in tables.rows("benchmark")
    }
    assert set(index_rows(rows, "item_id")) == {
        key for key, v in question_vectors.items() if v.any() and texts
    }
    for row in rows:
        dot_products = vectors @ question_vectors[row["item_id"]]
        cosines = (
            dot_products
            / np.sqrt(squared_norms)
            / np.linalg.norm(question_vectors[row["item_id"]])
        )
        candidates = np.flatnonzero(cosines >= np.sort(cosines)[-10:][0] - 1e-9)
        top_indices = sorted(
            candidates,
            key=lambda n: -Fraction(int(dot_products[n]) ** 2, int(squared_norms[n])),
        )[:10]
        assert list(zip(row["doc_ids"], row["chunk_nos"])) == [
            keys[n] for n in top_indices
        ]
        assert row["context"] == "\n\n".join(texts[keys[n]] for n in top_indices)
        assert row["top_relevance"] == pytest.approx(cosines.max())


@query(masked_language.masked_batches_build)
def test_masked_batches(rows, tables):
    tokens = {
        d["doc_id"]: (d["text"] or "").encode().split()
        for d in tables.rows("documents")
    }
    counts = Counter(token for document in tokens.values() for token in document)
    vocabulary = sorted(counts, key=lambda token: (-counts[token], token))[:50_260]
    token_to_id = {
        token: token_id for token_id, token in enumerate(vocabulary, start=4)
    }
    assert set(index_rows(rows, "doc_id")) == {
        key for key, document in tokens.items() if document
    }

    batches = group_rows(rows, "batch_no")
    outcome_counts = Counter()
    assert {batch_no: len(batch) for batch_no, batch in batches.items()} == Counter(
        position // 8 for position in range(len(rows))
    )
    for row in rows:
        content_ids = [
            token_to_id.get(token, 3) for token in tokens[row["doc_id"]][:510]
        ]
        padding = max(other["n_tokens"] for other in batches[row["batch_no"]]) - len(
            content_ids
        )
        assert row["n_tokens"] == len(content_ids)
        assert row["attention_mask"] == [1] * (len(content_ids) + 2) + [0] * padding
        pairs = list(zip(row["src_tokens"], row["tgt_tokens"], strict=True))
        assert [src if tgt == 1 else tgt for src, tgt in pairs] == [
            0,
            *content_ids,
            2,
        ] + [1] * padding
        masked_pairs = [(src, tgt) for src, tgt in pairs if tgt != 1]
        assert masked_pairs and abs(len(masked_pairs) - 0.15 * len(content_ids)) < 1
        assert all(tgt >= 3 and 3 <= src <= 50_264 for src, tgt in masked_pairs)
        outcome_counts.update(
            "mask" if s == 50_264 else "same" if s == t else "random"
            for s, t in masked_pairs
        )
    for outcome, probability in {"mask": 0.8, "same": 0.1, "random": 0.1}.items():
        assert is_plausible_count(
            outcome_counts[outcome], outcome_counts.total(), probability
        )


@query(masked_language.masked_language_model_train)
def test_pretraining_resumes_and_reduces_loss(rows):
    first, second = sorted(rows, key=lambda row: row["epoch"])
    assert [(row["epoch"], row["run"]) for row in (first, second)] == [(1, 1), (2, 2)]
    assert first["n_masked"] < 1000 or second["loss"] < first["loss"] < math.log(50_265)
