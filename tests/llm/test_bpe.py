"""Tests for the BPE transducer: parity with tiktoken and encode/decode round trips."""

import os
import random
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples
from trainyard.llm.bpe import SPLIT_PATTERN, BatchCodec, decode_stream, read_ranks
from trainyard.llm.queries import RANK_FILE, load_multilingual_codec
from trainyard.llm.transducer import Transducer


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return BatchCodec(ranks)


def encode_texts(codec, texts):
    offsets, ids = codec.encode(
        texts if isinstance(texts, pa.Array) else pa.array(texts)
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aeinrst 's\n\t\x00\x1c\x85  .-01éñ日本語🙂", max_size=80))
def test_encoding_matches_tiktoken(codec, expected_ids, text):
    assert encode_texts(codec, [text]) == [expected_ids(text)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aet  's\n\x1c\x85   　.0é日", max_size=20), min_size=2))
def test_batch_encoding_matches_per_text_encoding(codec, expected_ids, texts):
    assert encode_texts(codec, pa.array(texts)[1:]) == [*map(expected_ids, texts[1:])]


def test_long_token_runs_match_tiktoken(ranks, codec, expected_ids):
    tokens = random.Random(1).choices(
        [token for token in ranks if b" " not in token], k=5000
    )
    texts = [
        b"".join(tokens).decode(errors="ignore"),
        "a" * 20_001,
        "." * 999,
        " " * 999,
    ]
    texts += [char * count for char in ".-ㅋ" for count in range(1, 90)]
    assert encode_texts(codec, texts) == [*map(expected_ids, texts)]


def test_stream_emits_tokens_with_bounded_lookahead(ranks):
    data = "".join(generate_words(2, 2000)).encode()
    token_lengths = {i: len(token) for token, i in ranks.items()}
    byte_iter, emitted_bytes = iter(data), 0
    for token in Transducer(ranks, 1 << 20).stream(byte_iter):
        emitted_bytes += token_lengths[token]
        assert len(data) - byte_iter.__length_hint__() - emitted_bytes <= 16
    assert emitted_bytes == len(data)


def test_cache_eviction_bounds_memory_and_preserves_token_ids(ranks, expected_ids):
    # Use a subprocess: memory is tracked per process, and other threads here are running queries.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        executor.submit(encode_with_full_caches, ranks, expected_ids).result()


def encode_with_full_caches(ranks, expected_ids):
    cache_bytes = 1 << 17
    initial_arrow_bytes = pa.total_allocated_bytes()
    small_cache_codec = BatchCodec(ranks, cache_bytes=cache_bytes)
    texts = [" ".join(generate_words(seed % 4, 2000)) for seed in range(6)]
    assert encode_texts(small_cache_codec, texts[:1]) == [expected_ids(texts[0])]
    tracemalloc.start()
    assert all(
        encode_texts(small_cache_codec, [text]) == [expected_ids(text)]
        for text in texts
    )
    traced_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        traced_bytes < 2 * cache_bytes
        and pa.total_allocated_bytes() - initial_arrow_bytes < 2 << 20
    )


def test_decode_stream_buffers_incomplete_utf8_sequences():
    assert list(decode_stream([b"a\xe2", b"\x82", b"\xaca\xe2"])) == [
        "a",
        "",
        "€a",
        "�",
    ]


def test_dataframe_encode_decode_round_trip(spark, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", " 日本🙂".join(generate_words(1, 5000))]
    expected = sorted((i, texts[i] or "") for i in [*range(len(texts)), 3])
    codec = load_multilingual_codec(spark)
    tokens_df = codec.encode(documents(spark, texts, [3]))
    assert collect_sorted_tuples(tokens_df) == [
        (i, ids := expected_ids(text), len(ids)) for i, text in expected
    ]
    assert collect_sorted_tuples(codec.decode(tokens_df)) == expected
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, expected_ids):
    rows = [(0, None), (1, [None, *expected_ids("é")]), (2, [-1, 10**6]), (None, [1])]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert collect_sorted_tuples(load_multilingual_codec(spark).decode(tokens_df)) == [
        (0, ""),
        (1, "é"),
        (2, "�" * 2),
    ]
