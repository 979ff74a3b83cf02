"""Tests for Simple-8b encoding against a reference packer, and for token file round trips."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples
from trainyard.llm.queries import WORD_TOKENIZER_FILE, get_vocabulary_path
from trainyard.llm.simple8b import (
    SELECTOR_BITS,
    VALUES_PER_BLOCK,
    SELECTOR_COUNTS,
    PackedIntegers,
)
from trainyard.llm.token_files import MAGIC, TRAILER, TokenFiles, parse_file
from trainyard.llm.word_tokenizer import WordTokenizer

MAX_PAYLOAD = (1 << 60) - 1
BOUNDARY_VALUES = [
    0,
    1,
    255,
    256,
    49_407,
    MAX_PAYLOAD - 1,
    MAX_PAYLOAD,
    (1 << 63) - 1,
    -100,
    -(1 << 63),
]
RUN_STRATEGY = st.tuples(
    st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 70_000),
    st.sampled_from([1, 2, 7, 250]),
)


def reference_pack(values):
    words = []
    for block_start in range(0, len(values), VALUES_PER_BLOCK):
        remaining = [
            value if 0 <= value < MAX_PAYLOAD else MAX_PAYLOAD
            for value in values[block_start:][:VALUES_PER_BLOCK]
        ]
        while remaining:
            for selector, (count, bits) in enumerate(
                zip(SELECTOR_COUNTS, SELECTOR_BITS)
            ):
                if len(remaining) >= count and max(remaining[:count]) < 1 << bits:
                    break
            fields = (
                value << slot * bits for slot, value in enumerate(remaining[:count])
            )
            words.append(selector << 60 | sum(fields))
            del remaining[:count]
    return words


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(RUN_STRATEGY, max_size=30), st.data())
def test_packing_matches_greedy_reference_and_any_range_round_trips(runs, data):
    values = [value for value, count in runs for _ in range(count)]
    packed = PackedIntegers.of(np.array(values, np.int64))
    assert packed.words.tolist() == reference_pack(values)
    start, stop = sorted(data.draw(st.integers(0, 2 * len(values))) for _ in range(2))
    concatenated = PackedIntegers.joined(
        [packed, PackedIntegers.of(np.zeros(0, np.int64)), packed]
    )
    assert concatenated.values(start, stop).tolist() == (2 * values)[start:stop]


@pytest.mark.parametrize("selector", range(16))
def test_every_selector_fills_one_word(selector):
    values = np.full(SELECTOR_COUNTS[selector], (1 << SELECTOR_BITS[selector]) // 2)
    packed = PackedIntegers.of(values)
    assert (packed.words >> 60).tolist() == [selector]
    assert packed.values(0, len(values)).tolist() == values.tolist()


def build_expected_rows(sequences):
    offsets = accumulate((len(ids) for _, ids in sequences), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(sequences, offsets)
    ]


def test_write_texts_stores_reference_token_ids_in_order(spark, tmp_path):
    path = get_vocabulary_path(WORD_TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ İ e ́<|endoftext|>x 12",
        " 日本🙂".join(generate_words(1, 5000)),
    ]
    alphabet = "".join(map(chr, range(0x20, 0x250))) + " .,!?;:'s" * 20
    texts += [" ".join(generate_words(seed, 60, alphabet)) for seed in range(30)]
    encode = Tokenizer.from_file(path).encode
    doc_ids = sorted([*range(len(texts)), 3])
    expected = [
        (i, encode(texts[i] or "", add_special_tokens=False).ids + [2]) for i in doc_ids
    ]

    files = TokenFiles(spark, str(tmp_path))
    tokenizer = WordTokenizer(spark, path, end_id=2, cache_bytes=1000)
    files.write_texts(
        documents(spark, texts, [3]).repartition(4), tokenizer, tokens_per_file=500
    )
    assert collect_sorted_tuples(files.read()) == build_expected_rows(expected)
    assert (
        collect_sorted_tuples(files.read(range(12, 25)))
        == build_expected_rows(expected)[13:26]
    )
    assert files.read(range(900, 999)).count() == 0

    contents = [part.read_bytes() for part in sorted(tmp_path.glob("tokens/part-*"))]
    assert len(contents) == files.index().count() > 5
    assert all(
        data.startswith(MAGIC) and data.endswith(TRAILER.encode()) for data in contents
    )
    assert [i for data in contents for i in parse_file(data, "file")[0]] == doc_ids


def test_edge_case_ids_round_trip_and_corruption_is_detected(spark, tmp_path):
    rows = [
        (5, BOUNDARY_VALUES),
        (-1, None),
        (None, [1]),
        (7, []),
        (6, [3, None, 4]),
        (1 << 62, [0] * 999),
    ]
    files = TokenFiles(spark, str(tmp_path))
    files.write(spark.createDataFrame(rows, "doc_id long, token_ids array<long>"))
    expected = [
        (-1, []),
        (5, BOUNDARY_VALUES),
        (6, [3, 4]),
        (7, []),
        (1 << 62, [0] * 999),
    ]
    assert collect_sorted_tuples(files.read()) == build_expected_rows(expected)

    # Simulate corruption by writing a copy of a part file with one bit flipped.
    data = bytearray(max(part.read_bytes() for part in tmp_path.glob("tokens/part-*")))
    data[-9] ^= 1
    (tmp_path / "tokens/part-flipped").write_bytes(data)
    with pytest.raises(PythonException, match="part-flipped is damaged"):
        files.read().collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(spark.createDataFrame([], "doc_id long, token_ids array<int>"))
    assert files.read().collect() == files.index().collect() == []


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, get_vocabulary_path("byte_bpe_50k.json"))
