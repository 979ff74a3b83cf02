"""Byte-level byte-pair encoding (BPE) of documents, with streaming decoding."""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import repartition_if_small
from trainyard.llm.memo import Sequences, WordTokenCache, sequences_to_binary
from trainyard.llm.texts import (
    split_at_offsets,
    select_document_texts,
    to_offsets_and_bytes,
    id_chunks,
    counts_to_offsets,
    iter_text_chunks,
    select_token_sequences,
)
from trainyard.llm.transducer import Transducer

# Pre-tokenisation pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

_CACHE_BYTES = 40 << 20
_BYTES_PER_READ = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a token-to-rank mapping from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the decoded text of each chunk of token bytes as it arrives.

    An incremental UTF-8 decoder buffers characters that are split across chunks. Invalid bytes are
    replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    yield from map(decoder.decode, chunks)
    yield decoder.decode(b"", final=True)


class BatchCodec:
    """Encodes and decodes batches of text, caching up to ``cache_bytes`` across batches."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._split = regex.compile(pattern).findall
        self._splits_at_words = pattern == SPLIT_PATTERN
        self._words = WordTokenCache(cache_bytes // 4)
        self._transducer = Transducer(ranks, cache_bytes * 3 // 4)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocabulary = [
            tokens_by_rank.get(rank, "�".encode())
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._tokens = pa.array(vocabulary, pa.large_binary())

    def encode(self, texts: pa.Array) -> Sequences:
        """Encode non-null texts to token ids. Each distinct word is encoded only once."""
        offsets, data = to_offsets_and_bytes(texts)
        word_starts = _find_word_starts(data) if self._splits_at_words else offsets[:0]
        first_word_indices, words = split_at_offsets(offsets, data, word_starts)
        token_offsets, ids = self._words.ids(words, self._encode_words)
        return token_offsets[first_word_indices], ids

    def decode(self, sequences: Sequences) -> pa.Array:
        """Decode each token sequence to text. Unknown ids become U+FFFD."""
        offsets, ids = sequences
        unknown_id = len(self._tokens) - 1
        byte_offsets, data = to_offsets_and_bytes(
            self._tokens.take(np.where(ids < 0, unknown_id, ids).clip(max=unknown_id))
        )

        def decode_span(start: int, stop: int) -> str:
            chunk_starts = range(start, stop, _BYTES_PER_READ)
            chunks = (
                data[pos : min(pos + _BYTES_PER_READ, stop)].tobytes()
                for pos in chunk_starts
            )
            return "".join(decode_stream(chunks))

        return pa.array(
            [decode_span(*span) for span in pairwise(byte_offsets[offsets].tolist())],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> Sequences:
        pieces_by_word = list(map(self._split, words))
        offsets, ids = self._transducer.encode(
            [piece.encode() for pieces in pieces_by_word for piece in pieces]
        )
        return offsets[counts_to_offsets(list(map(len, pieces_by_word)))], ids


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces before a visible character, where ``SPLIT_PATTERN`` always splits."""
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~np.isin(data[space_offsets + 1], _WHITESPACE_LEAD_BYTES)]


class BytePairCodec:
    """Encodes and decodes DataFrames using the vocabulary in a rank file, read only on the driver.

    Every row with a ``doc_id`` produces one output row, including duplicates, and empty input gives
    empty output. Nulls are treated as empty in both directions, texts are never truncated, and
    special-token strings are encoded as ordinary text. Each worker caches at most ``cache_bytes``
    between tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str,
        pattern: str = SPLIT_PATTERN,
        cache_bytes: int = _CACHE_BYTES,
    ):
        settings = read_ranks(rank_file), pattern, cache_bytes
        self._shared = spark.sparkContext.broadcast({"settings": settings})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise each ``text``, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""

        def encode_batches(
            codec: BatchCodec, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[dict]:
            for chunk in iter_text_chunks(batches):
                offsets, ids = codec.encode(chunk["text"])
                token_ids = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                yield {
                    "doc_id": chunk["doc_id"],
                    "token_ids": token_ids,
                    "n_tokens": np.diff(offsets),
                }

        schema = "doc_id long, token_ids array<int>, n_tokens long"
        return self._map(select_document_texts(docs), encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids``, returning ``doc_id`` and ``text``. Null ids are skipped."""

        def decode_batches(
            codec: BatchCodec, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[dict]:
            for doc_ids, sequences in id_chunks(batches):
                yield {"doc_id": doc_ids, "text": codec.decode(sequences)}

        return self._map(
            select_token_sequences(encoded_df),
            decode_batches,
            "doc_id long, text string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, its ``ids`` as ``TOKEN_ID_DTYPE`` bytes, and their ``decoded`` text."""

        def round_trip_batches(
            codec: BatchCodec, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[dict]:
            for chunk in iter_text_chunks(batches):
                sequences = codec.encode(chunk["text"])
                ids = sequences_to_binary(sequences).cast(pa.binary())
                yield {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "decoded": codec.decode(sequences),
                }

        return self._map(
            select_document_texts(docs),
            round_trip_batches,
            "doc_id long, ids binary, decoded string",
        )

    def _map(
        self, df: DataFrame, batch_fn: Callable[..., Iterator[dict]], schema: str
    ) -> DataFrame:
        broadcast = self._shared

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers keep broadcast values between tasks, so the codec's cached transitions are reused.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = BatchCodec(*broadcast.value["settings"])
            return map(pa.record_batch, batch_fn(broadcast.value["codec"], batches))

        return repartition_if_small(df).mapInArrow(process_partition, schema)
