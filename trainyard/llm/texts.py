"""Texts as words and as hashes of word windows, in columns and in Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from trainyard.batches import release_memory

ASCII_WHITESPACE = " \t\n\v\f\r"
# Odd multipliers of two independent polynomial hashes.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

_CHUNK_BYTES = 1 << 20
# For steps that pay a fixed price per chunk, such as a row for each destination.
LARGE_CHUNK_BYTES = 4 << 20


def select_document_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id. A null text becomes an empty one."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_token_sequences(encoded: DataFrame) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the rows that have an id. Null ids and lists hold nothing."""
    ids = (
        "CAST(coalesce(array_compact(token_ids), array()) AS array<long>) AS token_ids"
    )
    return encoded.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", ids
    )


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII takes the much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about so many bytes of ``text``, which bounds a task's working memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, stop in iter_equal_runs(ends // chunk_bytes):
            yield batch.slice(start, stop - start)
        release_memory()


def id_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Runs of a few megabytes of ``token_ids``: each ``doc_id``, their bounds and all their ids."""
    for batch in batches:
        lists = batch["token_ids"]
        bounds = counts_to_offsets(lists.value_lengths().to_numpy())
        ids = lists.flatten().to_numpy()
        for start, stop in iter_equal_runs(bounds[1:] * ids.itemsize // _CHUNK_BYTES):
            cuts = bounds[start : stop + 1]
            yield batch["doc_id"].to_numpy()[start:stop], (
                cuts - cuts[0],
                ids[cuts[0] : cuts[-1]],
            )


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts and the last one ends, and the bytes of all of them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_offsets_and_bytes(
    kind: pa.DataType, bounds: np.ndarray, data: np.ndarray
) -> pa.Array:
    """The large strings or binaries that lie between ``bounds`` in ``data``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def split_at_offsets(
    bounds: np.ndarray, data: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """``flattened`` texts cut at further places: the first piece of each text, and all pieces."""
    cuts = np.sort(np.concatenate([bounds, places]), kind="stable")
    return np.searchsorted(cuts, bounds), from_offsets_and_bytes(
        pa.large_string(), cuts, data
    )


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of equal values."""
    if len(values):
        cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from zip([0, *cuts], [*cuts, len(values)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of the given lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Let every bit of 64-bit values depend on all the others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(29))


class TokenizedTexts:
    """The white-space separated words of many texts, laid end to end.

    ``row`` is the text of each word and ``position`` its place there; ``counts`` and ``offsets``
    say how many words each text has and where they start.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.not_equal(pieces.flatten(), "")
        self.values = pieces.flatten().filter(filled)
        self.row = pc.list_parent_indices(pieces).filter(filled).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.offsets = counts_to_offsets(self.counts)
        self.position = np.arange(len(self.row)) - self.offsets[self.row]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word. Each distinct word is hashed once."""
        coded = self.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[coded.indices.to_numpy()]

    def starts_window(self, width: int) -> np.ndarray:
        """For every word, whether ``width`` words of its text start there."""
        return self.position + width <= self.counts[self.row]


def hash_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    multiplier: np.uint64 = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """One hash of the ``width`` word hashes from each of ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        total *= multiplier
        total += hashes[shift:][starts]
    return mix_hashes(total)
