"""Deduplicate word sequences across a corpus using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every possible difference. For
any two equal windows, there is thus an offset smaller than the period at which both are at a cover
position. Only the short anchors at those positions are compared across the corpus, and only
duplicate anchors are extended to full windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from trainyard.execution import repartition_if_small
from trainyard.llm.grouping import RecordExchange, Records, DuplicateFinder
from trainyard.llm.texts import (
    LARGE_CHUNK_BYTES,
    HASH_MULTIPLIERS,
    TokenizedTexts,
    select_document_texts,
    counts_to_offsets,
    iter_text_chunks,
    hash_windows,
)

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
# Shorter anchors would repeat by chance.
_MIN_ANCHOR_WORDS = 8
_OCCURRENCE_FIELDS = {"key": "i8", "id": "i8", "position": "i4"}
_WORDS_PER_BUCKET = 2_000_000
_MARKS_SCHEMA = "doc_id long, marks array<int>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string,"
    " removed_spans array<struct<start: long, stop: long>>"
)


def remove_repeated_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position in the text. Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (words joined by single spaces) and ``removed_spans``
    (half-open word ranges). Null and empty texts have no words, and texts shorter than the window
    keep all of theirs. Rows that share an id are not deduplicated against each other. Windows are
    compared by 128-bit hash. Texts are never truncated, and an empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    period = max(
        p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= _MIN_ANCHOR_WORDS
    )
    texts = select_document_texts(docs)
    estimated_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // 6
    estimated_anchors = estimated_words * len(DIFFERENCE_COVERS[period]) // period
    # Each bucket holds a random subset of documents with a bounded total length.
    location_fields = {name: _OCCURRENCE_FIELDS[name] for name in ("id", "position")}
    exchange = RecordExchange(
        location_fields, estimated_words // _WORDS_PER_BUCKET + 1, itemgetter("id")
    )

    def bucket_by_document(records: Records) -> pa.Table:
        order = np.lexsort([records["position"], records["id"]])
        return exchange.pack({name: records[name][order] for name in location_fields})

    def mark_duplicates(
        finder: DuplicateFinder, df: DataFrame, to_records: Callable
    ) -> DataFrame:
        duplicates = finder.find(
            df, partial(to_records, window, period), bucket_by_document, exchange.schema
        )
        return exchange.gather(duplicates, _group_marks_by_document, _MARKS_SCHEMA)

    anchors = mark_duplicates(
        DuplicateFinder(_OCCURRENCE_FIELDS, estimated_anchors),
        repartition_if_small(texts),
        _hash_anchors,
    )
    candidates = texts.join(anchors, "doc_id").dropDuplicates(["doc_id"])
    window_finder = DuplicateFinder(
        _OCCURRENCE_FIELDS | {"check": "i8"}, estimated_anchors, spare_first=True
    )
    marked = texts.join(
        mark_duplicates(window_finder, candidates, _extend_anchors), "doc_id", "left"
    )
    return marked.mapInArrow(partial(_remove_marked_windows, window), _RESULT_SCHEMA)


def _hash_anchors(
    window: int, period: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Records]:
    width = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for chunk in iter_text_chunks(batches, LARGE_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        starts = np.flatnonzero(
            in_cover[words.position % period] & words.starts_window(width)
        )
        yield _build_occurrences(chunk, words, starts) | {
            "key": hash_windows(words.hashes(), starts, width)
        }


def _extend_anchors(
    window: int, period: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Records]:
    """Yield hashed occurrences of all full windows that contain a marked anchor."""
    for chunk in iter_text_chunks(batches, LARGE_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        near_anchor = _mask_around_marks(chunk, words, 1 - period, 1)
        starts = np.flatnonzero(near_anchor & words.starts_window(window))
        hashes = words.hashes()
        key, check = (
            hash_windows(hashes, starts, window, multiplier)
            for multiplier in HASH_MULTIPLIERS
        )
        yield _build_occurrences(chunk, words, starts) | {"key": key, "check": check}


def _remove_marked_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        is_removed = _mask_around_marks(chunk, words, 0, window)
        n_removed = np.bincount(words.row[is_removed], minlength=len(chunk))
        kept_words = pa.ListArray.from_arrays(
            counts_to_offsets(words.counts - n_removed),
            words.values.filter(~is_removed),
        )
        kept_text = pc.binary_join(kept_words, pa.scalar(" ", words.values.type))
        yield pa.record_batch(
            [
                chunk["doc_id"],
                words.counts,
                n_removed,
                kept_text,
                _spans(words, is_removed),
            ],
            ["doc_id", "n_words", "n_removed", "kept_text", "removed_spans"],
        )


def _spans(words: TokenizedTexts, is_removed: np.ndarray) -> pa.Array:
    continues_span = is_removed & np.roll(is_removed, 1) & (words.position > 0)
    is_first = is_removed & ~continues_span
    is_last = is_removed & ~np.roll(continues_span, -1)
    spans = pa.StructArray.from_arrays(
        [words.position[is_first], words.position[is_last] + 1], ["start", "stop"]
    )
    span_counts = np.bincount(words.row[is_first], minlength=len(words.counts))
    return pa.ListArray.from_arrays(counts_to_offsets(span_counts), spans)


def _mask_around_marks(
    chunk: pa.RecordBatch, words: TokenizedTexts, start: int, stop: int
) -> np.ndarray:
    """Return a mask of the words whose offset from any mark is in ``[start, stop)``."""
    mark_counts = pc.list_value_length(chunk["marks"]).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(chunk)), mark_counts)
    text_starts = words.offsets[row_indices]
    text_ends = words.offsets[row_indices + 1]
    marks = text_starts + chunk["marks"].flatten().to_numpy()
    start_counts, stop_counts = (
        np.bincount(
            np.clip(marks + shift, text_starts, text_ends), minlength=len(words.row) + 1
        )
        for shift in (start, stop)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _build_occurrences(
    chunk: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> Records:
    return {
        "id": chunk["doc_id"].to_numpy()[words.row[starts]],
        "position": words.position[starts],
    }


def _group_marks_by_document(places: Records) -> pa.Table:
    doc_ids, counts = np.unique(places["id"], return_counts=True)
    positions = places["position"][np.argsort(places["id"])]
    marks = pa.ListArray.from_arrays(counts_to_offsets(counts), positions)
    return pa.table({"doc_id": doc_ids, "marks": marks})
