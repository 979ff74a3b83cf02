"""Rank all documents for many query items with integer BM25 over a term-partitioned pipeline.

Terms are partitioned across pipeline stages, called owners (Moffat, Webber, Zobel and Baeza-Yates,
2007). Query items pass through the stages in batches, called bundles, along with their partial
document scores. Each stage adds the contributions of its terms, and the last selects the top k.

Terms are assigned to stages by document frequency, rarest first. This keeps the accumulators sparse
while they are shuffled, since the most common terms are added just before top-k selection. No task
holds an entire posting list: posting lists and accumulators share the same document shards, which
bounds the size of every group regardless of term frequency.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    regexp_extract_all,
    row_number,
)

from trainyard.execution import lookup_table, repartition_if_small
from trainyard.llm.grouping import pack_int_column, unpack_int_column
from trainyard.llm.texts import (
    from_offsets_and_bytes,
    select_document_texts,
    to_offsets_and_bytes,
    fold_case,
    counts_to_offsets,
    iter_equal_runs,
    iter_text_chunks,
)
from trainyard.operators.ordering import with_position

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte-level equivalent of TERM_PATTERN: lowercases A-Z and maps term separators to spaces.
_TERM_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_FILTER_BITS = 1 << 24
# Each stage's terms are up to this many times as frequent as those of the previous stage.
_OWNER_STEP = 8
_PLACE, _COUNT = np.dtype("<u2"), np.dtype("<u4")
_INDEX_SCHEMA = "shard long, term string, n_documents long, n_terms long, members binary, counts binary"
_BUNDLE_SCHEMA = (
    "shard long, bundle long, doc_ids binary, lengths binary, cells binary, sums binary"
)
_HIT_SCHEMA = "bundle long, slot long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Search:
    """BM25 in integer arithmetic for deterministic sums, with ``k1`` in tenths, ``b`` in percent.

    Each task holds at most ``bundle_items`` times ``shard_documents`` score accumulators.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    owners: int = 3
    bundle_items: int = 512
    shard_documents: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.shard_documents <= np.iinfo(_PLACE).max:
            raise ValueError(f"a shard cannot hold {self.shard_documents} documents")

    def rank(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top documents.

        Only positive scores are returned, and ties go to the smaller ``doc_id``. Both inputs need
        a ``text`` column, which is never truncated. Null text has no terms, and documents without
        terms are ignored. Every row of ``docs`` counts as a document, including duplicates, while
        the distinct texts of an ``item_id`` form one query. An empty input gives an empty result.
        """
        query_terms = lookup_table(self._item_terms(items))
        term_filter = docs.sparkSession.sparkContext.broadcast(
            _build_term_filter(query_terms)
        )
        texts = repartition_if_small(select_document_texts(docs))
        index = lookup_table(
            texts.mapInArrow(partial(self._invert, term_filter), _INDEX_SCHEMA)
        )
        shards = index.filter("term IS NULL")
        posting_lists = index.filter("term IS NOT NULL")
        totals = shards.selectExpr("sum(n_documents)", "sum(n_terms)").first()
        n_docs, n_terms = (total or 1 for total in totals)

        routes = lookup_table(self._routes(query_terms, posting_lists, n_docs))
        last_bundle = query_terms.selectExpr("coalesce(max(bundle), 0)").first()[0]
        # Alias to create a distinct attribute: the two sides of a cogroup must not share one.
        scores = shards.selectExpr(
            "shard AS shard",
            f"explode(sequence(0L, {last_bundle}L)) AS bundle",
            "members AS doc_ids",
            "counts AS lengths",
            "X'' AS cells",
            "X'' AS sums",
        )
        for owner in range(self.owners):
            stage_postings = posting_lists.join(
                routes.filter(col("owner") == owner), "term"
            )
            scores = self._stage(
                scores, stage_postings, n_docs, n_terms, owner == self.owners - 1
            )

        rank_window = Window.partitionBy("bundle", "slot").orderBy(
            desc("score"), "doc_id"
        )
        return (
            scores.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= self.top)
            .join(
                query_terms.select("item_id", "bundle", "slot").distinct(),
                ["bundle", "slot"],
            )
            .select("item_id", "rank", "doc_id", "score")
        )

    def _item_terms(self, items: DataFrame) -> DataFrame:
        """Count each item's terms as ``repeats`` and assign the item a ``bundle`` and ``slot``."""
        texts = items.filter("item_id IS NOT NULL").select("item_id", "text").distinct()
        item_slots = with_position(
            texts.select("item_id").distinct(), ["item_id"]
        ).selectExpr(
            "item_id",
            f"position DIV {self.bundle_items} AS bundle",
            f"position % {self.bundle_items} AS slot",
        )
        terms = regexp_extract_all(fold_case(col("text")), lit(TERM_PATTERN), 0)
        return (
            texts.select("item_id", explode(terms).alias("term"))
            .groupBy("item_id", "term")
            .agg(count("*").alias("repeats"))
            .join(item_slots, "item_id")
        )

    def _routes(
        self, query_terms: DataFrame, posting_lists: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return the ``owner``, query ``slots`` and ``weights`` for each term and bundle."""
        rarity = floor(log(float(_OWNER_STEP), n_docs / col("df")))
        term_stats = (
            posting_lists.groupBy("term")
            .agg(F.sum("n_documents").alias("df"))
            .select(
                "term",
                expr(f"floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1))) AS weight"),
                greatest(self.owners - 1 - rarity, lit(0)).alias("owner"),
            )
        )
        return (
            query_terms.join(term_stats, "term")
            .groupBy("term", "owner", "bundle")
            .agg(
                expr("collect_list(struct(slot, weight * repeats AS weight)) AS askers")
            )
            .selectExpr(
                "term",
                "owner",
                "bundle",
                "askers.slot AS slots",
                "askers.weight AS weights",
            )
        )

    def _invert(
        self, term_filter: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        for chunk in iter_text_chunks(batches):
            for start in range(0, len(chunk), self.shard_documents):
                shard_id += 1
                yield from _build_shard_index(
                    shard_id,
                    chunk.slice(start, self.shard_documents),
                    term_filter.value,
                )

    def _stage(
        self,
        scores: DataFrame,
        postings: DataFrame,
        n_docs: int,
        n_terms: int,
        is_last: bool,
    ) -> DataFrame:
        """Run one stage and return the updated accumulators, or the top hits if it is the last."""

        def score_group(accumulators: pa.Table, posting_lists: pa.Table) -> pa.Table:
            return self._visit(n_docs, n_terms, is_last, accumulators, posting_lists)

        postings = postings.select(
            "shard", "bundle", "members", "counts", "slots", "weights"
        )
        cogrouped = scores.groupBy("shard", "bundle").cogroup(
            postings.groupBy("shard", "bundle")
        )
        return cogrouped.applyInArrow(
            score_group, _HIT_SCHEMA if is_last else _BUNDLE_SCHEMA
        )

    def _visit(
        self,
        n_docs: int,
        n_terms: int,
        is_last: bool,
        accumulators: pa.Table,
        posting_lists: pa.Table,
    ) -> pa.Table:
        """Add one stage's score contributions to a bundle's accumulators for one shard."""
        (bundle,) = accumulators.to_pylist()
        doc_ids, doc_lengths = (
            np.frombuffer(bundle[name], np.int64) for name in ("doc_ids", "lengths")
        )
        scores = np.zeros(self.bundle_items * len(doc_ids), np.int64)
        scores[unpack_int_column(bundle["cells"], "i8")] = np.frombuffer(
            bundle["sums"], np.int64
        )

        # Use Python integers so the product cannot overflow for long texts in large corpora.
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        length_norms = self.k1_tenths * (100 - self.b_percent + scaled_lengths)
        byte_offsets, member_bytes = to_offsets_and_bytes(
            posting_lists["members"].combine_chunks()
        )
        doc_indices = member_bytes.view(_PLACE).astype(np.int64)
        term_freqs = (
            to_offsets_and_bytes(posting_lists["counts"].combine_chunks())[1]
            .view(_COUNT)
            .astype(np.int64)
        )
        impacts = (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + length_norms[doc_indices])
        )
        for slots, weights, postings in _iter_query_postings(
            posting_lists, byte_offsets // _PLACE.itemsize
        ):
            np.add.at(
                scores,
                slots * len(doc_ids) + doc_indices[postings],
                weights * impacts[postings],
            )

        if is_last:
            return _best(
                bundle["bundle"], doc_ids, scores.reshape(-1, len(doc_ids)), self.top
            )
        nonzero_indices = np.flatnonzero(scores)
        bundle.update(
            cells=pack_int_column(nonzero_indices),
            sums=scores[nonzero_indices].tobytes(),
        )
        return pa.Table.from_pylist([bundle], accumulators.schema)


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of query term CRCs. False positives only cost an unused list."""
    bits = query_terms.selectExpr(f"crc32(term) % {_FILTER_BITS} AS bit")
    mask = expr("shiftleft(1L, int(bit % 64))")
    words = bits.groupBy(expr("bit DIV 64")).agg(bit_or(mask)).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap


def _build_shard_index(
    shard_id: int, docs: pa.RecordBatch, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a null-term row of document ids and lengths, then posting lists for ``bitmap`` hits."""
    docs = docs.sort_by("doc_id")
    offsets, data = to_offsets_and_bytes(docs["text"])
    normalized = from_offsets_and_bytes(
        pa.large_string(), offsets, data.tobytes().translate(_TERM_NORMALIZATION_TABLE)
    )
    tokens = pc.ascii_split_whitespace(normalized)
    encoded = tokens.flatten().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    doc_indices = pc.list_parent_indices(tokens).to_numpy()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    is_term = pc.binary_length(encoded.dictionary).to_numpy() > 0
    doc_lengths = np.bincount(doc_indices[is_term[term_ids]], minlength=len(docs))
    column_names = [column.split()[0] for column in _INDEX_SCHEMA.split(",")]
    sizes = [np.count_nonzero(doc_lengths)], [doc_lengths.sum()]
    payloads = [docs["doc_id"].to_numpy().tobytes()], [doc_lengths.tobytes()]
    yield pa.record_batch(
        [[shard_id], pa.nulls(1, pa.string()), *sizes, *payloads], column_names
    )

    bits = (
        np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        % _FILTER_BITS
    )
    passes_filter = is_term & (bitmap[bits // 64] >> bits % 64 & 1).astype(bool)
    token_mask = passes_filter[term_ids]
    term_doc_keys = (
        term_ids[token_mask].astype(np.int64) * len(docs) + doc_indices[token_mask]
    )
    postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
    indexed_term_ids, sizes = np.unique(postings // len(docs), return_counts=True)
    payloads = (
        from_offsets_and_bytes(
            pa.large_binary(), counts_to_offsets(sizes) * values.itemsize, values
        ).cast(pa.binary())
        for values in ((postings % len(docs)).astype(_PLACE), term_freqs.astype(_COUNT))
    )
    keys = np.full(len(indexed_term_ids), shard_id), encoded.dictionary.take(
        indexed_term_ids
    ).cast(pa.string())
    yield pa.record_batch([*keys, sizes, np.zeros_like(sizes), *payloads], column_names)


def _iter_query_postings(
    posting_lists: pa.Table, list_offsets: np.ndarray, batch_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of slots, weights and posting indices, one entry per slot-posting match."""
    slots, weights = (
        pc.list_flatten(posting_lists[name]).to_numpy() for name in ("slots", "weights")
    )
    term_indices = pc.list_parent_indices(posting_lists["slots"]).to_numpy()
    sizes = np.diff(list_offsets)[term_indices]
    offsets = counts_to_offsets(sizes)
    for start, stop in iter_equal_runs(offsets[1:] // batch_size):
        batch = slice(start, stop)
        shifts = (list_offsets[term_indices[batch]] - offsets[batch]).repeat(
            sizes[batch]
        )
        postings = np.arange(offsets[start], offsets[stop]) + shifts
        yield slots[batch].repeat(sizes[batch]), weights[batch].repeat(
            sizes[batch]
        ), postings


def _best(
    bundle_id: int, doc_ids: np.ndarray, scores: np.ndarray, top_k: int
) -> pa.Table:
    """Return each slot's top-k positive scores. Tie-breaking relies on sorted ``doc_ids``."""
    slots = np.flatnonzero(scores.any(axis=1))
    doc_indices = np.argsort(-scores[slots], axis=1, kind="stable")[:, :top_k]
    slots = slots.repeat(doc_indices.shape[1])
    doc_indices = doc_indices.ravel()
    columns = (
        np.full(len(slots), bundle_id),
        slots,
        doc_ids[doc_indices],
        scores[slots, doc_indices],
    )
    return pa.table(list(columns), ["bundle", "slot", "doc_id", "score"]).filter(
        columns[-1] > 0
    )
