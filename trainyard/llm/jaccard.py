"""An exact, size-aware Jaccard similarity self-join on word shingles, using prefix filtering.

All sets use one global shingle order, rarest first, so two similar sets must share two shingles in
their short prefixes. A small set enumerates the two-element subsets of its prefix and is paired
only with sets that share a subset, however frequent the individual shingles are. A large set has
too many subsets, so it scans the inverted lists of its prefix instead. The size boundary between
the two is chosen to minimize the estimated cost.

A fixed-size frequency sketch identifies only very frequent shingles. The order therefore starts
with a hash range that is indexed in full (the ``opening``), within which shingles unique to one set
sort first. These fill the prefix of a text that shares only a passage with others, so that text
generates no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from trainyard.batches import sum_over_partitions
from trainyard.execution import lookup_table, repartition_if_small
from trainyard.llm.components import (
    SketchFilter,
    connect_lists,
    build_shared_postings,
    with_component_id,
)
from trainyard.llm.grouping import Records, broadcast_if_small, with_group_minima
from trainyard.llm.texts import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    select_document_texts,
    counts_to_offsets,
    mix_hashes,
    iter_text_chunks,
    hash_windows,
)

# The largest size boundary that the cost model evaluates.
_LARGEST_BOUNDARY = 256
_SETS_PER_BATCH = 2048
_SET_SUMMARY_SCHEMA = (
    "id long, size long, digest binary, prefix binary, opening long, parity array<long>,"
    " scan_cost double"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Clusters texts whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Texts are tokenized on whitespace, with A-Z lowercased. ``boundary`` overrides the cost model,
    and ``sketch_slots`` sets the size of the shingle frequency sketch; neither changes the result.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    sketch_slots: int = 1 << 20

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "the width must be positive, and the percentage from 51 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id).

        A text with fewer than ``width`` words forms a single shingle. Null texts and texts without
        words have no shingles and match nothing. Texts are compared in full regardless of length,
        using 64-bit shingle hashes. Empty input returns an empty result.
        """
        texts = repartition_if_small(select_document_texts(docs))
        frequency_sketch = docs.sparkSession.sparkContext.broadcast(
            self._commonness(texts)
        )
        summaries = lookup_table(
            texts.mapInArrow(
                partial(self._summaries, frequency_sketch), _SET_SUMMARY_SCHEMA
            )
        )
        canonical_ids = with_group_minima(
            summaries.select("id", "size", "digest"), "digest", first=col("id")
        )
        canonical_ids = lookup_table(canonical_ids.select("id", "size", "first"))
        distinct_sets = summaries.join(
            canonical_ids.filter("id = first AND size > 0"), "id", "semi"
        )

        boundary, expected_postings = self._plan(summaries)
        postings = build_shared_postings(
            distinct_sets.select("id", "size", "prefix"),
            partial(self._postings, boundary),
            expected_postings,
        )
        postings = lookup_table(
            self._behind_private_shingles(postings, summaries, boundary)
        )
        sketches = summaries.select("id", struct("size", "parity").alias("sketch"))
        verify = partial(self._verify, sketches, select_document_texts(docs))
        roots = connect_lists(postings, verify, SketchFilter(sketches, self._may_link))
        return with_component_id(canonical_ids, roots, "first").selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "if(size = 0, id, component_id) AS component_id",
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        hashes = words.hashes()
        starts = np.flatnonzero(words.starts_window(self.width))
        shingles = hash_windows(hashes, starts, self.width)
        offsets = counts_to_offsets(np.maximum(words.counts - self.width + 1, 0))
        for row, count in enumerate(words.counts.tolist()):
            if count >= self.width:
                sorted_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            else:
                yield hash_windows(
                    hashes, words.offsets[row : row + bool(count)], count
                )

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles % np.uint64(self.sketch_slots)).astype(np.int64)

    def _commonness(self, texts: DataFrame) -> np.ndarray:
        """Return log2 of each sketch slot's count above the median, or 0 if it is within noise."""

        def count_shingles(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(self.sketch_slots)
            for chunk in iter_text_chunks(batches):
                slots = self._slots(np.concatenate(list(self._sets(chunk["text"]))))
                np.add.at(counts, slots, 1.0)
            return counts

        counts = sum_over_partitions(
            texts.select("text"), count_shingles, self.sketch_slots
        )
        median = np.median(counts)
        excess = np.where(counts > median + 4 * np.sqrt(median) + 1, counts - median, 1)
        return np.log2(excess).astype(np.uint8)

    def _prefix_length(self, size: int) -> int:
        """Return the prefix length needed to include two shingles shared with any similar set."""
        return min(size * (100 - self.percent) // 100 + 2, size)

    def _summaries(
        self, frequency_sketch: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # The opening hash range covers twice as large a fraction of a set as its prefix does.
        opening_end = np.uint64((2 * (100 - self.percent) << 64) // 100)
        for chunk in iter_text_chunks(batches):
            rows = []
            for doc_id, shingles in zip(
                chunk["doc_id"].to_pylist(), self._sets(chunk["text"])
            ):
                log_counts = frequency_sketch.value[self._slots(shingles)]
                order = log_counts.argsort(kind="stable")
                prefix_length = self._prefix_length(len(shingles))
                opening_length = np.count_nonzero(
                    log_counts[: shingles.searchsorted(opening_end)] == 0
                )
                rows.append(
                    {
                        "id": doc_id,
                        "size": len(shingles),
                        "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
                        "prefix": shingles[
                            order[: max(prefix_length, opening_length)]
                        ].tobytes(),
                        "opening": int(opening_length),
                        "parity": _parity_bitmap(shingles),
                        "scan_cost": np.exp2(
                            log_counts[order[:prefix_length]], dtype=float
                        ).sum(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    def _plan(self, summaries: DataFrame) -> tuple[int, int]:
        """Return the maximum size of a small set and the estimated number of postings."""
        prefix_length = least(
            floor(col("size") * (100 - self.percent) / 100) + 2, "size"
        )
        indexed_length = greatest(prefix_length, "opening")
        by_size = summaries.groupBy(least("size", lit(_LARGEST_BOUNDARY + 1))).agg(
            F.sum(prefix_length * (prefix_length - 1) / 2),
            F.sum("scan_cost"),
            F.sum(indexed_length),
        )
        costs = np.zeros((_LARGEST_BOUNDARY + 2, 3))
        for size, *totals in by_size.collect():
            costs[size] = totals
        subset_counts, scan_costs, shingle_counts = costs.T
        best_boundary = int(np.argmin(np.cumsum(subset_counts - scan_costs)[:-1]))
        boundary = best_boundary if self.boundary is None else self.boundary
        return boundary, int(subset_counts[: boundary + 1].sum() + shingle_counts.sum())

    def _signatures(
        self, boundary: int, size: int, prefix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a set's keys, each with the maximum overlap if it is the first shared key."""
        if size <= boundary:
            first, second = np.triu_indices(self._prefix_length(size), 1)
            yield mix_hashes(
                prefix[first] * HASH_MULTIPLIERS[0] + prefix[second]
            ), size - second + 1
        # Small sets near the boundary also index single shingles, so large sets can match them.
        if 100 * size >= self.percent * (boundary + 1):
            yield prefix, size - np.arange(len(prefix))

    def _postings(
        self, boundary: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Records]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_BATCH):
                signatures = [
                    (row["id"], row["size"], keys, overlaps)
                    for row in batch.slice(start, _SETS_PER_BATCH).to_pylist()
                    for keys, overlaps in self._signatures(
                        boundary, row["size"], np.frombuffer(row["prefix"], np.uint64)
                    )
                ]
                ids, sizes, keys, overlaps = zip(*signatures)
                counts = [len(set_keys) for set_keys in keys]
                size = np.repeat(sizes, counts)
                overlap = np.concatenate(overlaps)
                yield {
                    "key": np.concatenate(keys),
                    "id": np.repeat(ids, counts),
                    "weight": size,
                    "capacity": overlap * (100 + self.percent) // self.percent - size,
                }

    def _behind_private_shingles(
        self, shared_postings: DataFrame, summaries: DataFrame, boundary: int
    ) -> DataFrame:
        """Move shared shingles to the end of the opening and drop postings that leave the prefix.

        Postings of small sets keep their positions, which can only add candidates.
        """

        def capacity_sql(overlap: str) -> str:
            return (
                f"int(({overlap}) * {100 + self.percent} DIV {self.percent} - weight)"
            )

        in_opening = (
            f"weight > {boundary} AND capacity > {capacity_sql('weight - opening')}"
        )
        reverse_position_window = Window.partitionBy("id", "in_opening").orderBy(
            "capacity"
        )
        new_capacity = capacity_sql("weight - opening + remaining")
        return (
            shared_postings.join(summaries.select("id", "opening"), "id")
            .withColumn("in_opening", expr(in_opening))
            .withColumn("remaining", row_number().over(reverse_position_window))
            .selectExpr(
                "key",
                "id",
                "weight",
                f"if(in_opening, {new_capacity}, capacity) AS capacity",
            )
            .filter(f"100L * capacity >= {self.percent}L * weight")
        )

    def _may_link(self, sketch: Column, other: Column) -> Column:
        """Check whether two sets could meet the threshold, given their sizes and parity bitmaps.

        A shingle in only one set flips one bit, so the Hamming distance is a lower bound on the
        size of the symmetric difference. If one bitmap is twice as long as the other, it is
        XOR-folded in half.
        """
        n_words = least(F.size(sketch["parity"]), F.size(other["parity"]))

        def add_differing_bits(acc: Column, index: Column) -> Column:
            left, right = (
                get(bits, index).bitwiseXOR(
                    coalesce(get(bits, index + n_words), lit(0))
                )
                for bits in (sketch["parity"], other["parity"])
            )
            return acc + bit_count(left.bitwiseXOR(right))

        hamming_distance = aggregate(
            sequence(lit(0), n_words - 1), lit(0).cast("long"), add_differing_bits
        )
        scaled_limit = (100 - self.percent) * (sketch["size"] + other["size"])
        return hamming_distance * (100 + self.percent) <= scaled_limit

    def _verify(
        self, sketches: DataFrame, texts: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Return the matching pairs, fetching texts only for those that pass the bitmap filter."""
        for side in "ab":
            pairs = pairs.join(sketches.toDF(side, f"sketch_{side}"), side)
        passes_filter = self._may_link(col("sketch_a"), col("sketch_b"))
        candidates = lookup_table(pairs.filter(passes_filter).select("a", "b"))
        candidate_ids = broadcast_if_small(
            candidates.selectExpr("explode(array(a, b)) AS doc_id")
        )
        # Materialize so that AQE can split the skewed join on a posting list's pivot document.
        texts = lookup_table(
            texts.join(candidate_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
        )
        text_pairs = candidates.join(texts.toDF("b", "other"), "b").join(
            texts.toDF("a", "text"), "a"
        )
        return text_pairs.mapInArrow(self._linked, "a long, b long")

    def _linked(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            encoded = chunk["text"].dictionary_encode()
            left_sets = list(self._sets(encoded.dictionary))
            is_match = []
            for index, right_set in zip(
                encoded.indices.to_pylist(), self._sets(chunk["other"])
            ):
                intersection_size = len(
                    np.intersect1d(left_sets[index], right_set, assume_unique=True)
                )
                union_size = len(left_sets[index]) + len(right_set) - intersection_size
                is_match.append(100 * intersection_size >= self.percent * union_size)
            yield chunk.select(["a", "b"]).filter(pa.array(is_match))


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Hash shingles into about as many bins and return a bitmap of the bins with odd counts."""
    n_bits = 1 << max(len(shingles).bit_length(), 6)
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.int64)
