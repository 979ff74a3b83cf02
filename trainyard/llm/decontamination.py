"""Benchmark contamination detection with SimHash, using only built-in DataFrame functions.

A 64-bit SimHash is computed for every window that has the same word count as a benchmark item and
enough benchmark shingles to possibly match one. Fingerprints are split into eight blocks, and the
Hamming radius is divided among them: two fingerprints within the radius must be within the
per-block radius in at least one block (multi-index hashing; Norouzi, Punjani and Fleet, 2012). An
index of the items' blocks and their bit-flipped variants therefore finds every such pair.
Candidates are verified by exact weighted Jaccard similarity. Shingles are weighted by character
length, so that runs of short, common words count for less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bit_count,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from trainyard.execution import lookup_table, repartition_if_small
from trainyard.functions.core import prevent_inlining, collection_literal
from trainyard.llm.grouping import broadcast_if_small
from trainyard.llm.texts import select_document_texts

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOCKS, _BLOCK_BITS = 8, 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    radius: int = 21,
) -> DataFrame:
    """Find the best window for each document and benchmark item (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``; ties go to the
    earliest window. A window matches if its fingerprint is within ``radius`` bits of the item's and
    the similarity of their ``shingle_size``-word shingles is at least ``threshold``. At a similarity
    of 0.8 fingerprints differ in about ten bits, and the default radius is four standard deviations
    above that.

    An item with fewer than ``shingle_size`` words is a single shingle, so it must match exactly.
    Words are lowercased runs of letters and digits. Texts are never truncated. Null texts and texts
    without words match nothing, duplicate rows are reported once, and empty input gives no rows.
    """
    tokenized_items = benchmark.select("item_id", _words().alias("words"))
    tokenized_items = tokenized_items.filter(
        "item_id IS NOT NULL AND size(words) > 0"
    ).distinct()
    items = _with_simhash(tokenized_items, shingle_size).withColumn(
        "item_weight", _total_shingle_weight(col("shingles"))
    )
    items = lookup_table(items)
    windows = _with_simhash(
        _find_candidate_windows(docs, items, shingle_size, threshold), shingle_size
    )
    candidates = join_within_hamming_radius(
        lookup_table(windows.drop("shingles")), items, radius
    )

    item_lookup = items.selectExpr(
        "item_id",
        "n_words",
        "fingerprint AS item_fingerprint",
        "shingles AS item_shingles",
    )
    intersection_weight = _total_shingle_weight(
        array_intersect("shingles", "item_shingles")
    )
    return (
        candidates.join(item_lookup, ["n_words", "item_fingerprint"])
        .withColumn("shingles", _build_shingles(shingle_size))
        .withColumn(
            "similarity",
            intersection_weight
            / _total_shingle_weight(array_union("shingles", "item_shingles")),
        )
        .groupBy("doc_id", "item_id")
        .agg(expr("max(struct(similarity, -first_word AS earliness, n_words)) AS best"))
        .filter(col("best.similarity") >= threshold)
        .selectExpr(
            "doc_id",
            "item_id",
            "-best.earliness AS first_word",
            "best.n_words",
            "best.similarity",
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window once to each ``item_fingerprint`` with equal ``n_words`` within ``radius``."""
    # Pigeonhole principle: exceeding every block's radius takes at least radius + 1 differing bits.
    block_radii = [(radius - block) // _BLOCKS for block in range(_BLOCKS)]
    masks = range(1 << _BLOCK_BITS)
    flip_masks = [
        [mask for mask in masks if mask.bit_count() <= block_radius]
        for block_radius in block_radii
    ]
    index = (
        _explode_fingerprint_blocks(items.select("n_words", "fingerprint").distinct())
        .withColumn(
            "flip",
            explode(collection_literal(flip_masks, "array<array<int>>")[col("block")]),
        )
        .selectExpr(
            "n_words", "block", "bits ^ flip AS bits", "fingerprint AS item_fingerprint"
        )
    )
    differing_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_distances = map(bit_count, _split_fingerprint(differing_bits))
    block_matches = array(
        *(
            distance <= block_radius
            for distance, block_radius in zip(block_distances, block_radii)
        )
    )
    return (
        _explode_fingerprint_blocks(windows)
        .join(broadcast_if_small(lookup_table(index)), ["n_words", "block", "bits"])
        .filter(bit_count(differing_bits) <= radius)
        .filter(col("block") == array_position(block_matches, True) - 1)
        .select(*windows.columns, "item_fingerprint")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _build_shingles(shingle_size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size("words") - shingle_size + 1, lit(1)))
    return array_distinct(
        transform(
            starts, lambda start: array_join(F.slice("words", start, shingle_size), " ")
        )
    )


def _total_shingle_weight(shingles: Column) -> Column:
    return aggregate(
        shingles, lit(0).cast("long"), lambda acc, shingle: acc + length(shingle)
    )


def _with_simhash(df: DataFrame, shingle_size: int) -> DataFrame:
    """Add ``n_words``, ``shingles`` and their weighted SimHash ``fingerprint``, from ``words``."""
    votes_expr = "transform(shingles, one -> struct(xxhash64(one) AS hash, length(one) AS weight))"
    fingerprint_expr = """aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(bigint(
        aggregate(votes, 0L, (sum, vote) -> sum + vote.weight * (2 * getbit(vote.hash, bit) - 1))
        > 0), bit))"""
    return (
        df.withColumns(
            {"n_words": F.size("words"), "shingles": _build_shingles(shingle_size)}
        )
        .withColumn("votes", prevent_inlining(expr(votes_expr)))
        .withColumn("fingerprint", expr(fingerprint_expr))
        .drop("votes")
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    mask = (1 << _BLOCK_BITS) - 1
    return [
        shiftright(fingerprint, i * _BLOCK_BITS).bitwiseAND(mask)
        for i in range(_BLOCKS)
    ]


def _explode_fingerprint_blocks(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        posexplode(array(_split_fingerprint(col("fingerprint")))).alias(
            "block", "bits"
        ),
    )


def _with_shingle_hashes(df: DataFrame, *shingle_sizes: int) -> DataFrame:
    """Explode ``words`` into one ``shingle`` hash per start ``position`` and shingle size."""
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
    next_words = [
        get("words", col("position") + offset)
        for offset in range(1, max(shingle_sizes))
    ]
    hashes = [xxhash64("word", *next_words[: size - 1]) for size in shingle_sizes]
    return exploded.withColumn("shingle", explode(array(hashes)))


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return item-sized windows, pruning those that cannot reach ``threshold`` of any item's weight."""
    short_item_lengths = (
        items.filter(col("n_words") < shingle_size)
        .select("n_words")
        .distinct()
        .collect()
    )
    vocabulary = (
        _with_shingle_hashes(
            items.select("words", "n_words", "item_weight"), shingle_size
        )
        .filter(f"position <= greatest(n_words - {shingle_size}, 0)")
        .withColumn(
            "weight",
            expr(
                f"length(array_join(slice(words, position + 1, {shingle_size}), ' '))"
            ),
        )
        .groupBy("shingle", "n_words")
        .agg(F.max("weight").alias("weight"), F.min("item_weight").alias("item_weight"))
    )
    texts = select_document_texts(docs)
    tokenized_docs = repartition_if_small(texts).select(
        "doc_id", _words().alias("words")
    )
    doc_shingles = _with_shingle_hashes(
        tokenized_docs, shingle_size, *(row.n_words for row in short_item_lengths)
    )
    # Bucket windows by start position, n_words per bucket. A hit can lie in windows of two buckets.
    buckets = (
        doc_shingles.join(broadcast_if_small(lookup_table(vocabulary)), "shingle")
        .withColumn("own", expr("position - position % n_words"))
        .withColumn("stretch", expr("explode(array(own - n_words, own))"))
        .filter("stretch >= 0")
        .groupBy("doc_id", "n_words", "stretch")
        .agg(
            collect_set(struct("position", "weight")).alias("hits"),
            floor(F.min("item_weight") * threshold).alias("needed"),
            F.sum("weight").alias("found"),
        )
        .filter("found >= needed")
    )
    starts_expr = f"""filter(sequence(stretch, stretch + n_words - 1), start -> needed <= aggregate(
        hits, 0L, (sum, hit) ->
        sum + if(hit.position - start BETWEEN 0 AND greatest(n_words - {shingle_size}, 0), hit.weight, 0)
    ))"""
    spans = (
        buckets.select(
            "doc_id", "n_words", explode(expr(starts_expr)).alias("first_word")
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("first_word", "n_words")).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id")
        .select("doc_id", "spans", _words().alias("words"))
        .select("doc_id", "words", inline("spans"))
        .filter("first_word + n_words <= size(words)")
        .withColumn("words", expr("slice(words, first_word + 1, n_words)"))
        .select("doc_id", "first_word", "n_words", "words")
    )
