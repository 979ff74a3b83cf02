"""Deduplicate lines across documents. Finding duplicates shuffles only hashes and bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from trainyard.execution import lookup_table, repartition_if_small, get_parallelism
from trainyard.llm.texts import ASCII_WHITESPACE, select_document_texts, fold_case

_HASH_COLUMNS = ["hash", "check"]


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``keep_bitmap`` for each document with at least one line to drop.

    The deduplication key is the trimmed line with A-Z lowercased. If a key appears in at least
    ``min_documents`` documents, every occurrence is dropped, except the first in the corpus when
    ``keep_first`` is set. Blank lines are always kept, and rows sharing an id count as one
    document. The bitmap maps the index of each 64-line block to a bitmask whose set bits mark the
    lines to keep. Blocks with no dropped lines are omitted, so bitmaps stay compact even for long
    texts. Empty input produces an empty result.

    Lines are range-partitioned by hash and document to spread hot keys over many partitions. Each
    partition emits one partial aggregate per hash and gets one keep-or-drop decision back.
    """
    doc_window = Window.partitionBy(*_HASH_COLUMNS, "doc_id").orderBy("position")
    partitioned_lines = lookup_table(
        lookup_table(_hash_lines(docs))
        .repartitionByRange(
            get_parallelism(docs.sparkSession), *_HASH_COLUMNS, "doc_id"
        )
        .withColumn("is_first", row_number().over(doc_window) == 1)
        .withColumn("range", spark_partition_id())
    )
    location = struct("doc_id", "position")
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    frequent_hashes = (
        partitioned_lines.filter("is_first")
        .groupBy(*_HASH_COLUMNS, "range")
        .agg(count("*").alias("documents"), F.min(location).alias("first"))
        .withColumn("documents", F.sum("documents").over(hash_window))
        .withColumn("first", F.min("first").over(hash_window))
        .filter(col("documents") >= min_documents)
    )
    dropped_lines = partitioned_lines.join(frequent_hashes, [*_HASH_COLUMNS, "range"])
    if keep_first:
        dropped_lines = dropped_lines.filter(location != col("first"))
    blocks = dropped_lines.groupBy(
        "doc_id", shiftright("position", 6).alias("block")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
    entries = sort_array(collect_list(struct("block", "bits")))
    return blocks.groupBy("doc_id").agg(map_from_entries(entries).alias("keep_bitmap"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Existing columns with these names are replaced; all others pass through. Null or empty text
    counts as one empty line. Rows with a null id keep all their lines.
    """
    passthrough_cols = [
        name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")
    ]
    packed_docs = docs.select(
        "doc_id", "text", struct(*passthrough_cols).alias("carried")
    )
    kept_lines_expr = """filter(lines, (line, i) ->
        coalesce(getbit(try_element_at(keep_bitmap, shiftright(i, 6)), i % 64) = 1, true))"""
    return (
        packed_docs.join(bitmaps, "doc_id", "left")
        .withColumn("lines", _split_lines())
        .withColumn("kept", expr(kept_lines_expr))
        .select(
            "carried.*",
            array_join("kept", "\n").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        )
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document id, position and 128-bit key hash of each non-blank line."""
    lines = repartition_if_small(select_document_texts(docs)).select(
        "doc_id", posexplode(_split_lines()).alias("position", "line")
    )
    return (
        lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
        .filter("line != ''")
        .withColumn("key", fold_case(col("line")))
        .selectExpr(
            "xxhash64(key) AS hash", "xxhash64(1, key) AS check", "doc_id", "position"
        )
    )
