"""Vocabulary building, token ID encoding and hashed n-gram features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trainyard.execution import materialize, get_parallelism
from trainyard.functions.core import ColumnOrName, quoted
from trainyard.functions.text import subword_ngrams, word_bigrams
from trainyard.operators.ordering import with_position

# A single task merges the top-k words from every partition, so cap the partition count.
_MAX_MERGED_LISTS = 256


def count_words(df: DataFrame, words: ColumnOrName, min_count: int = 1) -> DataFrame:
    """Return ``n_occurrences`` for each ``word`` that occurs at least ``min_count`` times."""
    return (
        df.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
        .filter(col("n_occurrences") >= min_count)
    )


def build_vocabulary(
    df: DataFrame,
    words: ColumnOrName,
    max_size: int | None = None,
    min_count: int = 1,
    first_id: int = 1,
) -> DataFrame:
    """Return ``word``, ``word_id`` and ``n_occurrences`` for the most frequent words."""
    return rank_words(count_words(df, words, min_count), max_size, first_id)


def rank_words(
    counts: DataFrame, max_size: int | None = None, first_id: int = 1
) -> DataFrame:
    """Assign ``word_id`` to the output of ``count_words`` by descending count, then by word."""
    counts = counts.withColumn("rarity", -col("n_occurrences"))
    if max_size is None:
        ranked = with_position(materialize(counts), ["rarity", "word"])
    else:
        if get_parallelism(counts.sparkSession) > _MAX_MERGED_LISTS:
            counts = counts.repartition(_MAX_MERGED_LISTS)
        ranked = (
            counts.orderBy("rarity", "word")
            .limit(max_size)
            .agg(
                expr(
                    "sort_array(collect_list(struct(rarity, word, n_occurrences))) AS top"
                )
            )
            .selectExpr("posexplode(top) AS (position, entry)")
            .select("position", "entry.*")
        )
    word_id = (col("position") + first_id).cast("int")
    return ranked.select("word", word_id.alias("word_id"), "n_occurrences")


def encode_words(
    df: DataFrame,
    key: str,
    words: ColumnOrName,
    vocabulary: DataFrame,
    unknown_id: int | None = None,
    max_broadcast_words: int = 200_000,
) -> DataFrame:
    """Encode each text as ``word_ids`` in token order, returned with its ``key``.

    Out-of-vocabulary words map to ``unknown_id``, or are dropped if it is ``None``. A small
    vocabulary is broadcast to avoid a shuffle. For a larger one, the texts are exploded, joined
    to the vocabulary and regrouped by ``key``.
    """
    entries = vocabulary.select("word", "word_id")
    collected = entries.limit(max_broadcast_words + 1).toArrow()
    if collected.num_rows <= max_broadcast_words:
        vocabulary_bc = df.sparkSession.sparkContext.broadcast(collected)
        return df.select(
            key, _lookup_word_ids(words, vocabulary_bc, unknown_id).alias("word_ids")
        )

    fallback_id = when(col("word").isNotNull(), unknown_id).cast("int")
    sorted_tokens_sql = (
        "sort_array(collect_list(if(word_id IS NULL, NULL, struct(place, word_id))))"
    )
    return (
        df.select(key, posexplode_outer(words).alias("place", "word"))
        .join(entries, "word", "left")
        .withColumn("word_id", coalesce("word_id", fallback_id))
        .groupBy(key)
        .agg(expr(f"{sorted_tokens_sql}.word_id AS word_ids"))
    )


def _lookup_word_ids(
    words: ColumnOrName, vocabulary: Broadcast, unknown_id: int | None
) -> Column:
    """Map words to IDs with an Arrow hash lookup, because Spark map lookups are linear scans."""

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        vocab_words, vocab_ids = (
            column.combine_chunks() for column in vocabulary.value.columns
        )
        word_ids = vocab_ids.take(pc.index_in(texts.flatten(), vocab_words)).fill_null(
            unknown_id
        )
        row_indices = (
            pc.list_parent_indices(texts).filter(word_ids.is_valid()).to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, word_ids.drop_null())

    return encode_batch(words)


def hashed_ngrams(
    df: DataFrame, key: str, words: ColumnOrName, num_buckets: int = 2_000_000
) -> DataFrame:
    """Return the count ``n`` and hash ``bucket`` of each distinct ``gram`` in each text.

    ``kind`` is word, pair or subword. The n-grams are about twenty times the size of the text, so
    they are counted within each row by sorting and run-length encoding, which avoids a shuffle.
    """

    def build_ngram_struct(kind: str, ngrams: ColumnOrName) -> Column:
        return struct(lit(kind).alias("kind"), sort_array(ngrams).alias("grams"))

    ngrams_by_kind = array(
        build_ngram_struct("word", "words"),
        build_ngram_struct("pair", word_bigrams("words")),
        build_ngram_struct("subword", subword_ngrams("words")),
    )
    run_boundaries = "filter(sequence(0, size(grams)), at -> NOT get(grams, at) <=> get(grams, at - 1))"
    return (
        df.select(key, coalesce(words, array()).alias("words"))
        .select(key, inline(ngrams_by_kind))
        .withColumn("edges", expr(run_boundaries))
        .selectExpr("*", "posexplode(slice(edges, 2, size(edges))) AS (run, end)")
        .selectExpr(
            quoted(key), "kind", "grams[end - 1] AS gram", "end - edges[run] AS n"
        )
        .withColumn("bucket", pmod(xxhash64("kind", "gram"), num_buckets).cast("int"))
    )
