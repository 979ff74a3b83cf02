"""An inverted q-gram index that generates candidates for fuzzy name matching.

Both supported similarity measures are bounded above by twice the longest common subsequence (LCS)
length divided by the combined name length. Names with a long LCS share many q-grams (Gravano et
al., 2001), so when each name's q-grams are sorted rarest first, their prefixes must overlap (Xiao
et al., 2008). The names must also be of similar length, and this bound tightens the later the first
shared q-gram occurs. Candidates therefore come from an equi-join on q-gram and length band, with a
positional filter and a character bitmap filter (Sandes et al., 2020) bounding the overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from trainyard.execution import get_parallelism
from trainyard.functions.core import let_bind, prevent_inlining, collection_literal
from trainyard.functions.text import char_ngrams
from trainyard.operators.joins import tiled_join

# Minimum similarity threshold for each q-gram length. Longer q-grams are far more selective, but a
# shared trigram is only guaranteed above 0.8, and a shared bigram above 2/3. These thresholds are
# well above those limits so that a name's most frequent q-grams need not be looked up.
NGRAM_MIN_SIMILARITY = {3: 0.9, 2: 0.8, 1: 0.0}

_FREQUENCY_SLOTS = 1 << 13
_BANDS_PER_DOUBLING = 6
_BITMAP_WORDS = 4
_POSTING_BYTES = 100

# Filters use a slightly lower threshold so that rounding error never drops a match.
_ROUNDING_MARGIN = 1e-9


def choose_ngram_length(threshold: float) -> int:
    """Return the largest configured q-gram length that finds every match at ``threshold``."""
    return max(
        q
        for q, min_similarity in NGRAM_MIN_SIMILARITY.items()
        if min_similarity <= threshold
    )


class NameIndex:
    """An index of distinct, non-empty ``name`` values, with ``block`` as the blocking key.

    An index of at most ``max_broadcast_bytes`` is broadcast. A larger one uses a tiled join with
    ``tile_rows`` rows per side, so that a frequent q-gram or a large block cannot skew one task.
    """

    def __init__(
        self,
        names: DataFrame,
        ngram_lengths: Sequence[int],
        block: Sequence[str] = (),
        max_broadcast_bytes: int = 64 << 20,
        tile_rows: int = 4096,
    ):
        self._names = names
        self._block = list(block)
        self._tile_rows = tile_rows
        tokens = explode(concat(*map(_tokens, ngram_lengths))).alias("token")
        slot_stats = (
            names.select("name", tokens)
            .groupBy(pmod("token", lit(_FREQUENCY_SLOTS)))
            .agg(F.count("*"), F.sum(octet_length("name") + _POSTING_BYTES))
            .collect()
        )
        counts = {slot: count for slot, count, _ in slot_stats}
        frequencies = [counts.get(slot, 0) for slot in range(_FREQUENCY_SLOTS)]
        self._frequencies = collection_literal(frequencies, "array<long>")
        self._is_small = (
            sum(num_bytes for *_, num_bytes in slot_stats) <= max_broadcast_bytes
        )

    def candidates(
        self, queries_df: DataFrame, q: int, min_threshold: float
    ) -> DataFrame:
        """Pair each query ``name`` with every indexed row (``match``) that may reach its ``floor``.

        ``floor`` is the query's similarity threshold and must be at least ``min_threshold``, which
        in turn must be high enough for q-grams of length ``q``.
        """
        hamming_distance = " + ".join(
            f"bit_count(l.bits_{n} ^ r.bits_{n})" for n in range(_BITMAP_WORDS)
        )
        candidate_filter = f"""least(l.remaining, r.remaining) >= l.overlap * (l.size + r.size)
            AND ({hamming_distance}) <= (1 - l.floor) * (l.size + r.size)"""
        candidates_df = self.meetings(queries_df, q, min_threshold).filter(
            candidate_filter
        )
        return candidates_df.select("lot", *self._block, "l.name", "match").distinct()

    def meetings(
        self, queries_df: DataFrame, q: int, min_threshold: float
    ) -> DataFrame:
        """Join query postings ``l`` to index postings ``r`` on block, q-gram and length band."""
        # Use a fixed partition count: the queries are small in bytes but the join fan-out is high.
        partitioned_df = queries_df.withColumn("lot", xxhash64("name"))
        partitioned_df = partitioned_df.repartition(
            get_parallelism(queries_df.sparkSession), "lot"
        )
        min_band = _size_band(expr("ceil(size * floor / (2 - floor))"))
        max_length_sql = "least(try_divide(2 * size, floor), try_divide(remaining, overlap), 4e9) - size"
        bands = sequence(min_band, greatest(min_band, _size_band(expr(max_length_sql))))
        query_postings_df = self._postings(partitioned_df, q).withColumn(
            "band", explode(bands)
        )

        indexed_df = self._names.withColumns(
            {"match": struct("*"), "floor": lit(min_threshold)}
        )
        index_postings_df = (
            self._postings(indexed_df, q)
            .withColumn("band", _size_band(col("size")))
            .drop("name")
        )
        join_keys = [*self._block, "token", "band"]
        if self._is_small:
            # Broadcasting keeps each name's candidates in its partition, so no pairs are shuffled.
            return query_postings_df.alias("l").join(
                broadcast(index_postings_df).alias("r"), join_keys
            )
        return tiled_join(
            query_postings_df, index_postings_df, join_keys, self._tile_rows
        )

    def _postings(self, names: DataFrame, q: int) -> DataFrame:
        """Explode each name into its prefix filter postings, one for each of its rarest q-grams.

        Any match that reaches ``floor`` shares at least one of them. In total, the two names share
        at least ``overlap`` times their combined length, plus ``q - 1``, q-grams.
        """

        def frequency_sort_key(token: Column) -> Column:
            slot = pmod(token, lit(_FREQUENCY_SLOTS)).cast("int")
            return struct(get(self._frequencies, slot), token.alias("token"))

        bitmap_exprs = (f"""coalesce(aggregate(
                filter(chars, token -> pmod(shiftright(token, 6), {_BITMAP_WORDS}) = {word}),
                0L, (bits, token) -> bits | shiftleft(1L, int(token & 63))
            ), 0) AS bits_{word}""" for word in range(_BITMAP_WORDS))
        sorted_tokens = sort_array(transform(_tokens(q), frequency_sort_key))["token"]
        prefix = F.slice(
            sorted_tokens, 1, expr("int(size * (1 - 2 * overlap / (2 - floor))) + 1")
        )
        overlap_sql = f"{q - 0.5}D * floor - {q - 1} AS overlap"
        return (
            names.withColumn(
                "floor", greatest(col("floor") - _ROUNDING_MARGIN, lit(0.0))
            )
            .withColumn("chars", prevent_inlining(_tokens(1)))
            .selectExpr("*", overlap_sql, "size(chars) AS size", *bitmap_exprs)
            .select("*", posexplode_outer(prefix).alias("at", "token"))
            .selectExpr("* EXCEPT (chars, at)", "size - at AS remaining")
        )


def _tokens(q: int) -> Column:
    """Hash each q-gram of the padded ``name`` together with its occurrence number."""
    padding = lit("\0" * (q - 1))
    ngrams = char_ngrams(concat(padding, "name", padding), q, q)
    return let_bind(
        sort_array(ngrams),
        lambda sorted_ngrams: transform(
            sorted_ngrams,
            lambda ngram, i: xxhash64(ngram, i - array_position(sorted_ngrams, ngram)),
        ),
    )


def _size_band(size: Column) -> Column:
    return floor(_BANDS_PER_DOUBLING * log2(greatest(size, lit(1))))
