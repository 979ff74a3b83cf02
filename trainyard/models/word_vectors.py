"""Skip-gram word vectors with negative sampling (Mikolov et al., 2013).

The corpus is reduced to word-context co-occurrence counts and the vectors are stored in a
DataFrame, so no single machine holds the vocabulary. Words are partitioned into blocks; the counts
between two blocks form a tile. Each epoch shuffles the vectors to their tiles, sums the per-tile
gradients by word, and updates every vector once. The tiles are not reshuffled. The partitioning
affects only floating-point rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    transform,
    when,
)

from trainyard.batches import from_matrix, iter_row_slices, to_matrix
from trainyard.execution import (
    lookup_table,
    materialize,
    repartition_if_small,
    get_parallelism,
)
from trainyard.functions.arrays import dot
from trainyard.functions.core import prevent_inlining
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.vocabulary import build_vocabulary, encode_words

_RARE_WORD_ID = -1
_PAIRS_PER_TILE = 1_000_000
# Shrink the default chunk size by this factor so that chunks fit in the CPU cache.
_CHUNK_DIVISOR = 32
# Use dense multiplication for words paired with at least this fraction of a tile's other side.
_DENSITY_THRESHOLD = 0.04

# The words of a pair are stored as offsets within their blocks.
_PAIR_DTYPE = np.dtype([("centre", "i4"), ("context", "i4"), ("share", "f8")])
# Gradients are aggregated in stripes of this many words, keyed by the first word ID.
_WORDS_PER_STRIPE = 1024
_STRIPE_SCHEMA = "first_id int, is_context boolean, word_ids binary, slopes binary"

# Negative-to-positive weight ratio, and approximate number of negative words sampled per epoch.
_NOISE_RATIO, _NOISE_WORDS = 5, 1000

_STARTING_LENGTH = 0.1
_FIRST_STEP = 0.3
_MOMENTUM = 0.5


def fit_word_vectors(
    corpus: DataFrame,
    key: str,
    words: Column,
    dimensions: int = 50,
    window: int = 5,
    min_count: int = 5,
    epochs: int = 12,
    words_per_block: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``word``, ``n_occurrences`` and ``vector`` for words seen ``min_count`` or more times.

    Each vector is trained to distinguish vocabulary words within ``window`` positions from negative
    samples. ``words_per_block`` bounds per-task memory, not the vocabulary size.
    """
    model = SkipGram(corpus, key, words, window, min_count, words_per_block, seed)
    roles = model.vocabulary.select(
        "word_id", explode(lit([False, True])).alias("is_context")
    )
    initial_vectors = init_random_vectors(roles, dimensions, seed)
    gradient_fn = partial(model.slopes, dimensions=dimensions)
    with model.resident_tiles():
        trained = optimize_vectors(
            initial_vectors, gradient_fn, epochs if model.size else 0
        ).filter("NOT is_context")
    return model.vocabulary.join(trained, "word_id").select(
        "word", "n_occurrences", "vector"
    )


class SkipGram:
    """Skip-gram training data, with co-occurrences partitioned into tiles.

    ``vocabulary`` has ``size`` words; ``shares`` holds each word's fraction of the total pair weight.
    """

    def __init__(
        self,
        corpus: DataFrame,
        key: str,
        words: Column,
        window: int = 5,
        min_count: int = 5,
        words_per_block: int = 100_000,
        seed: int = DEFAULT_SEED,
    ):
        vocabulary = lookup_table(
            build_vocabulary(corpus, words, min_count=min_count, first_id=0)
        )
        self.vocabulary = vocabulary
        self.size = vocabulary.count()
        self._seed = seed
        encoded = encode_words(
            repartition_if_small(corpus), key, words, vocabulary, _RARE_WORD_ID
        )
        pairs = _symmetrize_pairs(lookup_table(_cooccurrence_weights(encoded, window)))
        num_pairs, total_weight = pairs.agg(
            count("*"), coalesce(F.sum("weight"), lit(1))
        ).first()
        pairs = pairs.withColumn("share", col("weight") / total_weight)
        self._blocks = num_blocks = max(
            math.ceil(self.size / words_per_block),
            math.ceil(math.sqrt(num_pairs / _PAIRS_PER_TILE)),
            math.isqrt(corpus.sparkSession.sparkContext.defaultParallelism),
        )
        self._tiles = _repartition_by_tile(_pack_pairs(pairs, num_blocks), num_blocks)
        self.shares = lookup_table(
            vocabulary.select("word_id")
            .join(
                pairs.groupBy("word_id").agg(F.sum("share").alias("share")),
                "word_id",
                "left",
            )
            .fillna({"share": 0.0})
        )

    @contextmanager
    def resident_tiles(self) -> Iterator[None]:
        """Cache the tiles for the duration of the context, so ``slopes`` shuffles only vectors."""
        try:
            # Unlike a checkpoint, a cache preserves its partitioning once materialized.
            self._tiles.persist().count()
            yield
        finally:
            self._tiles.unpersist()

    def slopes(self, vectors: DataFrame, epoch: int, dimensions: int) -> DataFrame:
        """Compute the gradient (``slope``) of each ``word_id``'s center and context ``vector``."""
        with_shares = vectors.select("word_id", "is_context", "vector").join(
            self.shares, "word_id"
        )
        rng = KeyedRandom(self._seed, f"noise {epoch}", "word_id")
        return _compute_gradients(
            with_shares, self._tiles, self._blocks, rng, dimensions
        )


def init_random_vectors(df: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Add a small random ``vector`` and zero ``velocity`` per ``word_id`` and ``is_context``."""
    rng = KeyedRandom(seed, "starting vector", "word_id", "is_context")
    scale = _STARTING_LENGTH * math.sqrt(12 / dimensions)
    axes = sequence(lit(1), lit(dimensions))
    vector = transform(
        axes, lambda axis: (scale * (rng.uniform(axis) - 0.5)).cast("float")
    )
    return df.withColumns(
        {"vector": vector, "velocity": array_repeat(lit(0.0), dimensions)}
    )


def optimize_vectors(
    vectors: DataFrame, gradient_fn: Callable[[DataFrame, int], DataFrame], epochs: int
) -> DataFrame:
    """Update every vector once per epoch, with a linearly decaying learning rate."""
    vectors = materialize(vectors)
    for epoch in range(epochs):
        # Checkpoints inherit size estimates, which every epoch squares; Parquet resets them.
        persist_fn = materialize if epoch % 4 else lookup_table
        vectors = persist_fn(
            _apply_normalized_gradients(
                vectors, gradient_fn(vectors, epoch), _FIRST_STEP * (1 - epoch / epochs)
            )
        )
    return vectors


def vector_sum(vector: str, dimensions: int, weight: str = "1D") -> Column:
    """Aggregate equal-length arrays into an element-wise sum, weighted by the SQL ``weight``.

    Scalar sums stay in generated code; a vector aggregate would serialize an object per group.
    """
    sums = (f"sum(double({vector}[{axis}]) * ({weight}))" for axis in range(dimensions))
    return expr(f"array({', '.join(sums)})")


def _cooccurrence_weights(encoded: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences of word IDs ``low`` and ``high``, weighting closer positions more."""
    return (
        encoded.selectExpr("word_ids", "posexplode_outer(word_ids) AS (at, one)")
        .selectExpr(
            "one", f"posexplode(slice(word_ids, at + 2, {window})) AS (gap, other)"
        )
        .filter(f"one != {_RARE_WORD_ID} AND other != {_RARE_WORD_ID}")
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(F.sum(window - col("gap")).alias("weight"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand unordered pairs into ``(word_id, context_id, weight)`` rows in both directions."""
    return pairs.selectExpr(
        "*", "explode(sequence(0, int(low != high))) AS turned"
    ).selectExpr(
        "if(turned = 1, high, low) AS word_id",
        "if(turned = 1, low, high) AS context_id",
        "if(low = high, 2, 1) * weight AS weight",
    )


def _tile_id[Ids: (Column, np.ndarray)](
    word_id: Ids, context_id: Ids, num_blocks: int
) -> Ids:
    return word_id % num_blocks * num_blocks + context_id % num_blocks


def _pack_pairs(pairs: DataFrame, num_blocks: int) -> DataFrame:
    """Serialize the pairs into a few binary rows per ``tile``."""

    def serialize_by_tile(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        words, contexts, shares = map(
            np.asarray, pa.Table.from_batches(batches).columns
        )
        records = np.rec.fromarrays(
            [words // num_blocks, contexts // num_blocks, shares], _PAIR_DTYPE
        )
        tiles = _tile_id(words, contexts, num_blocks)
        order = tiles.argsort(kind="stable")
        tiles, starts = np.unique(tiles[order], return_index=True)
        payloads = [
            part.tobytes() for part in np.split(records.take(order), starts)[1:]
        ]
        return pa.record_batch(
            {"tile": tiles, "pairs": pa.array(payloads, pa.binary())}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= _PAIRS_PER_TILE:
                yield serialize_by_tile(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield serialize_by_tile(buffer)

    return pairs.select("word_id", "context_id", "share").mapInArrow(
        pack_partition, "tile int, pairs binary"
    )


def _repartition_by_tile(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.repartitionById(num_blocks**2, "tile")


def _compute_gradients(
    vectors: DataFrame,
    tiles: DataFrame,
    num_blocks: int,
    rng: KeyedRandom,
    dimensions: int,
) -> DataFrame:
    """Compute the log-likelihood gradient (``slope``) over all pairs for each row of ``vectors``."""
    # Weight negative samples by their inverse sampling probability to keep the gradient unbiased.
    sample_prob = least(lit(1.0), _NOISE_WORDS * col("share"))
    weight = when(rng.uniform() < sample_prob, col("share") / sample_prob).otherwise(
        0.0
    )
    word_id = col("word_id")
    other_block = col("other_block")
    center_tile = _tile_id(word_id, other_block, num_blocks)
    context_tile = _tile_id(other_block, word_id, num_blocks)
    tile = when(col("is_context"), context_tile).otherwise(center_tile)
    replicated = (
        vectors.withColumn("other_block", explode(lit(list(range(num_blocks)))))
        .withColumns({"tile": tile, "noise": weight})
        .drop("other_block")
    )
    return (
        _repartition_by_tile(replicated, num_blocks)
        .groupBy("tile")
        .cogroup(tiles.groupBy("tile"))
        .applyInArrow(
            lambda words, pairs: _compute_tile_gradients(words, pairs, num_blocks),
            _STRIPE_SCHEMA,
        )
        .groupBy("first_id", "is_context")
        .applyInArrow(
            _sum_stripe_gradients,
            "word_id int, is_context boolean, slope array<double>",
        )
    )


def _compute_tile_gradients(
    words: pa.Table, packed_pairs: pa.Table, num_blocks: int
) -> pa.Table:
    """Compute one tile's partial gradients from positive pairs and negative samples, in stripes."""
    words = words.sort_by("word_id")
    ids, shares, noise_weights = (
        words[name].to_numpy() for name in ("word_id", "share", "noise")
    )
    is_context = words["is_context"].to_numpy()
    centers = np.flatnonzero(~is_context)
    contexts = np.flatnonzero(is_context)
    pairs = np.frombuffer(
        b"".join(part.as_buffer() for part in packed_pairs["pairs"]), _PAIR_DTYPE
    )
    row_index = np.zeros((2, ids[-1] // num_blocks + 1), np.int32)
    row_index[is_context.astype(int), ids // num_blocks] = np.arange(len(ids))
    left = row_index[0].take(pairs["centre"])
    right = row_index[1].take(pairs["context"])

    vectors = to_matrix(words["vector"])
    gradients = _positive_pair_gradients(vectors, left, right, pairs["share"].copy())
    for sources, targets in ((centers, contexts), (contexts, centers)):
        negatives = targets[noise_weights[targets] > 0]
        for chunk in iter_row_slices(len(sources), _CHUNK_DIVISOR * len(negatives)):
            rows = sources[chunk]
            coeffs = noise_weights[negatives] * _positive_pair_probability(
                vectors[rows] @ vectors[negatives].T
            )
            gradients[rows] -= (
                _NOISE_RATIO * shares[rows, None] * (coeffs @ vectors[negatives])
            )
    stripes = [
        side[start : start + _WORDS_PER_STRIPE]
        for side in (centers, contexts)
        for start in range(0, len(side), _WORDS_PER_STRIPE)
    ]
    first_rows = [rows[0] for rows in stripes]
    payloads = (
        [values[rows].tobytes() for rows in stripes] for values in (ids, gradients)
    )
    names = ["first_id", "is_context", "word_ids", "slopes"]
    return pa.table([ids[first_rows], is_context[first_rows], *payloads], names=names)


def _sum_stripe_gradients(parts: pa.Table) -> pa.Table:
    """Sum a stripe's partial gradients across tiles, returning one ``slope`` per word."""
    ids = np.frombuffer(parts["word_ids"][0].as_py(), np.int32)
    total = sum(np.frombuffer(part.as_py()) for part in parts["slopes"]).reshape(
        len(ids), -1
    )
    is_context = pa.repeat(parts["is_context"][0], len(ids))
    return pa.table(
        {"word_id": ids, "is_context": is_context, "slope": from_matrix(total)}
    )


def _positive_pair_gradients(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute gradients for both sides of the distinct row pairs ``(left, right)``.

    Most pairs contain a frequent word. These use dense multiplication, which is cheaper than
    gathering each paired vector individually.
    """
    gradients = np.zeros_like(vectors)
    for _ in range(2):
        is_frequent = np.bincount(left) >= _DENSITY_THRESHOLD * np.count_nonzero(
            np.bincount(right)
        )
        is_dense = is_frequent.take(left)
        gradients += _dense_pair_gradients(
            vectors, left[is_dense], right[is_dense], shares[is_dense]
        )
        left, right, shares = right[~is_dense], left[~is_dense], shares[~is_dense]
    return (
        gradients
        + _sparse_pair_gradients(vectors, left, right, shares)
        + _sparse_pair_gradients(vectors, right, left, shares)
    )


def _dense_pair_gradients(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute gradients for both sides of distinct pairs from a dense source-by-target product."""
    order = sources.astype(np.min_scalar_type(len(vectors))).argsort(kind="stable")
    is_row = np.bincount(sources) > 0
    is_column = np.bincount(targets) > 0
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    flat_indices = (is_row.cumsum() - 1).take(sources) * len(columns) + (
        is_column.cumsum() - 1
    ).take(targets)
    sources = sources.take(order)
    flat_indices = flat_indices.take(order)
    shares = shares.take(order)
    gradients = np.zeros_like(vectors)
    target_vectors = vectors[columns]
    target_gradients = np.zeros_like(target_vectors)
    for chunk in iter_row_slices(len(rows), 2 * len(columns)):
        chunk_rows = rows[chunk]
        pair_slice = slice(
            *sources.searchsorted(
                np.array([chunk_rows[0], chunk_rows[-1] + 1], sources.dtype)
            )
        )
        matrix = vectors[chunk_rows] @ target_vectors.T
        indices = flat_indices[pair_slice] - chunk.start * len(columns)
        coeffs = shares[pair_slice] * (
            1 - _positive_pair_probability(matrix.take(indices))
        )
        matrix.fill(0)
        matrix.put(indices, coeffs)
        gradients[chunk_rows] = matrix @ target_vectors
        target_gradients += matrix.T @ vectors[chunk_rows]
    gradients[columns] += target_gradients
    return gradients


def _sparse_pair_gradients(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute gradients for only the source side of the row pairs ``(sources, targets)``.

    Rows with the same number of pairs are batched into two matrix products, so each target vector
    is gathered only once.
    """
    order = sources.astype(np.min_scalar_type(len(vectors))).argsort(kind="stable")
    targets = targets[order]
    shares = shares[order]
    counts = np.bincount(sources, minlength=len(vectors))
    starts = counts.cumsum() - counts
    rows_by_count = counts.argsort()
    gradients = np.zeros_like(vectors)
    degrees, bucket_starts = np.unique(counts[rows_by_count], return_index=True)
    for degree, bucket in zip(degrees, np.split(rows_by_count, bucket_starts[1:])):
        for chunk in iter_row_slices(
            len(bucket), _CHUNK_DIVISOR * degree * vectors.shape[1]
        ):
            rows = bucket[chunk]
            indices = starts[rows, None] + np.arange(degree)
            target_vectors = vectors.take(targets[indices], axis=0)
            coeffs = shares[indices] * (
                1
                - _positive_pair_probability(
                    (target_vectors @ vectors[rows, :, None])[..., 0]
                )
            )
            gradients[rows] = (coeffs[:, None] @ target_vectors)[:, 0]
    return gradients


def _positive_pair_probability(scores: np.ndarray) -> np.ndarray:
    """Return the predicted probability that a pair is from the corpus, not a negative sample."""
    return (1 + np.tanh((scores - math.log(_NOISE_RATIO)) / 2)) / 2


def _apply_normalized_gradients(
    vectors: DataFrame, gradients: DataFrame, learning_rate: float
) -> DataFrame:
    """Apply a momentum step with unit-norm gradients, so rare words learn as fast as common ones."""
    norm = coalesce(nullif(sqrt(dot("slope", "slope")), lit(0.0)), lit(1.0))
    velocity = (
        f"zip_with(velocity, slope, (v, s) -> {_MOMENTUM}D * v + s / slope_length)"
    )
    vector = f"zip_with(vector, velocity, (x, v) -> float(x + {learning_rate}D * v))"
    return (
        vectors.join(gradients.hint("merge"), ["word_id", "is_context"])
        .withColumn("slope_length", prevent_inlining(norm))
        .withColumn("velocity", expr(velocity))
        .withColumn("vector", expr(vector))
        .select(vectors.columns)
    )
