"""Near-duplicate detection for embeddings, using locality-sensitive hashing on the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from trainyard.batches import iter_row_slices, to_matrix
from trainyard.execution import lookup_table, repartition_if_small
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.llm.components import (
    connect_lists,
    build_shared_postings,
    with_component_id,
)
from trainyard.llm.grouping import Records, with_group_minima

_TILE_ROWS = 2048
_IS_VALID_EMBEDDING_SQL = """coalesce(exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)"""


def _build_e8_minimal_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# The 240 minimal vectors of E8: the offsets from a Voronoi cell to the cells sharing a face with it.
E8_NEIGHBOURS = _build_e8_minimal_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst_dim = np.abs(points - nearest)[odd_rows].argmax(axis=1)
    nearest[odd_rows, worst_dim] += np.where(
        points[odd_rows, worst_dim] >= nearest[odd_rows, worst_dim], 1, -1
    )
    return nearest


@dataclass(frozen=True)
class LatticeDeduplicator:
    """Clusters vectors whose cosine similarity is at least ``threshold``, using multi-probe LSH.

    Each of the ``tables`` hash tables randomly projects a unit vector to ``blocks`` blocks of eight
    coordinates and indexes it by their nearest lattice points. Each vector also probes the
    ``probes`` nearest neighbouring cells. An extra block makes random collisions about 250 times
    rarer, but requires twice as many tables.
    """

    threshold: float = 0.95
    tables: int = 16
    blocks: int = 3
    probes: int = 3
    seed: int = DEFAULT_SEED

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (its minimum id) and ``kept``.

        An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value,
        matches nothing. Vectors of different dimensions never match. Identical vectors are hashed
        once. Edges are counted exactly within each component, tile by tile, without being
        materialized. Empty input returns an empty result.
        """
        rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
            "bigint(vec_id) AS id", "embedding"
        )
        valid_rows = rows.filter(_IS_VALID_EMBEDDING_SQL)
        digests = valid_rows.selectExpr(
            "id", "struct(xxhash64(embedding), xxhash64(1, embedding)) AS digest"
        )
        canonical_ids = with_group_minima(digests.distinct(), "digest", first=col("id"))
        canonical_ids = lookup_table(canonical_ids.select("id", "first"))
        copy_counts = canonical_ids.groupBy("first").count().toDF("id", "copies")
        vectors = lookup_table(
            valid_rows.join(copy_counts, "id").dropDuplicates(["id"])
        )

        expected_postings = vectors.count() * self.tables * (1 + self.probes)
        postings = build_shared_postings(
            repartition_if_small(vectors), self._postings, expected_postings
        )
        roots = connect_lists(postings, partial(self._verify, vectors))
        clustered = with_component_id(canonical_ids, roots, "first").join(
            self._degrees(vectors, roots), "first"
        )
        return (
            rows.join(clustered, "id", "left")
            .selectExpr(
                "id AS vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, id) AS component_id",
            )
            .withColumn("kept", col("vec_id") == col("component_id"))
        )

    def _cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the hash key of each vector's own cell, followed by its probe keys."""
        rng = np.random.default_rng([self.seed, table_index, unit_vectors.shape[1]])
        # At this scale, vectors at the threshold share a lattice point in about half of the blocks.
        scale = 0.15 / np.sqrt(max(2 - 2 * self.threshold, 1e-6))
        projection = rng.normal(0, scale, (unit_vectors.shape[1], 8 * self.blocks))
        points = (
            unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
        ).reshape(-1, 8)
        multipliers = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        centres = nearest_e8(points)
        base_keys = (2 * centres).astype(np.int64).reshape(
            len(unit_vectors), -1
        ) @ multipliers.ravel()
        # Keys are linear in the lattice point, so a neighbour's key differs by a constant offset.
        key_offsets = (multipliers @ (2 * E8_NEIGHBOURS).astype(np.int64).T).ravel()
        probe_scores = ((points - centres) @ E8_NEIGHBOURS.T).reshape(
            len(unit_vectors), -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            nearest_face = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(unit_vectors)), nearest_face] = -np.inf
            keys.append(base_keys + key_offsets[nearest_face])
        return np.stack(keys, axis=1)

    def _postings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch in _split_by_dimension(batches):
            unit_vectors, ids = (
                _normalize_vectors(batch["embedding"]),
                batch["id"].to_numpy(),
            )
            for rows in iter_row_slices(
                len(unit_vectors), len(E8_NEIGHBOURS) * self.blocks
            ):
                keys = np.hstack(
                    [
                        self._cells(unit_vectors[rows], table)
                        for table in range(self.tables)
                    ]
                )
                # A probe is paired with the vectors indexed in a cell, but not with other probes.
                is_probe = np.arange(keys.size) % (1 + self.probes) > 0
                yield {
                    "key": keys.ravel(),
                    "id": np.repeat(ids[rows], keys.shape[1]),
                    "weight": is_probe,
                    "capacity": ~is_probe,
                }

    def _verify(self, vectors: DataFrame, pairs: DataFrame) -> DataFrame:
        def filter_similar_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_by_dimension(batches):
                cosines = (
                    _normalize_vectors(batch["embedding"])
                    * _normalize_vectors(batch["other"])
                ).sum(axis=1)
                yield batch.select(["a", "b"]).filter(cosines >= self.threshold)

        return (
            pairs.join(vectors.selectExpr("id AS b", "embedding AS other"), "b")
            .join(vectors.selectExpr("id AS a", "embedding"), "a")
            .filter("size(embedding) = size(other)")
            .mapInArrow(filter_similar_pairs, "a long, b long")
        )

    def _degrees(self, vectors: DataFrame, roots: DataFrame) -> DataFrame:
        """Count the other rows matching each distinct vector, keyed by its ``first`` id."""

        def count_matches(tile: pa.Table) -> pa.Table:
            queries = tile.filter(tile["asks"])
            candidates = tile.filter(pc.invert(tile["asks"]))
            match_counts = np.zeros(len(queries), np.int64)
            if len(queries) and len(candidates):
                is_match = (
                    _normalize_vectors(queries["embedding"])
                    @ _normalize_vectors(candidates["embedding"]).T
                    >= self.threshold
                )
                is_match &= (
                    queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()
                )
                match_counts = is_match @ candidates["copies"].to_numpy()
            return pa.table({"first": queries["id"], "reached": match_counts})

        grid_sizes = roots.groupBy(col("root").alias("component_id")).agg(
            ceil((count("*") + 1) / _TILE_ROWS).alias("sides")
        )
        tiles = (
            with_component_id(vectors, roots)
            .join(grid_sizes, "component_id")
            .withColumn("own", expr("pmod(xxhash64(id), sides)"))
            .withColumn("other", expr("explode(sequence(0, sides - 1))"))
            .withColumn("asks", expr("explode(array(true, false))"))
            .withColumn(
                "tile", expr("if(asks, own * sides + other, other * sides + own)")
            )
            .select("component_id", "tile", "asks", "id", "embedding", "copies")
        )
        near_counts = tiles.groupBy("component_id", "tile").applyInArrow(
            count_matches, "first long, reached long"
        )
        exact_counts = vectors.selectExpr("id AS first", "copies - 1 AS reached")
        return (
            near_counts.unionByName(exact_counts)
            .groupBy("first")
            .agg(F.sum("reached").alias("n_links"))
        )


def _split_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
