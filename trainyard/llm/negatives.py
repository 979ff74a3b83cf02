"""Mine hard negatives for contrastive training using exact search over STR-packed R-trees.

Spark handles the upper levels of the packing: it sorts rows by label, by slab of the first
coordinate and by the second coordinate, then splits them into equal-sized tiles regardless of skew
in labels or vectors. Each tile is packed into an R-tree and materialized. Queries run against the
trees in bands (hash buckets) of bounded size, and only their top-k results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from trainyard.execution import lookup_table, get_parallelism
from trainyard.functions.arrays import pad_right
from trainyard.functions.core import integer_divide
from trainyard.llm.rtree import (
    LEAF_ROWS,
    PackedRTree,
    SearchBatch,
    sort_tile_recursive_order,
)
from trainyard.operators.ordering import with_position

_SEARCHES_PER_BATCH = 4096
_MIN_LEAVES_PER_TILE = 8
# Below this squared norm, every inner product fits in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18
_UNBOUNDED_SCORE = (1 << 63) - 1
_HIT_SCHEMA = "id long, partner_id long, partner_score long, found_id long, score long"


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds differently labelled rows that score almost as high against an anchor as its positives.

    Components are quantized to ``floor(scale * x)``, so scores are exact integers. ``percents``
    bounds a negative's score as a percentage of its positive's: lower-scoring rows are too easy,
    and higher-scoring rows are probably mislabelled. ``tile_values`` limits the number of vector
    components in each tile and each band of queries.
    """

    positives: int = 5
    negatives: int = 10
    percents: tuple[int, int] = (30, 90)
    scale: int = 256
    tile_values: int = 1 << 22
    leaf_rows: int = LEAF_ROWS

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return the top negatives within the score range of each anchor's top positives.

        Reads ``vec_id``, ``embedding`` and ``label``. Returns ``anchor_id``, ``positive_id``,
        ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``, breaking ties by the
        smaller id. Rows with a null, a non-finite component or a squared norm that overflows 64
        bits are excluded. Shorter vectors are zero-padded, and duplicate ids resolve to the minimum
        row. Empty input produces no rows, and neither does a positive whose score is below zero.
        """
        vectors = lookup_table(self._quantised(embeddings, is_anchor))
        index = _TiledIndex(vectors, self.tile_values, self.leaf_rows)
        anchors = index.rows.filter("is_anchor").select("id", "label", "point")
        unbounded_range = (
            f"-{_UNBOUNDED_SCORE} AS lowest",
            f"{_UNBOUNDED_SCORE} AS highest",
        )
        queries = anchors.selectExpr(
            "*", "0L AS partner_id", "0L AS partner_score", *unbounded_range
        )
        positives = index.search(queries, self.positives, same_label=True)

        low, high = (
            f"CAST(score AS decimal(20)) * {percent} / 100" for percent in self.percents
        )
        score_ranges = positives.selectExpr(
            "id",
            "found_id AS partner_id",
            "score AS partner_score",
            f"bigint(ceil({low})) AS lowest",
            f"bigint(floor({high})) AS highest",
        )
        queries = lookup_table(
            score_ranges.filter("lowest <= highest").join(anchors, "id")
        )
        return index.search(queries, self.negatives, same_label=False).selectExpr(
            "id AS anchor_id",
            "partner_id AS positive_id",
            "rank",
            "found_id AS negative_id",
            "partner_score AS positive_score",
            "score AS negative_score",
        )

    def _quantised(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        # Null if any component is null; fails the limit check if any is infinite or NaN.
        squared_norm = f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs({self.scale}D * x) + 1, 2))"
        point = expr(f"transform(embedding, x -> floor({self.scale}D * x)) AS point")
        row = struct(
            expr("bigint(label) AS label"), point, is_anchor.alias("is_anchor")
        )
        return (
            embeddings.dropna(subset=["vec_id", "label"])
            .filter(expr(squared_norm) < _MAX_SQUARED_LENGTH)
            .groupBy(expr("bigint(vec_id) AS id"))
            .agg(F.min(row).alias("row"))
            .select("id", "row.*")
        )


class _TiledIndex:
    """Vectors padded to a common dimension, with one materialized R-tree per tile."""

    def __init__(self, vectors: DataFrame, tile_values: int, leaf_rows: int):
        num_rows, dim = vectors.selectExpr(
            "count(*)", "greatest(max(size(point)), 2)"
        ).first()
        self.rows = vectors.withColumn("point", pad_right("point", dim, 0))
        self._leaf_rows = leaf_rows
        self._max_rows = max(tile_values // dim, 1)
        rows_per_core = (
            num_rows // vectors.sparkSession.sparkContext.defaultParallelism + 1
        )
        rows_per_tile = min(
            max(rows_per_core, _MIN_LEAVES_PER_TILE * leaf_rows), self._max_rows
        )
        self._tiles = max(math.ceil(num_rows / rows_per_tile), 1)

        first_coord = col("point")[0]
        second_coord = col("point")[1]
        slab = integer_divide("position", rows_per_tile * math.isqrt(self._tiles))
        slabs = with_position(self.rows, ["label", first_coord, "id"]).withColumn(
            "slab", slab
        )
        ordered = with_position(
            lookup_table(slabs), ["slab", "label", second_coord, "id"]
        )
        tiles = ordered.withColumn(
            "tile", integer_divide("position", rows_per_tile)
        ).groupBy("tile")
        schema = (
            "tile long, ids binary, labels binary, points binary, point_type string"
        )

        def pack_tile(tile: pa.Table) -> pa.Table:
            return _build_tile_index(leaf_rows, tile)

        self._trees = lookup_table(tiles.applyInArrow(pack_tile, schema))

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` (``found_id``, ``score``, ``rank``) per ``id`` and ``partner_id``."""
        num_bands = queries.count() // self._max_rows + 1
        band = pmod(xxhash64("id", "partner_id"), lit(num_bands))
        tile_queries = queries.withColumn("band", band).withColumn(
            "tile", _explode_range(self._tiles)
        )
        trees = self._trees.withColumn("band", _explode_range(num_bands))
        # Groups are small in bytes but compute-heavy, so set the partition count explicitly.
        num_partitions = min(
            get_parallelism(queries.sparkSession), 4 * num_bands * self._tiles
        )
        left, right = (
            df.repartition(num_partitions, "tile", "band").groupBy("tile", "band")
            for df in (tile_queries, trees)
        )
        search_fn = partial(_search_tile, k, same_label, self._leaf_rows)
        rank_window = Window.partitionBy("id", "partner_id").orderBy(
            desc("score"), "found_id"
        )
        hits = left.cogroup(right).applyInArrow(search_fn, _HIT_SCHEMA)
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}L))")


def _points(table: pa.Table) -> np.ndarray:
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _build_tile_index(leaf_rows: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    labels = tile["label"].to_numpy()
    points = _points(tile)
    order = sort_tile_recursive_order(labels, points, leaf_rows)
    downcast_points = points[order].astype(
        np.min_scalar_type(-int(np.abs(points).max()) - 1)
    )
    columns = {"ids": ids[order], "labels": labels[order], "points": downcast_points}
    serialized = {name: [values.tobytes()] for name, values in columns.items()}
    return pa.table(
        {
            "tile": tile["tile"][:1],
            **serialized,
            "point_type": [downcast_points.dtype.str],
        }
    )


def _search_tile(
    k: int, same_label: bool, leaf_rows: int, visitors: pa.Table, trees: pa.Table
) -> pa.Table:
    def build_hits(
        queries: pa.Table,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> pa.Table:
        keys = queries.select(["id", "partner_id", "partner_score"]).take(query_indices)
        return keys.append_column("found_id", [ids]).append_column("score", [scores])

    hit_tables = [build_hits(visitors, *np.zeros((3, 0), np.int64))]
    for tree_row in trees.to_pylist():
        ids, labels = (
            np.frombuffer(tree_row[name], np.int64) for name in ("ids", "labels")
        )
        points = np.frombuffer(tree_row["points"], tree_row["point_type"]).reshape(
            len(ids), -1
        )
        tree = PackedRTree(ids, labels, points.astype(np.int64), leaf_rows)
        for start in range(0, len(visitors), _SEARCHES_PER_BATCH):
            queries = visitors.slice(start, _SEARCHES_PER_BATCH)
            constraints = (
                queries[name].to_numpy()
                for name in ("id", "label", "lowest", "highest")
            )
            top_k = tree.search(
                SearchBatch(_points(queries), *constraints), k, same_label
            )
            hit_tables.append(build_hits(queries, *top_k.entries()))
    return pa.concat_tables(hit_tables)
