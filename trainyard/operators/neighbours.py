"""Nearest-neighbour joins between tables with the columns ``id`` and ``vector``.

Results have ``id``, ``place`` (1-based rank), ``neighbor_id`` and ``distance``. Ties are broken by
the lower id.

Large tables are joined by Voronoi partitioning (Lu et al., 2012). Each corpus vector is assigned to
the cell of its nearest centroid. A bounded sample gives an upper bound on each query's k-th
neighbour distance, and the query searches only the cells that intersect that radius. The result is
exact. Pruning depends on the data: without cluster structure no cell can be pruned, and then only
the approximate graph of ``neighbour_descent`` avoids quadratic work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from trainyard.batches import to_matrix
from trainyard.execution import repartition_if_small, get_parallelism
from trainyard.functions.arrays import euclidean_distance, l1_distance
from trainyard.functions.core import collection_literal
from trainyard.operators.cells import VoronoiIndex
from trainyard.operators.distances import (
    find_k_nearest,
    to_euclidean_space,
    to_squared_radius,
)
from trainyard.operators.selection import sample_rows

_MAX_SAMPLE_VALUES = 1 << 23
_MAX_GROUP_VALUES = 1 << 22
_MAX_CELLS = 4096
_MIN_BAND_ROWS = 256

# Sample and cell sizes, as multiples of the square root of the corpus size. An exact search visits
# more cells than an approximate one, so it uses larger cells to limit query replication.
_SAMPLE_FACTOR = 32
_EXACT_CELL_FACTOR = 16
_APPROXIMATE_CELL_FACTOR = 4


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: str = "euclidean",
    max_broadcast_queries: int = 4096,
    recall: float | None = None,
) -> DataFrame:
    """Return the ``k`` nearest corpus vectors of each query, by 'euclidean' or 'cosine' distance.

    Small query sets are broadcast to avoid shuffling the corpus. Larger ones are joined by Voronoi
    cell. That join is exact unless ``recall`` is given, in which case each query searches only as
    many cells as are needed to reach that recall on a held-out sample.
    """
    queries = queries.select("id", "vector")
    corpus = corpus.select("id", "vector")
    collected_queries = queries.limit(max_broadcast_queries + 1).toArrow()
    if collected_queries.num_rows <= max_broadcast_queries:
        return _best(
            _scan_corpus(
                collected_queries, corpus, k, metric, _hit_schema(queries, corpus)
            ),
            k,
        )
    return _best(_search_cells(queries, corpus, k, metric, recall), k)


def build_neighbour_graph(vectors: DataFrame, k: int) -> DataFrame:
    """Build the exact ``k``-nearest-neighbour graph by Euclidean distance, without self-loops."""
    vectors = vectors.select("id", "vector")
    hits = _search_cells(vectors, vectors, k + 1, "euclidean", recall=None)
    return _best(hits.filter("id != neighbor_id"), k)


def with_pair_distances(
    pairs: DataFrame, vectors: DataFrame, metric: str = "l1"
) -> DataFrame:
    """Add the 'l1' or 'euclidean' ``distance`` from ``left_id`` to ``right_id``, if both exist."""
    distance_fn = {"l1": l1_distance, "euclidean": euclidean_distance}[metric]
    joined = pairs
    for side in ("left", "right"):
        side_vectors = vectors.selectExpr(
            f"id AS {side}_id", f"CAST(vector AS array<double>) AS _{side}"
        )
        joined = joined.join(side_vectors, f"{side}_id", "left")
    return joined.select(
        *pairs.columns, distance_fn("_left", "_right").alias("distance")
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    return hits.select("id", rank.alias("place"), "neighbor_id", "distance").filter(
        f"place <= {k}"
    )


def _hit_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    schema = StructType().add("id", queries.schema["id"].dataType)
    return schema.add("neighbor_id", corpus.schema["id"].dataType).add(
        "distance", "double"
    )


def _search_partition(
    queries: pa.Table, corpus: pa.Table, k: int, metric: str, reach: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Return query row indices and the top ``k`` hits within ``reach`` in one corpus partition."""
    id_fields = corpus.select(["id"]).flatten()
    sort_keys = [(name, "ascending") for name in id_fields.column_names]
    corpus = corpus.take(pc.sort_indices(id_fields, sort_keys))
    rows, columns, distances = find_k_nearest(
        to_matrix(queries["vector"]), to_matrix(corpus["vector"]), k, metric, reach
    )
    hit_columns = [queries["id"].take(rows), corpus["id"].take(columns), distances]
    return rows, pa.table(hit_columns, names=["id", "neighbor_id", "distance"])


def _scan_corpus(
    queries: pa.Table, corpus: DataFrame, k: int, metric: str, schema: StructType
) -> DataFrame:
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prune with the task's k-th best distances so far, so that later batches emit few hits.
        best_distances = np.full((len(broadcast_queries.value), 2 * k), np.inf)
        for batch in batches:
            squared_radii = to_squared_radius(best_distances[:, k - 1], metric)
            rows, hits = _search_partition(
                broadcast_queries.value, pa.table(batch), k, metric, squared_radii
            )
            best_distances[
                rows, k + np.arange(len(rows)) - np.searchsorted(rows, rows)
            ] = hits["distance"]
            best_distances.sort(axis=1)
            yield from hits.to_batches()

    return corpus.mapInArrow(scan_partition, schema)


def _count_and_sample(vectors: DataFrame, metric: str) -> tuple[int, np.ndarray]:
    """Return the row count and a deterministic random sample of bounded size."""
    is_packed = dict(vectors.dtypes)["vector"] == "binary"
    length_expr = "length(vector) div 4" if is_packed else "size(vector)"
    count, width = vectors.selectExpr("count(*)", f"max({length_expr})").first()
    sample_size = min(_SAMPLE_FACTOR * math.isqrt(count), (count + 1) // 2)
    sample = sample_rows(
        vectors, "id", min(sample_size, _MAX_SAMPLE_VALUES // (width or 1)), count
    )
    return count, to_euclidean_space(
        to_matrix(sample.select("vector").toArrow()["vector"]), metric
    )


def _search_cells(
    queries: DataFrame, corpus: DataFrame, k: int, metric: str, recall: float | None
) -> DataFrame:
    spark = corpus.sparkSession
    schema = _hit_schema(queries, corpus)
    corpus_size, corpus_sample = _count_and_sample(corpus, metric)
    query_count, query_sample = (
        (corpus_size, corpus_sample)
        if queries is corpus
        else _count_and_sample(queries, metric)
    )
    if not corpus_size or not query_count:
        return spark.createDataFrame([], schema)

    if len(np.unique(corpus_sample, axis=0)) < len(corpus_sample):
        # Among duplicate vectors, only the k with the lowest ids can appear in any result.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        corpus = (
            corpus.withColumn("copy_no", duplicate_rank)
            .filter(f"copy_no <= {k}")
            .drop("copy_no")
        )

    cell_factor = _EXACT_CELL_FACTOR if recall is None else _APPROXIMATE_CELL_FACTOR
    index = VoronoiIndex.fit(
        corpus_sample, min(math.ceil(math.sqrt(corpus_size) / cell_factor), _MAX_CELLS)
    )
    if recall is not None:
        # Scale k down to the number of true neighbours expected in half of the sample.
        index = index.tuned(recall, max(k * len(corpus_sample) // (2 * corpus_size), 3))

    # Salt skewed cells to bound the group size: corpus rows into shards, and queries into bands.
    group_rows = _MAX_GROUP_VALUES // corpus_sample.shape[1]
    queries_per_cell = query_count * index.visit_shares(query_sample, k)
    band_rows = min(
        group_rows,
        queries_per_cell.sum() / (2 * get_parallelism(spark)) + _MIN_BAND_ROWS,
    )
    salt_counts = {
        "shard": corpus_size * index.member_shares() // group_rows + 1,
        "band": queries_per_cell // band_rows + 1,
    }

    def search_group(cell_queries: pa.Table, cell_corpus: pa.Table) -> pa.Table:
        return _search_partition(
            cell_queries, cell_corpus, k, metric, cell_queries["reach"].to_numpy()
        )[1]

    # Broadcast values pickle their class by name, so broadcast the fields instead of the object.
    broadcast_index = spark.sparkContext.broadcast(vars(index))
    query_groups = _group_by_salted_cell(
        _assign_query_cells(queries, broadcast_index, k, metric), "band", salt_counts
    )
    corpus_groups = _group_by_salted_cell(
        _assign_corpus_cells(corpus, broadcast_index, metric), "shard", salt_counts
    )
    return query_groups.cogroup(corpus_groups).applyInArrow(search_group, schema)


def _assign_corpus_cells(corpus: DataFrame, cells: Broadcast, metric: str) -> DataFrame:
    """Add the Voronoi ``cell`` that contains each corpus vector."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_euclidean_space(to_matrix(batch["vector"]), metric)
            yield batch.append_column(
                "cell", pa.array(VoronoiIndex(**cells.value).homes(points))
            )

    return corpus.mapInArrow(assign_cells, f"{corpus.schema.toDDL()}, cell int")


def _assign_query_cells(
    queries: DataFrame, cells: Broadcast, k: int, metric: str
) -> DataFrame:
    """Replicate each query per ``cell`` to search, with its squared search radius as ``reach``."""

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_euclidean_space(to_matrix(batch["vector"]), metric)
            for rows, cell_ids, squared_radii in VoronoiIndex(**cells.value).visits(
                points, k
            ):
                replicas = batch.take(rows).append_column("cell", pa.array(cell_ids))
                yield replicas.append_column("reach", pa.array(squared_radii))

    return repartition_if_small(queries).mapInArrow(
        route_to_cells, f"{queries.schema.toDDL()}, cell int, reach double"
    )


def _group_by_salted_cell(
    df: DataFrame, hashed_column: str, salt_counts: dict[str, np.ndarray]
) -> GroupedData:
    """Group by cell and salts, hashing rows on ``hashed_column`` and replicating on the other salt."""
    for salt_column, counts_per_cell in salt_counts.items():
        num_salts = get(
            collection_literal(counts_per_cell.astype(int).tolist(), "array<long>"),
            "cell",
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        df = df.withColumn(
            salt_column,
            (
                pmod(xxhash64("id"), num_salts)
                if salt_column == hashed_column
                else all_salts
            ),
        )
    return df.repartition(
        get_parallelism(df.sparkSession), "cell", *salt_counts
    ).groupBy("cell", *salt_counts)
