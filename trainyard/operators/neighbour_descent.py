"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. Each neighbour list is
initialized from two random groups. Every round compares a vector's forward and reverse neighbours
pairwise, and each of them keeps its nearest candidates so far. The per-vector cost of a round is
independent of the table size, and the data does not need any cluster structure.

Vectors are hash-partitioned into blocks by id. A round shuffles messages between blocks three times:

1. each block receives its reverse edges, and sends each vector once to every block that needs it;
2. it runs a local join on each neighbourhood, and sends candidate edges to their source's block;
3. it merges the candidates into its neighbour lists, which are materialized in shared storage.

With many blocks, such a round shuffles a copy of a vector for nearly every edge. Large tables
therefore start with cheaper rounds that assign each vector to the cells of a few nearby random
centroids and compare vectors within each cell. NN-descent then finds the remaining neighbours.

Recall is measured after every round against a random sample of probe vectors, whose exact
neighbours are computed in one scan. Iteration stops at the target recall. If progress slows before
that, the neighbour lists are widened.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trainyard.batches import release_memory, iter_row_slices, to_matrix
from trainyard.execution import lookup_table, get_parallelism
from trainyard.functions.draws import DEFAULT_SEED
from trainyard.operators.distances import (
    find_k_nearest,
    kth_smallest,
    squared_distances,
)
from trainyard.operators.local_join import (
    EDGE_DTYPE,
    make_edges,
    hash_ids,
    local_join,
    keep_nearest_edges,
    places,
)
from trainyard.operators.neighbours import find_nearest_neighbours
from trainyard.operators.selection import sample_rows

logger = logging.getLogger(__name__)

# A message holds records of one kind for one block. Counter messages carry only a count.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.string(),
        "count": pa.int64(),
        "records": pa.binary(),
    }
)
_MESSAGE_SCHEMA = "block int, kind string, count long, records binary"
_GRAPH_SCHEMA = "id long, place int, neighbor_id long, distance double"

_MIN_BLOCKS = 8
_MAX_BLOCK_ROWS = 3072
_BLOCK_BYTES = 96 << 20
# Fractions of edges updated per round below which the descent counts as slowing or stalled.
_SLOWING, _STALLED = 0.2, 0.01
# About two standard errors of the measured recall.
_RECALL_MARGIN = 0.01
# Limits on the number of cells that a vector visits per round, and across all rounds.
_MIN_VISITS = 4
_MAX_VISITS = 24
_TOTAL_VISITS = 192
_MAX_CELLS, _MAX_CENTRE_VALUES = 1 << 14, 1 << 22


class RoundStats(NamedTuple):
    """Statistics after a round: breadth, measured recall and cumulative comparisons per vector."""

    breadth: int
    recall: float
    comparisons: float


class KnnGraph(NamedTuple):
    """Edges (``id``, ``place``, ``neighbor_id``, exact ``distance``) and per-round statistics."""

    edges: DataFrame
    history: list[RoundStats]


@dataclass(frozen=True)
class NeighbourDescent:
    """Find each vector's ``k`` nearest neighbours by Euclidean distance, to a target ``recall``.

    The local join uses each vector's ``breadth`` nearest neighbours, growing to ``max_breadth`` if
    needed to reach the recall, which is measured on ``probes`` vectors. ``group_rows`` is the size
    of the initial groups and the average size of a cell. Cells are used for tables of more than
    ``cells_from`` vectors.
    """

    k: int
    recall: float = 0.9
    breadth: int = 56
    max_breadth: int = 128
    group_rows: int = 2048
    probes: int = 256
    seed: int = DEFAULT_SEED
    cells_from: int = _MIN_BLOCKS * _MAX_BLOCK_ROWS

    def graph(self, vectors: DataFrame) -> KnnGraph:
        """Build the graph from rows with a unique integer ``id`` and a finite, fixed-length ``vector``.

        The result is independent of the input partitioning and the cluster size.
        """
        vectors = vectors.selectExpr("bigint(id) AS id", "vector")
        count, width = vectors.selectExpr("count(*)", "max(size(vector))").first()
        if count < 2:
            return KnnGraph(vectors.sparkSession.createDataFrame([], _GRAPH_SCHEMA), [])
        num_groups = math.ceil(
            count / max(self.group_rows, 8 * max(self.k, self.breadth))
        )
        steps = self._steps(vectors, count, width, is_exact=num_groups == 1)
        use_cells = count > self.cells_from
        visit_history = []
        if use_cells:
            steps = replace(steps, breadth=min(self.k, self.breadth))
        points = lookup_table(vectors.mapInArrow(steps.store, _MESSAGE_SCHEMA))
        grouped = points.mapInArrow(
            lambda batches: steps.deal(batches, num_groups), _MESSAGE_SCHEMA
        )
        candidates = _apply_per_block(grouped, steps.compare_group, 2 * num_groups)

        history = []
        target_recall = min(self.recall + _RECALL_MARGIN, 1)
        while True:
            merged = lookup_table(
                _apply_per_block(candidates, steps.merge, steps.blocks)
            )
            neighbour_lists = merged.filter("kind = 'list'")
            counters = dict(merged.groupBy("kind").sum("count").collect())
            recall = (
                counters["right"] / counters["probed"] if counters["probed"] else 1.0
            )
            previous = history[-1] if history else RoundStats(steps.breadth, 0.0, 0.0)
            comparisons = previous.comparisons + counters["compared"] / count
            history.append(RoundStats(steps.breadth, recall, comparisons))
            logger.info("neighbour descent: %s", history[-1])
            recall_gap = target_recall - recall
            update_rate = counters["fresh"] / counters["list"]
            if recall_gap <= 0:
                break
            if use_cells and (
                num_visits := _estimate_next_visits(
                    history, visit_history, target_recall
                )
            ):
                visit_history.append(num_visits)
                salt = self.seed + 2 + len(visit_history)
                cells = num_visits * num_groups
                centroids = _sample_centroids(
                    vectors, count, min(cells, _MAX_CENTRE_VALUES // width), salt
                )
                cell_candidates = _find_cell_candidates(
                    points,
                    neighbour_lists,
                    steps,
                    centroids,
                    num_visits,
                    2 * count // num_groups,
                    salt,
                )
                candidates = neighbour_lists.union(cell_candidates)
                continue
            all_edges = neighbour_lists.union(
                neighbour_lists.mapInArrow(steps.announce, _MESSAGE_SCHEMA)
            )
            is_plateauing = (
                update_rate < _SLOWING and recall - previous.recall < 2 * recall_gap
            )
            if use_cells:
                use_cells, steps = False, replace(
                    steps, breadth=self.breadth, all_fresh=True
                )
            elif is_plateauing and steps.breadth < self.max_breadth:
                new_breadth = min(math.ceil(1.5 * steps.breadth), self.max_breadth)
                steps = replace(steps, breadth=new_breadth, all_fresh=True)
            elif update_rate < _STALLED:
                logger.warning(
                    "neighbour descent ends at a recall of only %.3f", recall
                )
                break
            neighbourhoods = _apply_per_block(
                points.union(all_edges), steps.introduce, steps.blocks
            )
            candidates = neighbour_lists.union(
                _apply_per_block(neighbourhoods, steps.compare_neighbours, steps.blocks)
            )
            steps = replace(steps, all_fresh=False)
        return KnnGraph(
            neighbour_lists.mapInArrow(steps.unpack, _GRAPH_SCHEMA), history
        )

    def _steps(
        self, vectors: DataFrame, count: int, width: int, is_exact: bool
    ) -> _BlockProcessor:
        precision = "f4" if dict(vectors.dtypes)["vector"] == "array<float>" else "f8"
        point_dtype = np.dtype(
            [("id", "i8"), ("reach", "f8"), ("vector", precision, (width,))]
        )
        rows_per_block = min(
            _BLOCK_BYTES // (2 * self.breadth * point_dtype.itemsize) + 1,
            _MAX_BLOCK_ROWS,
        )
        ground_truth = []
        if not is_exact:
            probes = sample_rows(vectors, "id", self.probes, count, self.seed)
            exact_neighbours = find_nearest_neighbours(probes, vectors, self.k + 1)
            ground_truth = sorted(
                exact_neighbours.groupBy("id").agg(F.max("distance")).collect()
            )
        ground_truth = np.array(
            list(map(tuple, ground_truth)), [("id", "i8"), ("reach", "f8")]
        )
        blocks = max(math.ceil(count / rows_per_block), _MIN_BLOCKS)
        return _BlockProcessor(
            self.k, self.breadth, blocks, point_dtype, ground_truth, self.seed
        )


@dataclass(frozen=True)
class _BlockProcessor:
    """Executor-side message processing. ``truth`` holds the exact k-th distance of each probe."""

    k: int
    breadth: int
    blocks: int
    point: np.dtype
    truth: np.ndarray
    seed: int
    all_fresh: bool = False

    @property
    def list_length(self) -> int:
        return max(self.k, self.breadth)

    def home(self, ids: np.ndarray) -> np.ndarray:
        return hash_ids(ids, self.seed) % self.blocks

    def store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.zeros(len(batch), self.point)
            points["id"], points["vector"] = batch["id"], to_matrix(batch["vector"])
            yield from _pack_messages(
                "point", points, self.home(points["id"])
            ).to_batches()

    def deal(
        self, batches: Iterator[pa.RecordBatch], num_groups: int
    ) -> Iterator[pa.RecordBatch]:
        """Assign each vector to groups by two independent hashes, so that all groups are connected."""
        for batch in batches:
            points = _unpack_messages(batch, "point", self.point)
            for hash_index in range(min(num_groups, 2)):
                group_ids = (
                    hash_index * num_groups
                    + hash_ids(points["id"], self.seed + 1 + hash_index) % num_groups
                )
                yield from _pack_messages("point", points, group_ids).to_batches()

    def compare_group(self, messages: pa.Table) -> pa.Table:
        points = self._points(messages)
        ids = points["id"]
        vectors = points["vector"].astype(np.float64)
        rows, columns, distances = find_k_nearest(
            vectors, vectors, self.list_length + 1
        )
        edges = make_edges(ids[rows], ids[columns], distances)[rows != columns]
        return self._offers(edges, math.comb(len(ids), 2), self.home(ids[:1])[0])

    def compare_visitors(self, messages: pa.Table) -> pa.Table:
        """Emit candidate edges within a cell that are shorter than their source's search radius."""
        points = self._points(messages)
        vectors = points["vector"].astype(np.float64)
        query_rows = np.flatnonzero(points["reach"])
        ids = points["id"]
        radii = points["reach"][query_rows]
        rows, columns, distances = find_k_nearest(
            vectors[query_rows], vectors, self.list_length + 1, reach=np.square(radii)
        )
        edges = make_edges(ids[query_rows[rows]], ids[columns], distances)
        edges = edges[(query_rows[rows] != columns) & (distances < radii[rows])]
        return self._offers(edges, math.comb(len(ids), 2), self.home(ids[:1])[0])

    def reaching(self, messages: pa.Table) -> np.ndarray:
        """Return the block's vectors with ``reach``, the search radius for new neighbours."""
        points = self._points(messages)
        edges = _unpack_messages(messages, "list", EDGE_DTYPE)
        points["reach"] = np.inf
        farthest = edges[places(edges["source"]) == self.list_length - 1]
        points["reach"][points["id"].searchsorted(farthest["source"])] = farthest[
            "distance"
        ]
        return points

    def announce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send reverse edges to the blocks that own the listed neighbours."""
        for edges in _iter_neighbour_lists(batches):
            reverse_edges = edges[places(edges["source"]) < self.breadth]
            reverse_edges["source"], reverse_edges["target"] = (
                reverse_edges["target"].copy(),
                reverse_edges["source"].copy(),
            )
            # Cap the reverse edges that a hub vector receives from each block.
            reverse_edges = keep_nearest_edges(
                reverse_edges, 4 * self.breadth // self.blocks + 2
            )
            yield from _pack_messages(
                "listed by", reverse_edges, self.home(reverse_edges["source"])
            ).to_batches()

    def introduce(self, messages: pa.Table) -> pa.Table:
        """Keep each vector's edges in its own block, and copy the vector to its neighbours' blocks."""
        points = self.reaching(messages)
        edges = _unpack_messages(messages, "list", EDGE_DTYPE)
        forward_edges = edges[places(edges["source"]) < self.breadth]
        links = np.concatenate(
            [forward_edges, _unpack_messages(messages, "listed by", EDGE_DTYPE)]
        )
        links["fresh"] |= self.all_fresh
        destination_blocks = self.home(np.stack([links["source"], links["target"]]))
        routing_keys = destination_blocks * len(points) + points["id"].searchsorted(
            links["source"]
        )
        blocks, rows = np.divmod(np.unique(routing_keys), max(len(points), 1))
        links = keep_nearest_edges(links, 2 * self.breadth)
        point_messages = _pack_messages("point", points.take(rows), blocks)
        return pa.concat_tables(
            [point_messages, _pack_messages("link", links, self.home(links["source"]))]
        )

    def compare_neighbours(self, messages: pa.Table) -> pa.Table:
        points = self._points(messages)
        links = _unpack_messages(messages, "link", EDGE_DTYPE)
        # Just after the breadth grows, newly included neighbours may not have been sent here yet.
        links = (
            links[np.isin(links["target"], points["id"])] if self.all_fresh else links
        )
        edges, compared = local_join(points, links, self.list_length)
        return self._offers(edges, compared, messages["block"][0].as_py())

    def merge(self, messages: pa.Table) -> pa.Table:
        """Merge candidates into the block's neighbour lists, and return them with progress counters."""
        existing_edges = _unpack_messages(messages, "list", EDGE_DTYPE).copy()
        existing_edges["fresh"] = False
        edges = keep_nearest_edges(
            np.concatenate(
                [existing_edges, _unpack_messages(messages, "offer", EDGE_DTYPE)]
            ),
            self.list_length,
        )
        rank = places(edges["source"])
        probe_edges = edges[
            (rank < self.k) & np.isin(edges["source"], self.truth["id"])
        ]
        exact_radii = self.truth["reach"][
            self.truth["id"].searchsorted(probe_edges["source"])
        ]
        counters = {
            "probed": len(probe_edges),
            "right": np.count_nonzero(probe_edges["distance"] <= exact_radii),
            "fresh": np.count_nonzero(edges["fresh"]),
            "compared": messages.filter(pc.field("kind") == "compared")["count"]
            .to_numpy()
            .sum(),
        }
        list_messages = _pack_messages("list", edges, self.home(edges["source"]))
        return pa.concat_tables(
            [list_messages, _pack_counts(messages["block"][0].as_py(), counters)]
        )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _iter_neighbour_lists(batches):
            edges = edges.take(
                np.lexsort((edges["target"], edges["distance"], edges["source"]))
            )
            rank = places(edges["source"]).astype(np.int32) + 1
            columns = edges["source"], rank, edges["target"], edges["distance"]
            names = ["id", "place", "neighbor_id", "distance"]
            yield pa.record_batch([column[rank <= self.k] for column in columns], names)

    def _points(self, messages: pa.Table) -> np.ndarray:
        points = _unpack_messages(messages, "point", self.point)
        return points.take(np.argsort(points["id"]))

    def _offers(self, edges: np.ndarray, compared: int, block: int) -> pa.Table:
        candidate_messages = _pack_messages("offer", edges, self.home(edges["source"]))
        return pa.concat_tables(
            [candidate_messages, _pack_counts(block, {"compared": compared})]
        )


def _estimate_next_visits(
    history: list[RoundStats], visit_history: list[int], target_recall: float
) -> int:
    """Estimate the cell visits per vector for the next round, or return 0 if over the total budget.

    Extrapolates from the last round, as each visit finds about the same fraction of the neighbours
    that are still missing.
    """
    if not visit_history:
        return _MIN_VISITS
    recalls = history[-2].recall, history[-1].recall, target_recall
    previous, current, target = (-math.log(max(1 - recall, 1e-4)) for recall in recalls)
    required_visits = (
        1.2 * visit_history[-1] * (target - current) / (current - previous)
        if current > previous
        else math.inf
    )
    if sum(visit_history) + required_visits > _TOTAL_VISITS:
        return 0
    return min(max(math.ceil(required_visits), _MIN_VISITS), _MAX_VISITS)


def _sample_centroids(
    vectors: DataFrame, count: int, cells: int, seed: int
) -> np.ndarray:
    sample = sample_rows(vectors, "id", min(cells, _MAX_CELLS), count, seed)
    return to_matrix(sample.toArrow().sort_by("id")["vector"])


def _find_cell_candidates(
    points: DataFrame,
    neighbour_lists: DataFrame,
    steps: _BlockProcessor,
    centroids: np.ndarray,
    num_visits: int,
    max_rows: int,
    salt: int,
) -> DataFrame:
    """Find candidate edges in ``num_visits`` cells per vector, salting cells above ``max_rows``."""
    origin = np.median(centroids, axis=0)
    cells = len(centroids)
    centroids, num_visits = centroids - origin, min(num_visits, cells)
    # Offset distances by a radius that encloses the same number of centroids for every cell.
    # Otherwise the central cells would attract all vectors.
    biases = np.square(centroids).sum(axis=1)
    for chunk in iter_row_slices(cells, cells):
        sq_distances = squared_distances(centroids[chunk], centroids)
        biases[chunk] -= kth_smallest(sq_distances, min(2 * num_visits, cells))
    broadcast_params = points.sparkSession.sparkContext.broadcast(
        (-2 * centroids.T, biases)
    )

    def assign_cells(block_points: np.ndarray) -> np.ndarray:
        (weights, offsets), cell_ids = broadcast_params.value, np.empty(
            (len(block_points), num_visits), np.int64
        )
        for chunk in iter_row_slices(len(block_points), cells):
            scores = (block_points["vector"][chunk] - origin) @ weights + offsets
            cell_ids[chunk] = scores.argpartition(num_visits - 1)[:, :num_visits]
        return cell_ids.ravel()

    def count_assignments(messages: pa.Table) -> pa.Table:
        cell_ids = assign_cells(steps.reaching(messages))
        return _pack_messages("visit", cell_ids, cell_ids)

    # Blocks are random samples, so a subset of them is enough to estimate the cell sizes.
    num_sampled_blocks = max(steps.blocks // 16, _MIN_BLOCKS)
    sample_counts = _apply_per_block(
        points.filter(col("block") < num_sampled_blocks),
        count_assignments,
        num_sampled_blocks,
    )
    shard_counts = np.ones(cells, np.int64)
    for cell, num_assigned in sample_counts.groupBy("block").sum("count").collect():
        shard_counts[cell] = math.ceil(
            num_assigned * steps.blocks / num_sampled_blocks / max_rows
        )

    def route_to_cells(messages: pa.Table) -> pa.Table:
        block_points = steps.reaching(messages)
        cell_ids = assign_cells(block_points)
        replicas = block_points.repeat(num_visits)
        shard_ids = (
            hash_ids(replicas["id"], cell_ids + salt * cells) % shard_counts[cell_ids]
        )
        return _pack_messages(
            "point",
            replicas,
            (shard_counts.cumsum() - shard_counts)[cell_ids] + shard_ids,
        )

    routed = _apply_per_block(
        points.union(neighbour_lists), route_to_cells, steps.blocks
    )
    return _apply_per_block(routed, steps.compare_visitors, int(shard_counts.sum()))


def _apply_per_block(
    messages: DataFrame, step: Callable[[pa.Table], pa.Table], blocks: int
) -> DataFrame:
    def run_step(block_messages: pa.Table) -> pa.Table:
        result = step(block_messages)
        release_memory()
        return result

    # Blocks are equally sized, so round-robin assignment balances them better than hashing.
    partitioned = messages.repartitionById(
        min(get_parallelism(messages.sparkSession), blocks), "block"
    )
    return partitioned.groupBy("block").applyInArrow(run_step, _MESSAGE_SCHEMA)


def _pack_messages(kind: str, records: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """Serialize the records into one message per destination in ``blocks``."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    block_ids, counts = np.unique(blocks, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(counts)]) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )
    return pa.table(
        [block_ids, pa.repeat(kind, len(counts)), counts, payloads],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def _pack_counts(block: int, counts: dict[str, int]) -> pa.Table:
    rows = [
        {"block": block, "kind": kind, "count": count} for kind, count in counts.items()
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _iter_neighbour_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the neighbour lists one block at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield _unpack_messages(batch.slice(row, 1), "list", EDGE_DTYPE)


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch, kind: str, record: np.dtype
) -> np.ndarray:
    payloads = messages["records"].filter(pc.equal(messages["kind"], kind))
    return np.frombuffer(b"".join(payload.as_buffer() for payload in payloads), record)
