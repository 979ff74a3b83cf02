"""Distributed two-dimensional t-SNE for tables of any size.

Standard t-SNE runs hundreds of gradient steps that each need all positions, which would cost
hundreds of shuffles. Instead, points are initialized from their principal components and optimized
in sweeps. Each sweep assigns the points to random blocks. Attractive forces use the neighbours'
positions from the previous sweep, and repulsive forces are approximated from the point's own block
(the random batch method of Jin, Li and Liu, 2020). Blocks are optimized independently, so one
shuffle covers many steps. They are grouped into partitions of bounded size (the ``team`` column).
A point's edges are packed into one row, and each neighbour's position is sent once per partition.

Large tables are first split into fixed random pools, and each sweep samples its blocks within a
pool. Partitions then consist of whole pools, so only positions are shuffled and edges stay cached.

Each point's gains and last update are stored in its row. Every sweep starts from a momentum
lookahead position, and optimization stops once the measured divergence stops decreasing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from trainyard.batches import from_matrix, to_matrix
from trainyard.execution import (
    run_concurrently,
    create_local_df,
    lookup_table,
    materialize,
)
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.affinities import conditional_affinities, symmetrize
from trainyard.operators.descent import TsneOptimizer
from trainyard.operators.distances import find_k_nearest
from trainyard.operators.matrices import center_and_scale, with_principal_components
from trainyard.operators.neighbour_descent import NeighbourDescent

# Neighbours are fixed during a sweep, which limits expansion, so initialize at full scale.
_INITIAL_SPREAD = 5.0
_EARLY_SWEEPS = 3
_NEIGHBOUR_RECALL = 0.9
_HISTORY_SCHEMA = "n_points long, step int, divergence double"

# Neighbours are updated simultaneously, so an undamped update would overshoot.
_SWEEP_DAMPING, _SWEEP_MOMENTUM = 0.7, 0.75
# The divergence is estimated on random blocks, so average its decrease over this many sweeps.
_CONVERGENCE_WINDOW = 4
# Blocks per pool, and the minimum number of pools. Smaller tables are not pooled.
_POOL_BLOCKS, _MIN_POOLS = 8, 8
_STATE_COLUMNS = ("x", "y", "move_x", "move_y", "gain_x", "gain_y")


@dataclass(frozen=True)
class TsneConfig:
    """Hyperparameters for t-SNE. Every point is updated in every step of every sweep.

    Optimization stops after ``sweeps``, or once the divergence drops by less than ``tolerance``
    per sweep. ``team_rows`` bounds the number of points per task and does not affect the result.
    """

    perplexity: float = 30.0
    learning_rate: float = 200.0
    sweeps: int = 40
    steps_per_sweep: int = 15
    tolerance: float = 0.03
    block_rows: int = 640
    seed: int = DEFAULT_SEED
    team_rows: int = 1 << 16

    @property
    def neighbours(self) -> int:
        """Number of nearest neighbours per point used to compute affinities."""
        return int(3 * self.perplexity)


class TsneLayout(NamedTuple):
    """A t-SNE result: rows with ``x`` and ``y``, the ``divergence`` history, and the step count."""

    points: DataFrame
    history: DataFrame
    steps: int


@dataclass(frozen=True)
class _SweepPartitioner:
    """Assigns points to ``blocks``, and blocks to partitions (``teams``), for one ``sweep``.

    If ``pools`` is set, blocks are split evenly across pools and each pool has a fixed partition.
    """

    seed: int
    blocks: int
    teams: int
    sweep: int = 0
    pools: int = 0

    @classmethod
    def of(cls, count: int, settings: TsneConfig, cores: int) -> _SweepPartitioner:
        """Create the partitioner for the first sweep over ``count`` points."""
        num_blocks = math.ceil(count / settings.block_rows)
        num_partitions = max(math.ceil(count / settings.team_rows), cores)
        if num_blocks < _MIN_POOLS * _POOL_BLOCKS:
            return cls(settings.seed, num_blocks, min(num_partitions, num_blocks))
        num_pools = math.ceil(num_blocks / _POOL_BLOCKS)
        return cls(
            settings.seed,
            num_pools * _POOL_BLOCKS,
            min(num_partitions, num_pools),
            pools=num_pools,
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Add the ``block`` and partition ID (``team``) of each ``id``."""
        block = self._block_draws.below(self.blocks)
        bits = self._team_draws.bits()
        if self.pools:
            block += pmod(bits, self.pools) - block % self.pools
        return df.withColumns({"block": block, "team": self._team(bits)})

    def addressed(self, points: DataFrame) -> DataFrame:
        """Replace the neighbour IDs in ``dst`` with their distinct partition IDs, ``teams``."""
        partition_ids = transform(self._team_draws.bits_of_each("dst"), self._team)
        return points.withColumn("teams", array_distinct(partition_ids)).drop("dst")

    def delivered(self, links: DataFrame) -> DataFrame:
        """Repartition the adjacency lists by each point's ``team``."""
        return self.members(links).drop("block").repartitionById(self.teams, "team")

    @property
    def _block_draws(self) -> KeyedRandom:
        return KeyedRandom(self.seed, f"blocks of sweep {self.sweep}", "id")

    @property
    def _team_draws(self) -> KeyedRandom:
        return (
            KeyedRandom(self.seed, "pools", "id") if self.pools else self._block_draws
        )

    def _team(self, bits: Column) -> Column:
        return (pmod(bits, self.pools or self.blocks) % self.teams).cast("int")


def fit_tsne(df: DataFrame, settings: TsneConfig, vector: str = "vector") -> TsneLayout:
    """Compute a zero-centred 2D embedding of ``df``. Duplicate vectors get the same position."""
    keyed_df = materialize(df.withColumn("_node", xxhash64(vector)))
    scaled = center_and_scale(keyed_df.select("_node", vector).toDF("id", "vector"))
    # Single precision halves the shuffle size and masks summation-order differences in the means.
    nodes = scaled.withColumn("vector", col("vector").cast("array<float>"))
    nodes = materialize(nodes.dropDuplicates(["id"]))
    count = nodes.count()
    if count < 2:
        at_origin = df.withColumns({"x": lit(0.0), "y": lit(0.0)})
        return TsneLayout(
            at_origin, create_local_df(df.sparkSession, [], _HISTORY_SCHEMA), steps=0
        )

    layout = _optimize_layout(nodes, count, settings)
    embedded = keyed_df.join(layout.points.selectExpr("id AS _node", "x", "y"), "_node")
    centroid = embedded.agg(avg("x").alias("x"), avg("y").alias("y")).first()
    centred_cols = ((col(axis) - centroid[axis]).alias(axis) for axis in "xy")
    return layout._replace(points=embedded.select(*df.columns, *centred_cols))


def interpolate_from_landmarks(
    points: DataFrame, landmarks: pa.Table, k: int = 5
) -> DataFrame:
    """Add ``x`` and ``y`` as the mean position of the ``k`` landmarks nearest to each ``vector``.

    ``landmarks`` is a small table of ``vector``, ``x`` and ``y``, with ties broken by row order.
    It is broadcast to avoid shuffling the points.
    """
    landmarks_bc = points.sparkSession.sparkContext.broadcast(
        (to_matrix(landmarks["vector"]), _positions(landmarks))
    )

    @arrow_udf("array<double>")
    def interpolate(vectors: pa.Array) -> pa.Array:
        landmark_vectors, positions = landmarks_bc.value
        _, nearest, _ = find_k_nearest(to_matrix(vectors), landmark_vectors, k)
        return from_matrix(positions[nearest].reshape(len(vectors), -1, 2).mean(axis=1))

    embedded = points.withColumn("_place", interpolate("vector"))
    return embedded.selectExpr("* EXCEPT (_place)", "_place[0] AS x", "_place[1] AS y")


def _positions(points: pa.Table, prefix: str = "") -> np.ndarray:
    return np.column_stack([points[f"{prefix}x"], points[f"{prefix}y"]])


def _optimize_layout(nodes: DataFrame, count: int, settings: TsneConfig) -> TsneLayout:
    def compute_affinities() -> DataFrame:
        graph = (
            NeighbourDescent(settings.neighbours, _NEIGHBOUR_RECALL).graph(nodes).edges
        )
        edges = symmetrize(conditional_affinities(graph, settings.perplexity), count)
        adjacency = edges.groupBy("src").agg(
            expr("sort_array(collect_list(struct(dst, p))) AS near")
        )
        return lookup_table(adjacency.selectExpr("src AS id", "near.dst", "near.p"))

    spark, divergences = nodes.sparkSession, []
    links, points = run_concurrently(
        spark, compute_affinities, lambda: _initialize_points(nodes, settings.seed)
    )
    partitioner = _SweepPartitioner.of(
        count, settings, spark.sparkContext.defaultParallelism
    )
    points = lookup_table(partitioner.addressed(points.join(links.drop("p"), "id")))
    partitioned_links = partitioner.delivered(links)
    try:
        if partitioner.pools:
            # Unlike a checkpoint, a cache preserves its partitioning once materialized.
            partitioned_links.persist().count()
        while partitioner.sweep < settings.sweeps and not _has_converged(
            divergences, settings.tolerance
        ):
            sweep_links = (
                partitioned_links if partitioner.pools else partitioner.delivered(links)
            )
            updated_points = _sweep(points, sweep_links, count, partitioner, settings)
            partitioner = replace(partitioner, sweep=partitioner.sweep + 1)
            # A checkpoint would inherit the plan's size estimate, which is squared on every sweep.
            points = lookup_table(partitioner.addressed(updated_points))
            # Avoid ``Observation``: after using one, MLlib cannot serialise the session's models.
            divergences.append(points.agg(F.sum("cost")).first()[0])
    finally:
        partitioned_links.unpersist()
    rows = [
        (count, n * settings.steps_per_sweep, cost)
        for n, cost in enumerate(divergences, 1)
    ]
    history = create_local_df(spark, rows, _HISTORY_SCHEMA)
    return TsneLayout(points, history, len(rows) * settings.steps_per_sweep)


def _has_converged(divergences: list[float], tolerance: float) -> bool:
    recent = divergences[_EARLY_SWEEPS:][-_CONVERGENCE_WINDOW - 1 :]
    return (
        len(recent) > _CONVERGENCE_WINDOW
        and recent[0] - recent[-1] < _CONVERGENCE_WINDOW * tolerance
    )


def _initialize_points(nodes: DataFrame, seed: int) -> DataFrame:
    projected = materialize(with_principal_components(nodes).select("id", "components"))
    rms_df = projected.selectExpr(
        "sqrt(avg(pow(components[0], 2) + pow(components[1], 2)) / 2)"
    )
    scale = rms_df.first()[0] or 1.0

    def init_coordinate(index: int, axis: str) -> Column:
        # Add jitter so that collinear points are not confined to their line.
        noise = KeyedRandom(seed, f"starting {axis}", "id").normal(deviation=0.01)
        coordinate = _INITIAL_SPREAD * (col("components")[index] / scale + noise)
        # Single precision masks summation-order differences in the covariances.
        return coordinate.cast("float").cast("double")

    optimizer_state = map(lit, (0.0, 0.0, 1.0, 1.0))
    return projected.select(
        "id", init_coordinate(0, "x"), init_coordinate(1, "y"), *optimizer_state
    ).toDF("id", *_STATE_COLUMNS)


def _sweep(
    points: DataFrame,
    links: DataFrame,
    count: int,
    deal: _SweepPartitioner,
    settings: TsneConfig,
) -> DataFrame:
    """Run one sweep and return each point's new state, ``dst`` and divergence term ``cost``."""
    is_early_sweep = deal.sweep < _EARLY_SWEEPS

    def optimize_block(
        block: pa.Table, adjacency: pa.Table, ids: np.ndarray, positions: np.ndarray
    ) -> pa.Table:
        dst = adjacency["dst"].combine_chunks()
        start = _positions(block, "ahead_")
        neighbours = positions[ids.searchsorted(dst.flatten().to_numpy())]
        sources = np.arange(len(block)).repeat(dst.value_lengths())
        # Rescale the block's affinities to sum to about 1, as if it were the full table.
        fraction = len(block) / count
        p = pc.list_flatten(adjacency["p"]).to_numpy() / fraction

        optimizer = TsneOptimizer(
            start, _positions(block, "gain_"), sources, p, settings.learning_rate
        )
        for _ in range(settings.steps_per_sweep):
            optimizer.step(neighbours, is_early_sweep)
        new_positions = start + _SWEEP_DAMPING * (optimizer.positions - start)
        state = np.hstack(
            [new_positions, new_positions - _positions(block), optimizer.gains]
        )
        edge_costs = fraction * (optimizer.edge_costs() - p * math.log(fraction))
        cost = np.bincount(sources, edge_costs, len(block))
        return pa.table(
            {
                "id": block["id"],
                **dict(zip(_STATE_COLUMNS, state.T)),
                "cost": cost,
                "dst": dst,
            }
        )

    def optimize_partition(adjacency: pa.Table, messages: pa.Table) -> pa.Table:
        adjacency, messages = adjacency.sort_by("id"), messages.sort_by("id")
        source_ids = adjacency["id"].to_numpy()
        position_lookup = messages["id"].to_numpy(), _positions(messages, "ahead_")
        members = (
            messages.filter(messages["own"].is_valid()).flatten().sort_by("own.block")
        )
        members = members.rename_columns(
            [n.removeprefix("own.") for n in members.column_names]
        )
        _, *block_ranges = np.unique(
            members["block"].to_numpy(), return_index=True, return_counts=True
        )
        return pa.concat_tables(
            optimize_block(
                block,
                adjacency.take(source_ids.searchsorted(block["id"].to_numpy())),
                *position_lookup,
            )
            for block in map(members.slice, *block_ranges)
        )

    lookahead = [
        f"{axis} + {_SWEEP_MOMENTUM}D * move_{axis} AS ahead_{axis}" for axis in "xy"
    ]
    points = deal.members(points)
    local_points = points.selectExpr(
        "id", *lookahead, "team", "struct(block, x, y, gain_x, gain_y) AS own"
    )
    replicas = points.selectExpr(
        "id", *lookahead, "explode(array_remove(teams, team)) AS team"
    )
    messages = local_points.unionByName(
        replicas, allowMissingColumns=True
    ).repartitionById(deal.teams, "team")
    schema = f"id long, {' double, '.join(_STATE_COLUMNS)} double, cost double, dst array<long>"
    return (
        links.groupBy("team")
        .cogroup(messages.groupBy("team"))
        .applyInArrow(optimize_partition, schema)
    )
