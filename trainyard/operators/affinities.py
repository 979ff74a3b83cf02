"""Affinities and KL divergence for t-SNE (van der Maaten and Hinton, 2008).

Affinities are edges ``(src, dst, p)``. A layout has the columns ``id``, ``x`` and ``y``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, log

from trainyard.batches import from_matrix, to_matrix

_BISECTION_STEPS = 60
_LOG_PRECISION_RANGE = 300.0

# Cell size of the finest grid. The kernel is nearly quadratic across a cell this small.
_MIN_CELL_SIZE = 0.25
_MAX_GRID_LEVELS = 60


def calibrate_perplexity(
    squared_distances: np.ndarray, perplexity: float
) -> np.ndarray:
    """Return Gaussian neighbor weights that sum to 1 per row and have the given perplexity.

    If the perplexity is unattainable, return the limiting case: equal weights for the tied nearest
    neighbors.
    """
    shifted = squared_distances - squared_distances.min(axis=1, keepdims=True)
    shifted /= np.maximum(shifted.max(axis=1, keepdims=True), np.finfo(float).tiny)
    log_precision = np.zeros((len(shifted), 1))
    step = _LOG_PRECISION_RANGE
    for _ in range(_BISECTION_STEPS):
        energy = np.exp(log_precision) * shifted
        weights = np.exp(-energy)
        total = weights.sum(axis=1, keepdims=True)
        entropy = np.log(total) + (energy * weights).sum(axis=1, keepdims=True) / total
        step /= 2
        log_precision += np.where(entropy > math.log(perplexity) - 1e-12, step, -step)
    return weights / total


def conditional_affinities(graph: DataFrame, perplexity: float) -> DataFrame:
    """Compute ``p`` of each ``dst`` given ``src`` from a k-NN graph with the same k per vector."""

    @arrow_udf("array<double>")
    def compute_weights(distances: pa.Array) -> pa.Array:
        return from_matrix(
            calibrate_perplexity(np.square(to_matrix(distances)), perplexity)
        )

    return (
        graph.groupBy("id")
        .agg(expr("sort_array(collect_list(struct(distance, neighbor_id))) AS near"))
        .select(
            "id",
            col("near.neighbor_id").alias("dst"),
            compute_weights("near.distance").alias("p"),
        )
        .selectExpr("id AS src", "inline(arrays_zip(dst, p))")
    )


def symmetrize(conditional: DataFrame, vector_count: int) -> DataFrame:
    """Convert conditional affinities to symmetric joint affinities that sum to 1."""
    bidirectional_edges = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return (
        conditional.selectExpr(bidirectional_edges, "p")
        .groupBy("src", "dst")
        .agg((F.sum("p") / (2 * max(vector_count, 1))).alias("p"))
    )


def kl_divergence(affinities: DataFrame, layout: DataFrame) -> DataFrame:
    """Return one row with the positive-affinity edge count ``n_edges`` and the divergence ``kl``."""
    edges = affinities.filter("p > 0")
    for end in ("src", "dst"):
        edges = edges.join(
            layout.selectExpr(f"id AS {end}", f"x AS {end}_x", f"y AS {end}_y"), end
        )
    cost = "sum(p * (ln(p) + log1p(pow(src_x - dst_x, 2) + pow(src_y - dst_y, 2))))"
    log_normalizer = log(approximate_kernel_sum(layout).scalar())
    return edges.selectExpr(
        "count(*) AS n_edges", f"{cost} AS cost", "sum(p) AS mass"
    ).select("n_edges", (col("cost") + col("mass") * log_normalizer).alias("kl"))


def approximate_kernel_sum(layout: DataFrame) -> DataFrame:
    """Return one row with the sum of ``1 / (1 + distance**2)`` over all ordered pairs.

    The result is accurate to about 0.2% and needs no cross join. Points are aggregated on grids
    whose cell size doubles at each level. Each pair is counted on the coarsest grid where its cells
    are not adjacent, using those cells' means and covariances. A cell joins with at most 36 others,
    so the cost is linear.
    """
    extent = layout.selectExpr("max(greatest(abs(x), abs(y)))").first()[0] or 0.0
    base_cell_size = max(_MIN_CELL_SIZE, extent / 2.0**_MAX_GRID_LEVELS)
    top_level = math.ceil(math.log2(extent / base_cell_size + 1))
    cells = (
        layout.selectExpr("x", "y", f"explode(sequence(0, {top_level})) AS level")
        .groupBy(
            "level",
            expr(f"floor(x / pow(2, level) / {base_cell_size}D) AS i"),
            expr(f"floor(y / pow(2, level) / {base_cell_size}D) AS j"),
        )
        .agg(
            expr(
                """struct(double(count(*)) AS n, avg(x) AS x, avg(y) AS y,
                          var_pop(x) AS xx, var_pop(y) AS yy, covar_pop(x, y) AS xy) AS b"""
            )
        )
    )
    # Enumerate the cells whose parent is this cell's parent or adjacent to it.
    neighbor_range = "explode(sequence({0} - pmod({0}, 2) - 2, {0} - pmod({0}, 2) + 3))"
    second_order = """w - w * w * (a.xx + b.xx + a.yy + b.yy) + 4 * w * w * w * (
        dx * dx * (a.xx + b.xx) + 2 * dx * dy * (a.xy + b.xy) + dy * dy * (a.yy + b.yy))"""
    return (
        cells.selectExpr("level", "i AS own_i", "j AS own_j", "b AS a")
        .selectExpr("*", neighbor_range.format("own_i") + " AS i")
        .selectExpr("*", neighbor_range.format("own_j") + " AS j")
        .selectExpr("*", "greatest(abs(i - own_i), abs(j - own_j)) AS apart")
        .filter("apart > 1 OR level = 0")
        .join(cells, ["level", "i", "j"])
        .selectExpr("*", "a.x - b.x AS dx", "a.y - b.y AS dy")
        .selectExpr("*", "1 / (1 + dx * dx + dy * dy) AS w")
        .selectExpr(
            f"sum(a.n * b.n * ({second_order}) - if(apart = 0, a.n, 0)) AS total"
        )
    )
