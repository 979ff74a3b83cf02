"""Map rendering for routes with ``start`` and ``end`` columns of type ``struct<x, y>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, lit, posexplode

from trainyard.execution import materialize, get_parallelism
from trainyard.operators.ordering import with_running_sums


@dataclass(frozen=True)
class MapGrid:
    """A raster grid over a bounding box in Web Mercator metres. The default covers Europe."""

    width: int = 850
    height: int = 600
    west: float = -1_900_000.0
    east: float = 5_900_000.0
    south: float = 3_700_000.0
    north: float = 9_000_000.0

    def cell(self, point_col: str) -> tuple[Column, Column]:
        """Return the grid column and row of a point, which may be out of bounds."""
        x = col(point_col)["x"]
        y = col(point_col)["y"]
        return (
            floor(self.width * (x - self.west) / (self.east - self.west)),
            floor(self.height * (y - self.south) / (self.north - self.south)),
        )


def build_route_vertices(routes: DataFrame, key: str) -> DataFrame:
    """Return three ``(seq, x, y)`` rows per route: start, end and a null line separator."""
    vertices = posexplode(array("start", "end", lit(None))).alias("seq", "point")
    return routes.select(key, vertices).select(key, "seq", "point.x", "point.y")


def compute_route_density(routes: DataFrame, grid: MapGrid) -> DataFrame:
    """Count the straight-line routes through each grid cell ``(px, py)`` as ``n_routes``.

    Routes with the same start and end cells are pre-aggregated and rasterised once.
    """
    endpoints = zip((*grid.cell("start"), *grid.cell("end")), ("x0", "y0", "x1", "y1"))
    nearest_cell_exprs = (
        f"{axis}0 + coalesce(floor(try_divide(2 * k * ({axis}1 - {axis}0) + steps, 2 * steps)), 0)"
        f" AS p{axis}"
        for axis in "xy"
    )
    return (
        routes.groupBy(*(coordinate.alias(name) for coordinate, name in endpoints))
        .count()
        # Use an explicit partition count, because each row explodes into hundreds.
        .repartition(get_parallelism(routes.sparkSession))
        .selectExpr("*", "greatest(abs(x1 - x0), abs(y1 - y0)) AS steps")
        .selectExpr("*", "explode(sequence(0, steps)) AS k")
        .selectExpr("count", *nearest_cell_exprs)
        .filter(
            col("px").between(0, grid.width - 1) & col("py").between(0, grid.height - 1)
        )
        .groupBy(expr("int(px) AS px"), expr("int(py) AS py"))
        .agg(F.sum("count").alias("n_routes"))
    )


def equalize_histogram(cells: DataFrame, value_col: str) -> DataFrame:
    """Add ``intensity``, the fraction of cells with a value at most this cell's (empirical CDF).

    Shading by intensity uses the colour range evenly, even when the values are skewed.
    """
    cells = materialize(cells)
    histogram = cells.groupBy(value_col).count()
    intensities = with_running_sums(
        histogram, {"cells": col("count")}, [value_col]
    ).select(value_col, expr("cells / cells_total AS intensity"))
    return cells.join(intensities, value_col).select(*cells.columns, "intensity")
