"""Smooth random curves generated from cubic splines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def random_spline(
    seed: Column, position: Column, sigma: float, num_knots: int
) -> Column:
    """Evaluate the random spline determined by ``seed`` at a ``position`` between 0 and 1.

    The curve is a not-a-knot cubic spline through evenly spaced normal samples with mean 1. It uses
    the truncated power basis: one cubic polynomial plus a truncated cubic term for every knot except
    the outer two on each side. It is evaluated in Arrow batches, so that rows with the same seed
    can share their samples.
    """
    if num_knots < 4:
        raise ValueError(f"a cubic spline needs at least 4 knots, got {num_knots}")
    knots = np.linspace(0, 1, num_knots)

    def build_basis(points: np.ndarray) -> np.ndarray:
        truncated = np.maximum(points[:, None] - knots[2:-2], 0)
        return np.hstack([np.vander(points, 4), truncated * truncated * truncated])

    inverse_basis = np.linalg.inv(build_basis(knots))

    @arrow_udf("double")
    def evaluate(seeds: pa.Array, points: pa.Array) -> pa.Array:
        unique_seeds, seed_indexes = np.unique(
            seeds.to_numpy().astype(np.uint64), return_inverse=True
        )
        samples = (
            np.random.default_rng(value).normal(1, sigma, num_knots)
            for value in unique_seeds
        )
        coefficients = np.array([inverse_basis @ values for values in samples])
        return pa.array(
            (build_basis(points.to_numpy()) * coefficients[seed_indexes]).sum(axis=1)
        )

    return evaluate(seed, position)
