"""Data augmentation for sensor recordings (Um et al., 2017).

Every operator takes the output of ``number_samples`` and adds ``new_<axis>`` for each axis. A
recording is never collected into a single task: its random parameters are a deterministic function
of its id, so each row can compute them independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from trainyard.execution import materialize
from trainyard.functions.core import all_finite
from trainyard.functions.curves import random_spline
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.ordering import with_position

AXES = ("x", "y", "z")

_MIN_SPEED = 0.001
_SLICE_SAMPLES = 4096

# Approximate number of ticks per recording. Warped time is summed in integer ticks so that the
# result does not depend on summation order.
_TICKS_PER_RECORDING = 2.0**58


def number_samples(samples: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Drop incomplete and duplicate samples, and index the rest within each ``series_id``.

    ``pos`` is the zero-based position and ``n`` is the number of samples in the recording.
    """
    valid_df = samples.filter(all_finite(axes)).dropDuplicates(["series_id", "t"])
    numbered_df = with_position(
        materialize(valid_df), ["t"], ["series_id"], position="pos", size="n"
    )
    return numbered_df.selectExpr("series_id", "int(pos) AS pos", "n", *axes)


def jitter(
    samples: DataFrame,
    sigma: float = 0.05,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add Gaussian noise to every value."""
    rng = KeyedRandom(seed, "jitter", "series_id", "pos")
    return samples.withColumns(
        {f"new_{axis}": col(axis) + rng.fork(axis).normal(0.0, sigma) for axis in axes}
    )


def scale(
    samples: DataFrame,
    sigma: float = 0.1,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply each axis of a recording by one random ``factor_<axis>`` near 1."""
    rng = KeyedRandom(seed, "scale", "series_id")
    factors = {f"factor_{axis}": rng.fork(axis).normal(1.0, sigma) for axis in axes}
    return _apply_scale_factors(samples.withColumns(factors), axes)


def magnitude_warp(
    samples: DataFrame,
    sigma: float = 0.2,
    knots: int = 6,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply each axis of a recording by a smooth random curve ``factor_<axis>`` near 1."""
    rng = KeyedRandom(seed, "magnitude warp", "series_id")
    factors = {
        f"factor_{axis}": when(col("n") == 1, 1.0).otherwise(
            random_spline(
                rng.fork(axis).bits(), _relative_position("pos"), sigma, knots
            )
        )
        for axis in axes
    }
    return _apply_scale_factors(samples.withColumns(factors), axes)


def time_warp(
    samples: DataFrame,
    sigma: float = 0.2,
    knots: int = 6,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Warp sample times to ``time_<axis>`` at a smoothly varying speed, then resample uniformly."""
    rng = KeyedRandom(seed, "time warp", "series_id")

    def compute_ticks(axis: str) -> Column:
        speed = random_spline(
            rng.fork(axis).bits(), _relative_position("pos"), sigma, knots
        )
        speed = greatest(speed, lit(_MIN_SPEED))
        return (speed * _TICKS_PER_RECORDING / col("n")).cast("long")

    ticks_df = samples.withColumns(
        {f"ticks_{axis}": compute_ticks(axis) for axis in axes}
    )
    segments_df = _with_segments(ticks_df, axes)
    time_cols = (col(f"segment_{axis}.stop").alias(f"time_{axis}") for axis in axes)
    return _resample_segments(
        segments_df.withColumn("sample", struct(*samples.columns, *time_cols)), axes
    )


def _with_segments(ticks_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``segment_<axis>``: the warped times and values of the previous and current samples.

    Time is the running sum of ``ticks_<axis>``, computed per slice. Only a recording's slice
    totals are shuffled to a single task.
    """
    slice_id = expr(f"pos DIV {_SLICE_SAMPLES}")
    slice_totals = ticks_df.groupBy("series_id", slice_id.alias("slice")).agg(
        *(F.sum(f"ticks_{axis}").alias(axis) for axis in axes)
    )
    series_window = Window.partitionBy("series_id")
    sums = {}
    for axis in axes:
        sums[f"before_{axis}"] = F.sum(axis).over(series_window.orderBy("slice")) - col(
            axis
        )
        sums[f"all_{axis}"] = F.sum(axis).over(series_window)
    offsets = slice_totals.withColumns(sums).drop(*axes)

    def build_segment(axis: str) -> Column:
        slice_window = Window.partitionBy("series_id", "slice").orderBy("pos")
        ticks = when(col("slice") == slice_id, col(f"ticks_{axis}"))
        running_ticks = col(f"before_{axis}") + F.sum(ticks).over(slice_window)
        total = col(f"all_{axis}")
        last_pos = col("n") - 1
        start = (running_ticks - ticks) / total * last_pos
        stop = running_ticks / total * last_pos
        previous = lag(axis).over(slice_window).alias("earlier")
        value = col(axis).alias("value")
        return struct(start.alias("start"), stop.alias("stop"), previous, value)

    # Copy the last sample of each slice into the next so that lag() works across the boundary.
    slices = sequence(slice_id, expr(f"(pos + 1L) DIV {_SLICE_SAMPLES}"))
    return (
        ticks_df.withColumn("slice", explode(slices))
        .join(offsets, ["series_id", "slice"])
        .withColumns({f"segment_{axis}": build_segment(axis) for axis in axes})
        .filter(col("slice") == slice_id)
    )


def _resample_segments(segments_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return each ``sample`` with ``new_<axis>`` interpolated from the segment at its position.

    This is an as-of join: segments and samples are sorted together, with each segment just before
    the first position it covers. Each sample then uses the last preceding segment in its slice.
    """
    entry_template = (
        "struct({} AS first, {} AS last, {} AS axis, {} AS segment, {} AS sample)"
    )
    entries = [
        entry_template.format("bigint(pos)", "bigint(pos)", -1, "NULL", "sample")
    ]
    for axis_index, axis in enumerate(axes):
        first = f"if(pos = 0, 0, floor(segment_{axis}.start) + 1)"
        last = f"floor(segment_{axis}.stop)"
        entries.append(
            entry_template.format(first, last, axis_index, f"segment_{axis}", "NULL")
        )
    slice_window = Window.partitionBy("series_id", "slice").orderBy(
        "first", desc("axis")
    )
    covering_segments = (
        F.last(when(col("axis") == i, col("segment")), ignorenulls=True)
        .over(slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias(f"_{axis}")
        for i, axis in enumerate(axes)
    )
    interpolation_template = """coalesce(
        {0}.earlier * (({0}.stop - sample.pos) / ({0}.stop - {0}.start))
        + {0}.value * ((sample.pos - {0}.start) / ({0}.stop - {0}.start)), {0}.value)"""
    resampled_exprs = (
        f"if(sample.pos = 0, _{a}.value, {interpolation_template.format(f'_{a}')}) AS new_{a}"
        for a in axes
    )
    slices = f"explode(sequence(first DIV {_SLICE_SAMPLES}, last DIV {_SLICE_SAMPLES})) AS slice"
    return (
        segments_df.selectExpr("series_id", f"inline(array({', '.join(entries)}))")
        .filter("first <= last")
        .selectExpr("* EXCEPT (last)", slices)
        .select("sample", *covering_segments)
        .filter("sample IS NOT NULL")
        .selectExpr("sample.*", *resampled_exprs)
    )


def rotate(
    samples: DataFrame, axes: Sequence[str] = AXES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rotate each three-axis recording by ``-angle`` about ``axis_<axis>``, both random."""
    x, y, z = axes
    rng = KeyedRandom(seed, "rotate", "series_id")
    rotation_params = {
        f"axis_{axis}": 2 * rng.fork(axis).uniform() - 1 for axis in axes
    }
    rotation_params["angle"] = math.pi * (2 * rng.fork("angle").uniform() - 1)
    squared_norm = " + ".join(f"axis_{axis} * axis_{axis}" for axis in axes)
    dot_product = " + ".join(f"axis_{axis} * {axis}" for axis in axes)
    rodrigues_exprs = (
        f"""{a} * cos(angle)
            + ({b} * axis_{c} - {c} * axis_{b}) * sin(angle) / sqrt({squared_norm})
            + axis_{a} * ({dot_product}) * (1 - cos(angle)) / ({squared_norm}) AS new_{a}"""
        for a, b, c in ((x, y, z), (y, z, x), (z, x, y))
    )
    return samples.withColumns(rotation_params).selectExpr("*", *rodrigues_exprs)


def permute_segments(
    samples: DataFrame,
    segments: int = 4,
    min_length: int = 11,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each recording into random segments and permute them.

    ``source_pos`` is each value's original position. Recordings too short for the requested number
    of segments of ``min_length`` samples are left unchanged.
    """
    rng = KeyedRandom(seed, "permute", "series_id")
    slack = col("n") - segments * min_length
    offsets = (
        rng.fork(cut).below(greatest(slack, lit(0)) + 1) for cut in range(1, segments)
    )
    keyed_segments = (
        struct(
            rng.fork(f"order {index}").bits().alias("ticket"),
            expr(f"offsets[{index}] + {index * min_length} AS start"),
            expr(f"offsets[{index + 1}] - offsets[{index}] + {min_length} AS length"),
        )
        for index in range(segments)
    )
    source_pos = when(slack < 0, col("pos"))
    remaining = col("pos")
    for position in range(segments):
        segment = col("segments")[position]
        source_pos = source_pos.when(
            remaining < segment["length"], segment["start"] + remaining
        )
        remaining = remaining - segment["length"]

    samples = materialize(samples)
    values_df = samples.selectExpr(
        "series_id", "pos AS source_pos", *(f"{axis} AS new_{axis}" for axis in axes)
    )
    return (
        samples.withColumn("offsets", sort_array(array(lit(0), *offsets, slack)))
        .withColumn("segments", sort_array(array(*keyed_segments)))
        .select(*samples.columns, source_pos.cast("int").alias("source_pos"))
        .join(values_df, ["series_id", "source_pos"], "left")
        .select(*samples.columns, *values_df.columns[1:])
    )


def random_resample(
    samples: DataFrame,
    points: int = 1000,
    axes: Sequence[str] = AXES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep both endpoints and ``points - 2`` random samples per axis, and interpolate the rest.

    Samples are drawn with replacement. ``kept_<axis>`` flags the retained samples.
    """
    rng = KeyedRandom(seed, "resample", "series_id", "axis")
    interior_positions = transform(
        expr(f"array_repeat(0, if(n > 2, {points - 2}, 0))"),
        lambda _, index: rng.below(col("n") - 2, index) + 1,
    )
    anchor_positions = sort_array(
        array_distinct(concat(interior_positions, expr("array(0, n - 1)")))
    )
    neighbours_sql = """inline(transform(kept, (at, place) ->
        struct(get(kept, place - 1) AS before, int(at) AS pos, get(kept, place + 1) AS after)))"""

    samples = materialize(samples)
    anchors = (
        samples.filter("pos = 0")
        .selectExpr("series_id", "n", f"explode(sequence(0, {len(axes) - 1})) AS axis")
        .select("series_id", "axis", anchor_positions.alias("kept"))
        .selectExpr("series_id", "axis", neighbours_sql)
        .join(samples, ["series_id", "pos"])
        .withColumns({"at": col("pos"), "value": get(array(*axes), "axis")})
    )
    return samples.join(_interpolate(anchors, axes), ["series_id", "pos"])


def _apply_scale_factors(samples: DataFrame, axes: Sequence[str]) -> DataFrame:
    return samples.selectExpr(
        "*", *(f"{axis} * factor_{axis} AS new_{axis}" for axis in axes)
    )


def _relative_position(position_col: str) -> Column:
    """Normalise a position within its recording to the range 0..1."""
    return expr(f"{position_col} / greatest(n - 1, 1)")


def _interpolate(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Interpolate linearly at integer positions, returning ``kept_<axis>`` and ``new_<axis>``.

    Each point has a ``value``, its time ``at``, and its neighbours' times ``before`` and ``after``.
    It contributes a weighted value to every position between those neighbours, and the
    contributions are summed per position.
    """
    first = "coalesce(floor(before) + 1, 0)"
    last = "coalesce(ceil(after) - 1, floor(at))"
    positions_sql = f"if({first} <= {last}, sequence({first}, {last}), array())"
    weight_sql = """coalesce(CASE
        WHEN pos < at THEN (pos - before) / (at - before)
        WHEN pos > at THEN (after - pos) / (after - at) END, 1)"""
    flag_aggs = (
        expr(f"any(axis = {i} AND exact) AS kept_{axis}") for i, axis in enumerate(axes)
    )
    value_aggs = (
        expr(f"sum(if(axis = {i}, share, 0)) AS new_{axis}")
        for i, axis in enumerate(axes)
    )
    return (
        points.select("series_id", "axis", "before", "at", "after", "value")
        .selectExpr("*", f"explode({positions_sql}) AS pos")
        .selectExpr(
            "series_id",
            "int(pos) AS pos",
            "axis",
            "pos = at AS exact",
            f"value * {weight_sql} AS share",
        )
        .groupBy("series_id", "pos")
        .agg(*flag_aggs, *value_aggs)
    )
