"""Tests for stock price forecasting and motion sensor data augmentation."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests.support import (
    assert_tables_equal,
    parametrize_queries,
    are_finite,
    group_rows,
    query,
)
from trainyard.catalog import QUERIES
from trainyard.plans.timeseries import sensors, stocks
from trainyard.statements import read_statements

AXES = ["x", "y", "z"]


@query(stocks.stock_forecast_train)
def test_forecasts_align_with_daily_prices(result, tables):
    assert_tables_equal(
        result.drop_columns("forecast"), tables.sql(read_statements()["daily_prices"])
    )
    errors, naive_errors = [], []
    for days in group_rows(result.sort_by("trade_date").to_pylist(), "ticker").values():
        splits = group_rows(days, "split")
        has_model = len(splits["train"]) >= 3
        for split, split_days in splits.items():
            for i, day in enumerate(split_days):
                if not has_model or i in (0, len(split_days) - 1):
                    assert day["forecast"] is None
                    continue
                assert are_finite(day["forecast"])
                if split == "test":
                    errors.append(day["forecast"] - day["price"])
                    naive_errors.append(split_days[i - 1]["price"] - day["price"])
    assert len(errors) < 500 or math.hypot(*errors) < 1.25 * math.hypot(*naive_errors)


@query(stocks.stock_weekly_lag_forecast)
def test_five_lag_forecasts_match_least_squares(rows, tables):
    assert len(rows) == tables.sql(read_statements()["daily_prices"]).num_rows
    for days in group_rows(
        sorted(rows, key=lambda row: row["trade_date"]), "ticker"
    ).values():
        windows = [
            (split_days[i], [1, *(day["price"] for day in split_days[i - 5 : i])])
            for split_days in group_rows(days, "split").values()
            for i in range(5, len(split_days) - 1)
        ]
        train = [
            (lags, day["price"]) for day, lags in windows if day["split"] == "train"
        ]
        if len(train) > 6:
            weights = np.linalg.lstsq(*zip(*train))[0]
            expected = [weights @ lags for _, lags in windows]
            assert_allclose(
                [day.pop("forecast") for day, _ in windows], expected, rtol=1e-6
            )
        assert all(day.get("forecast") is None for day in days)


def split_by_series(result):
    return [
        series
        for _, series in result.to_pandas().sort_values("pos").groupby("series_id")
    ]


def columns(pdf, prefix=""):
    return pdf[[prefix + axis for axis in AXES]].to_numpy()


def assert_spline(curves):
    """Assert that each column is a not-a-knot cubic spline on six evenly spaced knots."""
    u = np.linspace(0, 5, len(curves))[:, None]
    basis = np.hstack([u ** np.arange(4), np.maximum(u - [2, 3], 0) ** 3])
    assert_allclose(basis @ np.linalg.lstsq(basis, curves)[0], curves, atol=1e-8)


@parametrize_queries(
    *(query_fn for name, query_fn in QUERIES.items() if name.startswith("sensor_"))
)
def test_drops_duplicate_and_incomplete_samples(name, result, tables):
    expected = tables.sql(
        """SELECT series_id, x, y, z,
            (row_number() OVER (PARTITION BY series_id ORDER BY t) - 1)::INT AS pos
        FROM (SELECT DISTINCT * FROM sensor_samples WHERE isfinite(COLUMNS('^[xyz]$')))"""
    )
    assert_tables_equal(result.select(expected.column_names), expected)
    assert np.isfinite(columns(result.to_pandas(), "new_")).all(), name


@query(sensors.sensor_jitter)
def test_jitter_is_independent_gaussian_noise(result):
    noise = (columns(result.to_pandas(), "new_") - columns(result.to_pandas())) / 0.05
    if len(noise) > 100:
        tolerance = 5 / math.sqrt(len(noise))
        assert_allclose(noise.mean(axis=0), 0, atol=tolerance)
        assert_allclose(
            np.cov(np.hstack([noise[1:], noise[:-1]]).T),
            np.eye(6),
            atol=1.5 * tolerance,
        )
        assert (np.abs(noise) < 1).mean() == pytest.approx(0.6827, abs=tolerance)


@query(sensors.sensor_scale)
def test_scaling_uses_one_factor_per_axis(result):
    for series in split_by_series(result):
        factors = columns(series, "factor_")
        assert len(np.unique(factors)) == 3 and (np.abs(factors - 1) < 0.6).all()
        assert_allclose(columns(series, "new_"), columns(series) * factors[0])


@query(sensors.sensor_magnitude_warp)
def test_magnitude_warp_factors_follow_spline(result):
    for series in split_by_series(result):
        factors = columns(series, "factor_")
        assert_spline(factors)
        assert (factors == 1).all() == (len(series) == 1) and abs(
            factors.mean() - 1
        ) < 0.5
        assert_allclose(columns(series, "new_"), columns(series) * factors)


@query(sensors.sensor_time_warp)
def test_time_warp_increments_follow_spline(result):
    for series in split_by_series(result):
        times = columns(series, "time_")
        assert_array_equal(times[-1], len(series) - 1)
        assert_spline(np.diff(times, axis=0, prepend=0))
        for axis in AXES:
            expected = np.interp(series.pos, series[f"time_{axis}"], series[axis])
            assert_allclose(series[f"new_{axis}"], expected, atol=1e-9)


@query(sensors.sensor_rotate)
def test_rotates_by_negated_angle(result):
    for series in split_by_series(result):
        (angle,), (axis,) = series.angle.unique(), np.unique(
            columns(series, "axis_"), axis=0
        )
        assert abs(angle) < math.pi and (np.abs(axis) < 1).all()
        skew = np.cross(np.eye(3), axis / np.linalg.norm(axis))
        rotation = (
            np.eye(3) + math.sin(angle) * skew + (1 - math.cos(angle)) * skew @ skew
        )
        assert_allclose(columns(series, "new_"), columns(series) @ rotation, atol=1e-12)


@query(sensors.sensor_segment_permute)
def test_permutes_four_segments_above_min_length(result):
    for series in split_by_series(result):
        source_pos = series.source_pos.to_numpy()
        assert_array_equal(np.sort(source_pos), series.pos)
        assert_array_equal(columns(series, "new_"), columns(series)[source_pos])
        runs = np.split(source_pos, np.flatnonzero(np.diff(source_pos) != 1) + 1)
        assert (
            len(runs) == 1
            or len(series) >= 44
            and len(runs) <= 4
            and min(map(len, runs)) > 10
        )
    assert len(split_by_series(result)) < 6 or not result["pos"].equals(
        result["source_pos"]
    )


@query(sensors.sensor_random_resample)
def test_resampling_interpolates_between_sampled_points(result):
    for series in split_by_series(result):
        n_interior = max(len(series) - 2, 0)
        expected_count = n_interior * (1 - (1 - 1 / max(n_interior, 1)) ** 998)
        for axis in AXES:
            sampled = series[series[f"kept_{axis}"]]
            assert {0, len(series) - 1} <= set(sampled.pos) and len(sampled) <= 1000
            assert abs(len(sampled[1:-1]) - expected_count) <= 2 * math.sqrt(n_interior)
            expected = np.interp(series.pos, sampled.pos, sampled[axis])
            assert_allclose(series[f"new_{axis}"], expected, atol=1e-12)
