"""One-step-ahead forecasts of daily time series, with a separate least-squares fit per series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    regr_intercept,
    regr_slope,
    when,
)

from trainyard.batches import to_matrix
from trainyard.operators.metrics import rmse
from trainyard.operators.series import DailySeries

# The range of the inputs must exceed this for a slope to be estimated.
_MIN_INPUT_SPAN = 1e-6


def with_forecasts(
    daily_df: DataFrame, series: DailySeries, value_col: str
) -> DataFrame:
    """Add a lag-1 linear ``forecast`` for each day, and its series' ``slope`` and ``intercept``.

    ``daily_df`` must have a ``split`` column. The regression is fitted on scaled training values,
    and all outputs are in the original units. A near-constant series falls back to a naive forecast
    (the previous value) with a null slope. The forecast is null for rows without a lag window and
    for series without any training pairs.
    """
    lagged_df = series.scale(daily_df, value_col).withColumn(
        "input", series.lags("scaled", 1)[0]
    )
    train_input = when(col("split") == "train", col("input"))
    fitted_df = lagged_df.withColumns(
        {
            "slope": series.over_series(regr_slope("scaled", train_input)),
            "intercept": series.over_series(regr_intercept("scaled", train_input)),
            "reach": series.over_series(F.max(train_input))
            - series.over_series(F.min(train_input)),
        }
    )
    has_slope = col("reach") * col("span") > _MIN_INPUT_SPAN
    estimate = when(has_slope, expr("slope * input + intercept")).when(
        ~has_slope, col("input")
    )
    return fitted_df.select(
        *daily_df.columns,
        series.unscale(estimate).alias("forecast"),
        when(has_slope, col("slope")).alias("slope"),
        when(has_slope, expr("intercept * span + (1 - slope) * low")).alias(
            "intercept"
        ),
    )


def with_autoregressive_forecasts(
    daily_df: DataFrame, series: DailySeries, value_col: str, steps: int
) -> DataFrame:
    """Add a daily ``forecast`` from a per-series autoregression on the previous ``steps`` days.

    Forecasts are null unless the series has more training windows than coefficients.
    """

    def fit_predict(group: pa.Table) -> pa.Table:
        has_window = group["lags"].is_valid().to_numpy()
        inputs = np.column_stack(
            [to_matrix(group["lags"].drop_null()), has_window[has_window]]
        )
        is_train = group["split"].to_numpy()[has_window] == "train"
        estimates = np.full(len(group), np.nan)
        if is_train.sum() > steps + 1:
            targets = group["scaled"].to_numpy()[has_window]
            estimates[has_window] = (
                inputs @ np.linalg.lstsq(inputs[is_train], targets[is_train])[0]
            )
        return group.append_column("estimate", pa.array(estimates, from_pandas=True))

    lagged_df = series.scale(daily_df, value_col).withColumn(
        "lags", series.lags("scaled", steps)
    )
    schema = f"{lagged_df.schema.toDDL()}, estimate double"
    fitted_df = lagged_df.groupBy(series.key).applyInArrow(fit_predict, schema)
    return fitted_df.select(
        *daily_df.columns, series.unscale("estimate").alias("forecast")
    )


def compute_forecast_errors(
    forecasts: DataFrame, series: DailySeries, value_col: str
) -> DataFrame:
    """Return each series' forecast count per split, ``slope``, ``intercept`` and ``test_rmse``."""
    train, test = (
        when(col("split") == name, col("forecast")) for name in ("train", "test")
    )
    return forecasts.groupBy(series.key).agg(
        count(train).alias("n_train"),
        count(test).alias("n_test"),
        first("slope").alias("slope"),
        first("intercept").alias("intercept"),
        rmse(test, value_col).alias("test_rmse"),
    )
