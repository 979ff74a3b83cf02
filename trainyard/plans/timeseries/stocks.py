"""Forecast each stock's mean price for the next trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from trainyard.functions.core import row_mean
from trainyard.models.forecaster import (
    compute_forecast_errors,
    with_autoregressive_forecasts,
    with_forecasts,
)
from trainyard.operators.series import DailySeries
from trainyard.sources.datasets import STOCK_PRICES
from trainyard.sources.sinks import write_report, write_table
from trainyard.storage import new_scratch_folder

STOCK_SERIES = DailySeries("ticker", "trade_date")
WINDOW_LENGTHS = (1, 5)


def daily_prices(quotes: DataFrame, test_share: float = 0.3) -> DataFrame:
    """Return one row per ticker and day, with its mean OHLC ``price`` and its ``split``."""
    mean_price = row_mean(["open_price", "high_price", "low_price", "close_price"])
    daily_df = quotes.select("ticker", "trade_date", mean_price.alias("price")).dropna()
    return STOCK_SERIES.split(
        daily_df.dropDuplicates(["ticker", "trade_date"]), test_share
    )


def forecast_stocks(
    spark: SparkSession, prices: str, output: str, test_share: float = 0.3
) -> DataFrame:
    """Write the actual and forecast daily prices, and report the test error per ticker."""
    daily_df = daily_prices(STOCK_PRICES.read(spark, prices), test_share)
    forecasts = write_table(
        with_forecasts(daily_df, STOCK_SERIES, "price"), f"{output}/forecasts"
    )
    write_report(
        compute_forecast_errors(forecasts, STOCK_SERIES, "price"), output, "errors"
    )
    return forecasts.select(*daily_df.columns, "forecast")


def stock_forecast_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's actual prices with its train and test forecasts."""
    return forecast_stocks(
        spark, STOCK_PRICES.path(data_dir), new_scratch_folder(spark, "forecasts")
    )


def stock_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear fit and test error for each stock with a non-constant price."""
    forecasts = with_forecasts(
        daily_prices(STOCK_PRICES.table(spark, data_dir)), STOCK_SERIES, "price"
    )
    return compute_forecast_errors(forecasts, STOCK_SERIES, "price").filter(
        "slope IS NOT NULL"
    )


def stock_weekly_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's actual prices with autoregressive forecasts from five daily lags."""
    daily_df = daily_prices(STOCK_PRICES.table(spark, data_dir))
    return with_autoregressive_forecasts(daily_df, STOCK_SERIES, "price", steps=5)


def stock_lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supervised examples with each day's scaled price as target and its lags as features."""
    scaled = STOCK_SERIES.scale(
        daily_prices(STOCK_PRICES.table(spark, data_dir)), "price"
    )
    lag_windows = (
        struct(
            lit(steps).alias("steps"), STOCK_SERIES.lags("scaled", steps).alias("lags")
        )
        for steps in WINDOW_LENGTHS
    )
    return (
        scaled.withColumn("windows", array(*lag_windows))
        .select("*", inline("windows"))
        .filter("lags IS NOT NULL")
        .selectExpr(
            "ticker", "steps", "trade_date", "split", "lags", "scaled AS target"
        )
    )
