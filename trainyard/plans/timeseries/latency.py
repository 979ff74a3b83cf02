"""Monitor the request latency of the scoring services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import materialize
from trainyard.functions.core import is_finite
from trainyard.operators.series import with_moving_means
from trainyard.sources.datasets import REQUESTS


def request_latency_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-request trailing mean and cumulative mean latency per route at each request."""
    request_log = REQUESTS.table(spark, data_dir).select(
        "request_id", "route", "received_at", "latency_ms"
    )
    requests = materialize(request_log.filter(is_finite("latency_ms")).distinct())
    moving_means = with_moving_means(
        requests, "latency_ms", ["received_at", "request_id"], by=["route"]
    )
    return moving_means.select("request_id", "route", "trailing_mean", "running_mean")
