"""Build Spark sessions with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state holds every request id and message, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files from the shared directory once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_STORE_SETTINGS,
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "trainyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``RECOMMENDED_SETTINGS``."""
    builder = SparkSession.builder.appName(name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with SQL ``settings`` applied. The original is unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(key) or key in settings:
            new_session.conf.set(key, value)
    return new_session
