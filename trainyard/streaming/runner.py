"""Run streaming queries with exactly-once output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, current_timestamp

from trainyard.execution import run_concurrently, materialize, get_parallelism
from trainyard.sources.datasets import REQUESTS, Dataset, is_parquet_table
from trainyard.storage import exists, list_partition_numbers, is_file, publish

# Maps a micro-batch to writers keyed by output name, each fully configured except for its path.
OutputWriterFactory = Callable[[DataFrame], Mapping[str, DataFrameWriter]]

# Limits micro-batch input per task so that a backlog is processed incrementally.
_BYTES_PER_TASK = 128 << 20

# By default Spark ignores a file that is delivered more than a week after it was written.
_MAX_FILE_AGE = "3650d"


def read_stream(spark: SparkSession, dataset: Dataset, path: str) -> DataFrame:
    """Read a Parquet table or JSON Lines directory as a stream, using the dataset's schema."""
    file_format = "parquet" if is_parquet_table(path) else "json"
    if is_file(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.option(
            "maxBytesPerTrigger", get_parallelism(spark) * _BYTES_PER_TASK
        )
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(path, file_format, dataset.schema)
    )


def read_request_stream(spark: SparkSession, path: str, *routes: str) -> DataFrame:
    """Read the stream of requests for the given routes, including redelivered duplicates."""
    return read_stream(spark, REQUESTS, path).filter(col("route").isin(*routes))


def deduplicate_requests(
    requests_df: DataFrame, retention_days: float | None = None
) -> DataFrame:
    """Deduplicate requests by ``request_id``, no matter how late they or their duplicates arrive.

    This keeps state for every id. ``retention_days`` bounds the state by expiring ids that long
    after arrival. No request is lost, but a duplicate that arrives after expiry is processed again.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["request_id"], return_index=True)[1])

    # Streaming deduplication runs after the shuffle, where a retry storm would overload one task.
    pre_deduplicated_df = requests_df.mapInArrow(
        deduplicate_within_batches, requests_df.schema
    )
    if retention_days is None:
        return pre_deduplicated_df.dropDuplicates(["request_id"])
    return (
        pre_deduplicated_df.withColumn("_arrival", current_timestamp())
        .withWatermark(
            "_arrival", f"{timedelta(retention_days).total_seconds():.0f} seconds"
        )
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("_arrival")
    )


def run_stream(
    stream_df: DataFrame,
    output: str,
    build_writers: OutputWriterFactory,
    mode: str = "append",
    poll_seconds: int = 0,
) -> None:
    """Write each micro-batch's outputs to ``output/<name>/batch=N``.

    Returns once all available input is processed, or keeps polling if ``poll_seconds`` is set.
    Writes are idempotent: each directory is published atomically, and a batch that is replayed
    after a failure writes only the missing directories.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also commits its state, which is required even on replay.
        writers = build_writers(_rebind_to_session(spark, materialize(batch_df)))
        writers_by_path = {
            f"{output}/{name}/batch={batch_id}": writer
            for name, writer in writers.items()
        }
        missing_paths = (path for path in writers_by_path if not exists(spark, path))
        run_concurrently(
            spark,
            *(
                partial(publish, spark, path, writers_by_path[path].save)
                for path in missing_paths
            ),
        )

    stream_writer = stream_df.writeStream.outputMode(mode).foreachBatch(write_batch)
    if poll_seconds:
        stream_writer = stream_writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        stream_writer = stream_writer.trigger(availableNow=True)
    stream_writer.start(checkpointLocation=f"{output}/progress").awaitTermination()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the job's own SparkSession.

    A stateful stream runs in a cloned session with adaptive query execution disabled, where joins
    cannot split the skewed partition of a hot key.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    rebound_df = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df


def read_output(
    spark: SparkSession,
    output: str,
    name: str,
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all rows written so far to ``output/name``, with the ``batch`` partition column."""
    schema = f"{schema}, batch long"
    if not list_partition_numbers(spark, f"{output}/{name}", "batch"):
        return spark.createDataFrame([], schema)
    return spark.read.load(f"{output}/{name}", file_format, schema)
