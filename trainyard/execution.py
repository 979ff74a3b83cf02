"""DataFrame execution helpers for checkpointing, parallelism and bounded collects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trainyard.storage import new_scratch_folder, get_shared_folder

Result = TypeVar("Result")

# Upper bound on the size of class lists and per-class statistics, which are collected and broadcast.
MAX_CLASSES = 100_000

# Below this input size per core, a scan has so few row groups that most cores would be idle.
_SMALL_INPUT_BYTES_PER_CORE = 32 << 20

_MAX_CONCURRENT_JOBS = 16


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join as Parquet in the shared directory.

    This gives Spark accurate size statistics before it plans the join. The table is broadcast only
    if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled,
    which lets adaptive query execution split skewed partitions.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "lookup")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the core count and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input that is large or has many files already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
