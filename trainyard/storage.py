"""Utilities for the cluster's shared file system.

Nothing here deletes or overwrites data. Content that changes over time, such as model checkpoints
and stored tables, is written to versioned directories, and readers use the latest version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute path without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a hidden staging directory, then rename that directory to ``path``.

    A job that fails mid-write leaves no partial output at ``path``, so it is safe to retry.
    """
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    staging_dir = f"{target_path.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    write(staging_dir)
    if not fs.rename(_get_filesystem_and_path(spark, staging_dir)[1], target_path):
        raise OSError(f"could not publish {staging_dir} as {path}")


def list_partition_numbers(
    spark: SparkSession, parent_dir: str, partition_key: str
) -> list[int]:
    """Return the values N of the ``parent_dir/partition_key=N`` directories, sorted numerically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, parent_dir)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    matches = (
        re.fullmatch(rf"{re.escape(partition_key)}=(\d+)", name) for name in names
    )
    return sorted(int(match[1]) for match in matches if match)
