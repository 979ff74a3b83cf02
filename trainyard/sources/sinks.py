"""Output writers. Each one fails if its path exists, so earlier output is never overwritten."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import create_local_df
from trainyard.functions.core import ColumnOrName
from trainyard.sources.files import LABEL_ESCAPES
from trainyard.storage import is_write_complete, publish


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and read it back, so downstream steps can use it without recomputing."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def get_or_create_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building it first unless a previous run completed the write."""
    if is_write_complete(spark, path):
        return spark.read.parquet(path)
    df = build_fn()
    publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    header: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV that round-trips through ``read_delimited``, preserving surrounding whitespace."""
    df.write.partitionBy(*partition_by).csv(
        path,
        sep=separator,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one JSON object per row."""
    df.write.partitionBy(*partition_by).json(path, ignoreNullFields=False)


def write_lines(
    df: DataFrame, line_col: ColumnOrName, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one line of UTF-8 text per row."""
    df.select(*partition_by, line_col).write.partitionBy(*partition_by).text(path)


def write_label_list(
    spark: SparkSession, class_names: Sequence[str], path: str
) -> None:
    """Write class names in the format that ``read_label_list`` expects."""
    escaped_names = (
        name.translate(str.maketrans(LABEL_ESCAPES)) for name in class_names
    )
    text = "\n".join(
        f"c{class_id} {name}" for class_id, name in enumerate(escaped_names)
    )
    write_lines(create_local_df(spark, [(text,)], "text string"), "text", path)


def write_report(summary_df: DataFrame, output: str, name: str) -> None:
    """Write a job's summary metrics as JSON Lines under ``output/reports/name``."""
    write_json_lines(summary_df, f"{output}/reports/{name}")


def quarantine(rejected_df: DataFrame, output: str) -> None:
    """Write a job's rejected input rows to ``output/quarantine``."""
    rejected_df.write.parquet(f"{output}/quarantine")
