"""Parse per-movie rating files: an ``id:`` header followed by ``user,rating,date`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    octet_length,
    regexp_extract,
    split,
    when,
)

from trainyard.execution import repartition_if_small, get_parallelism
from trainyard.functions.core import prevent_inlining
from trainyard.functions.dates import date_to_epoch
from trainyard.functions.text import WHITESPACE
from trainyard.sources.datasets import RATING_FILES

_HEADER_PATTERN = r"\A([0-9]{1,18}):\z"
_RATING_PATTERN = (
    r"\A[0-9]{1,18},[0-9]+(?:\.[0-9]+)?,(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
)

# Large files (very popular movies) are chunked and repartitioned so they are parsed in parallel.
_LARGE_FILE_BYTES = 1 << 20
_LINES_PER_CHUNK = 4096


def parse_rating_files(files: DataFrame) -> DataFrame:
    """Return one row per non-blank, non-header ``line``, with its ``status`` and parsed values.

    The status is 'ok', 'bad_line', or 'bad_file' if the file has no header. ``movie_id``,
    ``user_id``, ``rating`` and ``rated_at`` are null unless the status is 'ok'.
    """
    is_large = octet_length("rating_file") > _LARGE_FILE_BYTES
    large_file_chunks = _split_into_chunks(files.filter(is_large)).repartition(
        get_parallelism(files.sparkSession)
    )
    lines = (
        _split_into_chunks(repartition_if_small(files.filter(~is_large)))
        .unionByName(large_file_chunks)
        .selectExpr(
            "file_id", "header", "first_no", "posexplode(lines) AS (offset, line)"
        )
        .withColumn("line_no", expr("first_no + offset"))
        .withColumn("line", prevent_inlining(_trim_whitespace(col("line"))))
        .filter("line != '' AND (line_no > 1 OR header IS NULL)")
    )
    is_well_formed = col("header").isNotNull() & col("line").rlike(_RATING_PATTERN)
    return (
        lines.withColumn("fields", when(is_well_formed, split("line", ",")))
        .withColumn("rated_at", date_to_epoch(col("fields")[2]))
        .selectExpr(
            "file_id",
            "line_no",
            """CASE WHEN header IS NULL THEN 'bad_file' WHEN rated_at IS NULL THEN 'bad_line'
               ELSE 'ok' END AS status""",
            "nvl2(rated_at, header, NULL) AS movie_id",
            "nvl2(rated_at, bigint(fields[0]), NULL) AS user_id",
            "nvl2(rated_at, double(fields[1]), NULL) AS rating",
            "rated_at",
            "line",
        )
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split files into chunks of ``lines``, each with its first line number and header movie id."""
    header = regexp_extract(
        _trim_whitespace(col("lines")[0]), _HEADER_PATTERN, 1
    ).try_cast("long")
    return (
        files.selectExpr("movie_id AS file_id", r"split(rating_file, '\n') AS lines")
        .withColumn("header", header)
        .selectExpr(
            "*", f"explode(sequence(1, size(lines), {_LINES_PER_CHUNK})) AS first_no"
        )
        .selectExpr(
            "file_id",
            "header",
            "first_no",
            f"slice(lines, first_no, {_LINES_PER_CHUNK}) AS lines",
        )
    )


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITESPACE))


def rating_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all per-movie rating files into one table with a validation status per line."""
    return parse_rating_files(RATING_FILES.table(spark, data_dir)).drop("line")
