"""Readers for the source file formats. None of them uses schema inference."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    url_decode,
    when,
)

from trainyard.execution import lookup_table, materialize
from trainyard.functions.labels import folder_label, name_prefix_label
from trainyard.operators.ordering import with_running_sums
from trainyard.storage import absolute_path

# Escape sequences for characters that would break the label list's one-name-per-line format.
LABEL_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = False,
    separator: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with columns in ``schema`` order. Quotes inside a field are escaped by doubling.

    ``multi_line`` allows line breaks in fields, but limits parallelism to one task per file.
    """
    return spark.read.csv(
        path,
        schema,
        separator,
        encoding,
        escape='"',
        header=header,
        multiLine=multi_line,
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines. Fields that are missing or have the wrong type are null."""
    return spark.read.json(path, schema)


def with_line_numbers(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Add 1-based line numbers to a file scan, ordered by file path and position in the file.

    Spark recomputes file splits for every scan based on the current parallelism. The scan is
    therefore materialized so that the rows and the per-split counts use the same splits.
    """
    split_keys = ["_file", "_start"]
    tagged_df = materialize(
        scan_df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    splits_df = tagged_df.groupBy(split_keys).agg(
        F.min("_serial").alias("_first"), count("*").alias("_n")
    )
    offsets_df = with_running_sums(
        materialize(splits_df), {"_end": col("_n")}, split_keys
    ).selectExpr(*split_keys, "_end - _n + 1 - _first AS _shift")
    line_number = (col("_serial") + col("_shift")).alias(column_name)
    return tagged_df.join(lookup_table(offsets_df), split_keys).select(
        line_number, *scan_df.columns
    )


def read_whole_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """Read each text file under ``directory`` as one row of ``file_name`` and ``text``."""
    files_df = spark.read.text(
        directory, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select("_metadata.file_name", col("value").alias("text"))


def read_wiki_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read XML dumps as ``page_id`` and ``page_xml`` rows. Large dumps are read in parallel."""
    return (
        spark.read.text(path, lineSep="</page>")
        .filter(col("value").contains("<page>"))
        .selectExpr(
            "try_cast(regexp_extract(value, '<id>([0-9]+)</id>') AS long) AS page_id",
            "substring(value, instr(value, '<page>')) || '</page>' AS page_xml",
        )
    )


def read_label_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse one file of 'code name' lines into ``class_id`` (the line index) and ``name``."""
    lines_df = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", "\r?\n"))
    )
    name = expr("substring(col, instr(col, ' ') + 1)")
    for character, escape in reversed(LABEL_ESCAPES.items()):
        name = replace(name, lit(escape), lit(character))
    return lines_df.filter("col != ''").select(
        col("pos").alias("class_id"), name.alias("name")
    )


def read_labelled_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``label`` and ``sentence`` by splitting each line on its first tab."""
    fields = split("value", "\t", 2)
    return spark.read.text(path).select(
        fields[0].alias("label"), get(fields, 1).alias("sentence")
    )


def read_rating_triples(
    spark: SparkSession,
    path: str,
    separator: str = "\t",
    positions: Sequence[int] = (0, 1, 2),
    pattern: str = "*",
) -> DataFrame:
    """Read ``user_id``, ``movie_id`` and ``rating`` from the given field ``positions`` of each line.

    A line with fewer than three fields fails the job, since it indicates a corrupt file.
    """
    fields = split("value", rf"\Q{separator}\E")
    error_message = concat(
        lit("a rating needs three fields, but a line reads: "), "value"
    )
    validated_fields = when(size(fields) >= 3, fields).otherwise(
        raise_error(error_message)
    )
    user_id, movie_id, rating = (col("fields")[position] for position in positions)
    return (
        spark.read.text(path, pathGlobFilter=pattern)
        .select(validated_fields.alias("fields"))
        .select(
            user_id.cast("long").alias("user_id"),
            movie_id.cast("long").alias("movie_id"),
            rating.cast("double").alias("rating"),
        )
    )


def scan_labelled_files(
    spark: SparkSession, root: str, pattern: str = "*", label_from: str = "folder"
) -> DataFrame:
    """Return each file's ``file_path`` (relative to ``root``), ``label`` and binary ``content``.

    The content is read only if it is used. The label is the top-level directory, or the file name
    prefix with ``label_from='name'``.
    """
    extract_label = {"folder": folder_label, "name": name_prefix_label}[label_from]
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path = _relative_path(spark, root, col("path"))
    return files_df.select(
        path.alias("file_path"), extract_label(path).alias("label"), "content"
    )


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decode all files under ``root`` into ``height``, ``width``, ``channels`` and ``pixels``.

    An unreadable file keeps its ``file_path`` and has nulls in all other columns.
    """

    @arrow_udf("array<smallint>")
    def bgr_to_rgb(data: pa.Array, channels: pa.Array) -> pa.Array:
        """Convert the decoder's BGR(A) channel order to RGB(A)."""
        images = []
        for image_bytes, num_channels in zip(data.to_pylist(), channels.to_pylist()):
            channel_order = [2, 1, 0, 3][:num_channels] if num_channels > 1 else [0]
            pixels = np.frombuffer(image_bytes, np.uint8).reshape(
                -1, len(channel_order)
            )
            images.append(pixels[:, channel_order].astype(np.int16).ravel())
        return pa.array(images, pa.list_(pa.int16()))

    image_columns = {
        "height": col("height"),
        "width": col("width"),
        "channels": col("nChannels"),
        "pixels": bgr_to_rgb("data", "nChannels"),
    }
    file_uri = url_decode(replace("origin", lit("+"), lit("%2B")))
    images_df = spark.read.load(root, "image", recursiveFileLookup=True).select(
        "image.*"
    )
    return images_df.select(
        _relative_path(spark, root, file_uri).alias("file_path"),
        *(
            when(col("height") > 0, column).alias(name)
            for name, column in image_columns.items()
        ),
    )


def _relative_path(spark: SparkSession, root: str, file_uri: Column) -> Column:
    """Convert a file URI to a path relative to ``root``."""
    path = regexp_replace(file_uri, "^[^:/]+:(//[^/]*)?", "")
    return substr(path, lit(len(absolute_path(spark, root).rstrip("/")) + 2))
