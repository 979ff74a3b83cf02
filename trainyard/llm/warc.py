"""Read and write WARC records as rows of ``archive``, ``offset`` and binary ``record``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    url_decode,
    when,
    xxhash64,
)

from trainyard.execution import lookup_table
from trainyard.operators.ordering import with_running_sums

_VERSION_START = "WARC/1."
_RECORD_END = "\r\n\r\n"
_VERSION_LINE = f"{_VERSION_START}1\r\n"
_HEADER_TEMPLATE = (
    "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n"
)


def pack_pages(
    pages: DataFrame, captured_at: str, records_per_archive: int = 1000
) -> DataFrame:
    """Serialise pages as resource records in archives of about ``records_per_archive`` records.

    Returns ``archive``, ``offset``, ``record`` and ``page_id``. A null ``html`` becomes an empty
    body and a null ``url`` becomes 'about:blank'. Line breaks are stripped from URLs. Duplicate
    rows are kept, each page is one record regardless of size, and empty input gives no records.
    """
    pages = pages.filter("page_id IS NOT NULL")
    archive_id = pmod(
        xxhash64("page_id"), lit(pages.count() // records_per_archive + 1)
    )
    body = coalesce("html", lit(""))
    target_uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\r\n]", "")
    header = format_string(
        _HEADER_TEMPLATE, "page_id", lit(captured_at), target_uri, octet_length(body)
    )
    record = concat(lit(_VERSION_LINE), header, body, lit(_RECORD_END)).cast("binary")
    records = pages.select(
        format_string("pages-%06d.warc", archive_id).alias("archive"),
        record.alias("record"),
        "page_id",
    )
    archive_window = Window.partitionBy("archive").orderBy("page_id", "record")
    preceding_rows = archive_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce(F.sum(octet_length("record")).over(preceding_rows), lit(0))
    return records.select("archive", offset.alias("offset"), "record", "page_id")


def write_archives(
    records: DataFrame,
    path: str,
    compress: bool = True,
    partition_cols: Sequence[str] = (),
) -> None:
    """Write each archive as one file, sorted by offset, in an ``archive=<name>`` partition.

    ``partition_cols``, such as a replica name, add parent partition directories. Spark's text
    writer copies the bytes unchanged and appends the two line breaks that end every record.
    """
    content = expr(
        f"string(substring(record, 1, octet_length(record) - {len(_RECORD_END)}))"
    )
    sorted_df = records.repartition("archive").sortWithinPartitions(
        *partition_cols, "archive", "offset"
    )
    writer = sorted_df.select(*partition_cols, "archive", content).write.partitionBy(
        *partition_cols, "archive"
    )
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression="gzip" if compress else "none", lineSep=_RECORD_END
    )


def read_archives(
    spark: SparkSession,
    path: str,
    projection: Callable[[Column], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Recursively read WARC 1.0 or 1.1 files, either plain or multi-member gzip (``.gz``).

    The archive name comes from the ``archive=<name>`` directory, or else from the file name without
    ``.gz``. Offsets count uncompressed bytes, so compressed and plain replicas compare equal. An
    unreadable gzip stream raises an error. ``projection`` maps ``record`` to the columns that
    replace it, such as a digest; only those are then stored and shuffled to compute the offsets.

    Files are split on version lines rather than by declared lengths, so large files are read in
    parallel and a corrupt header does not hide later records. A body containing a version line is
    split there too, consistently across replicas. Bytes before the first such line form one record.
    """
    partition_value = url_decode(
        regexp_extract("_metadata.file_path", "/archive=([^/]+)/[^/]+$", 1)
    )
    file_name = regexp_replace("_metadata.file_name", r"\.gz$", "")
    chunk = col("value").cast("binary")

    def project(record: Column) -> Column:
        columns = projection(record) if projection else {"record": record}
        return struct(*(column.alias(name) for name, column in columns.items()))

    # A chunk that lacks the rest of a version line may be a preamble before the first record.
    may_be_preamble = ~substring(chunk, 2, 2).eqNullSafe(b"\r\n")
    chunks = spark.read.text(
        path, lineSep=_VERSION_START, recursiveFileLookup=True
    ).select(
        coalesce(nullif(partition_value, lit("")), file_name).alias("archive"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        octet_length(chunk).cast("long").alias("size"),
        project(concat(lit(_VERSION_START.encode()), chunk)).alias("whole"),
        when(may_be_preamble, project(chunk)).alias("leading"),
    )
    delimiter_len = len(_VERSION_START)
    chunks_with_ends = with_running_sums(
        lookup_table(chunks),
        {"end": col("size") + delimiter_len},
        ["split", "serial"],
        ["archive"],
    )
    return (
        chunks_with_ends.withColumn(
            "offset", col("end") - col("size") - 2 * delimiter_len
        )
        .filter("offset >= 0 OR size > 0")
        .withColumn("whole", expr("if(offset < 0, coalesce(leading, whole), whole)"))
        .selectExpr("archive", "greatest(offset, 0) AS offset", "whole.*")
    )


def record_id(record: Column) -> Column:
    """Extract a record's WARC-Record-ID, or null if it is missing or malformed."""
    extracted_id = regexp_extract(
        record.cast("string"), r"(?i)\r\nWARC-Record-ID: *<([!-=?-~]+)>", 1
    )
    return nullif(extracted_id, lit(""))
