"""Read and write token ids as Simple-8b compressed binary files, sorted by document id.

A file is a sequence of little-endian 64-bit integers:

    header      magic, CRC-32 of the sections, first and last doc_id, and the number of tokens,
                documents, blocks, words and escapes
    doc ids     one per document, ascending
    bounds      each document's start token offset, followed by the end offset of the last
    offsets     each block's token, word and escape offsets, followed by the totals
    words       the packed token ids
    escapes     the token ids that do not fit in a word
    trailer     eight fixed bytes

Files go through Spark's own writer, so each is committed atomically on any file system, even when
tasks are retried. A Parquet index records each file's document range and global token offset.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring

from trainyard.execution import (
    collect_bounded,
    estimate_size_bytes,
    lookup_table,
    get_parallelism,
)
from trainyard.llm.grouping import broadcast_if_small
from trainyard.llm.memo import Sequences, sequences_to_binary
from trainyard.llm.simple8b import PackedIntegers
from trainyard.llm.texts import (
    LARGE_CHUNK_BYTES,
    select_document_texts,
    id_chunks,
    counts_to_offsets,
    iter_equal_runs,
    iter_text_chunks,
    select_token_sequences,
)
from trainyard.operators.ordering import with_running_sums

MAGIC, TRAILER = b"S8BTOK01", "S8B-END\n"
TOKENS_PER_FILE = 1 << 24

_SUMMARY_FIELDS = ("first_doc_id", "last_doc_id", "n_tokens", "n_documents")
_HEADER_DTYPE = np.dtype(
    [("magic", "S8")]
    + [
        (name, "<i8")
        for name in ("crc", *_SUMMARY_FIELDS, "n_blocks", "n_words", "n_escapes")
    ]
)
_SUMMARY_SCHEMA = "file string, " + ", ".join(
    f"{name} long" for name in _SUMMARY_FIELDS
)
# Small enough for a batch's arrays to fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 18
_MAX_FILES_PER_RANGE = 10_000
_MIN_RANGE_BYTES = 1 << 20

# The document ids and token sequences for a chunk of consecutive documents.
Run = tuple[np.ndarray, Sequences]


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files and their index.

    Rows with a null ``doc_id`` are dropped. Null texts and arrays are treated as empty, duplicate
    rows are preserved, and an empty input gives an empty directory. Files roll over once they reach
    ``tokens_per_file``, but a document is never split. A corrupt file raises ``ValueError``.
    """

    spark: SparkSession
    folder: str

    def write(self, encoded: DataFrame, tokens_per_file: int = TOKENS_PER_FILE) -> None:
        """Write the ``token_ids`` of each ``doc_id``. Token ids may be any 64-bit integers."""
        self._write(select_token_sequences(encoded), id_chunks, tokens_per_file)

    def write_texts(
        self,
        docs: DataFrame,
        tokenize: Callable[[pa.Array], Sequences],
        tokens_per_file: int = TOKENS_PER_FILE,
    ) -> None:
        """Tokenize and write each ``text``, sorting first to avoid shuffling unpacked token ids."""

        def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Run]:
            for chunk in iter_text_chunks(batches, LARGE_CHUNK_BYTES):
                yield chunk["doc_id"].to_numpy(), tokenize(chunk["text"])

        self._write(select_document_texts(docs), tokenize_batches, tokens_per_file)

    def index(self) -> DataFrame:
        """Return the document id range, counts and ``start`` token offset of each ``file``."""
        schema = f"{_SUMMARY_SCHEMA}, start long"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/index")

    def read(self, doc_ids: range | None = None, as_bytes: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Given a ``doc_ids`` range, only matching files are opened and only matching blocks decoded.
        ``as_bytes`` returns the token ids as little-endian uint32 bytes instead of an array.
        """
        index = self.index()
        paths = [f"{self.folder}/tokens"]
        if doc_ids is not None:
            index = index.filter(
                f"last_doc_id >= {doc_ids.start} AND first_doc_id < {doc_ids.stop}"
            )
            file_names = collect_bounded(
                index.select("file"), _MAX_FILES_PER_RANGE, "files in a range"
            )
            paths = [f"{self.folder}/tokens/{name}" for (name,) in file_names]
        token_ids_type = "binary" if as_bytes else "array<long>"
        documents = self._contents(paths).mapInArrow(
            partial(_iter_document_batches, doc_ids, as_bytes),
            f"file string, doc_id long, place long, n_tokens long, token_ids {token_ids_type}",
        )
        return documents.join(
            broadcast_if_small(index.select("file", "start")), "file"
        ).selectExpr("doc_id", "start + place AS start", "n_tokens", "token_ids")

    def _write(
        self, df: DataFrame, to_runs: Callable[..., Iterator[Run]], tokens_per_file: int
    ) -> None:
        def encode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"file": [data]})
                for data in _iter_file_contents(to_runs(batches), tokens_per_file)
            )

        # The text writer emits each row's bytes verbatim and appends the trailer as the line separator.
        contents = (
            _range_partition_by_doc_id(df)
            .mapInArrow(encode_files, "file binary")
            .selectExpr("string(file)")
        )
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{self.folder}/tokens", lineSep=TRAILER
        )

        headers = self._contents([f"{self.folder}/tokens"]).withColumn(
            "content", substring("content", 1, _HEADER_DTYPE.itemsize)
        )
        summaries = lookup_table(headers.mapInArrow(_summaries, _SUMMARY_SCHEMA))
        sum_columns = {"stop": col("n_tokens")}
        order_by = ["first_doc_id", "last_doc_id", "file"]
        with_offsets = with_running_sums(summaries, sum_columns, order_by)
        index = with_offsets.selectExpr(*summaries.columns, "stop - n_tokens AS start")
        index.write.parquet(f"{self.folder}/index")

    def _contents(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], "file string, content binary")
        files = self.spark.read.format("binaryFile").load(paths).filter("length > 0")
        return files.select(col("_metadata.file_name").alias("file"), "content")


def _range_partition_by_doc_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, computing the boundaries from the id column alone.

    Spark's built-in range partitioning would read every text a second time for sampling.
    """
    n_ranges = min(
        get_parallelism(df.sparkSession),
        estimate_size_bytes(df) // _MIN_RANGE_BYTES + 2,
    )
    df = df.withColumn("place", col("doc_id").cast("double"))
    quantiles = df.approxQuantile(
        "place", [n / n_ranges for n in range(1, n_ranges + 1)], 0.05 / n_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles[:-1]) or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        df
    )
    partitioned = bucketed.repartitionById(len(splits) - 1, expr("int(range)")).drop(
        "place", "range"
    )
    return partitioned.sortWithinPartitions(*partitioned.columns)


def _iter_file_contents(runs: Iterable[Run], tokens_per_file: int) -> Iterator[bytes]:
    """Serialize runs of documents and yield the bytes of each file, excluding the trailer."""
    parts, token_count = [], 0
    for doc_ids, (bounds, token_ids) in runs:
        for start, stop in iter_equal_runs(
            (token_count + bounds[:-1]) // tokens_per_file
            + bounds[:-1] // _TOKENS_PER_BATCH
        ):
            batch_bounds = bounds[start : stop + 1]
            packed = PackedIntegers.of(token_ids[batch_bounds[0] : batch_bounds[-1]])
            parts.append((doc_ids[start:stop].copy(), np.diff(batch_bounds), packed))
            token_count += batch_bounds[-1] - batch_bounds[0]
            if token_count >= tokens_per_file:
                yield _serialize_file(*zip(*parts))
                parts = []
                token_count = token_count % tokens_per_file
    if parts:
        yield _serialize_file(*zip(*parts))


def _serialize_file(
    doc_id_parts: Iterable[np.ndarray],
    length_parts: Iterable[np.ndarray],
    packed_parts: Iterable[PackedIntegers],
) -> bytes:
    doc_ids = np.concatenate(doc_id_parts)
    bounds = counts_to_offsets(np.concatenate(length_parts))
    offsets, words, escapes = PackedIntegers.joined(packed_parts)
    arrays = doc_ids, bounds, offsets, words.view(np.int64), escapes
    sections = [section.astype("<i8", copy=False) for section in arrays]
    crc = reduce(lambda acc, section: zlib.crc32(section, acc), sections, 0)
    counts = bounds[-1], len(doc_ids), len(offsets) - 1, len(words), len(escapes)
    header = np.array((MAGIC, crc, doc_ids[0], doc_ids[-1], *counts), _HEADER_DTYPE)
    return b"".join([header.tobytes(), *sections])


def parse_file(
    content: bytes | memoryview, file_name: str
) -> tuple[np.ndarray, np.ndarray, PackedIntegers]:
    """Validate a token file and return its document ids, token bounds and packed token ids."""
    header = _parse_header(content, file_name)
    body = content[_HEADER_DTYPE.itemsize : -len(TRAILER)]
    if zlib.crc32(body) != header["crc"]:
        raise ValueError(f"{file_name} is damaged")
    n_docs = header["n_documents"]
    section_sizes = n_docs, n_docs + 1, 3 * (header["n_blocks"] + 1), header["n_words"]
    values = np.frombuffer(body, "<i8")
    doc_ids, bounds, offsets, words, escapes = np.split(
        values, np.cumsum(section_sizes)
    )
    return (
        doc_ids,
        bounds,
        PackedIntegers(offsets.reshape(-1, 3), words.view("<u8"), escapes),
    )


def _parse_header(content: bytes | memoryview, file_name: str) -> np.void:
    if len(content) < _HEADER_DTYPE.itemsize or bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError(f"{file_name} is not a token file")
    return np.frombuffer(content, _HEADER_DTYPE, 1)[0]


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = np.array(
            [_parse_header(row["content"], row["file"]) for row in batch.to_pylist()]
        )
        yield pa.record_batch(
            {"file": batch["file"], **{name: headers[name] for name in _SUMMARY_FIELDS}}
        )


def _iter_document_batches(
    wanted: range | None, as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
            doc_ids, bounds, packed = parse_file(
                memoryview(content.as_buffer()), file_name
            )
            if wanted is not None:
                doc_start, doc_stop = doc_ids.searchsorted([wanted.start, wanted.stop])
                doc_ids = doc_ids[doc_start:doc_stop]
                bounds = bounds[doc_start : doc_stop + 1]
            for start, stop in iter_equal_runs(bounds[:-1] // _TOKENS_PER_BATCH):
                batch_bounds = bounds[start : stop + 1]
                sequences = batch_bounds - batch_bounds[0], packed.values(
                    batch_bounds[0], batch_bounds[-1]
                )
                if as_bytes:
                    token_ids = sequences_to_binary(sequences).cast(pa.binary())
                else:
                    token_ids = pa.ListArray.from_arrays(*sequences)
                columns = [
                    pa.repeat(file_name, len(token_ids)),
                    doc_ids[start:stop],
                    batch_bounds[:-1],
                ]
                column_names = ["file", "doc_id", "place", "n_tokens", "token_ids"]
                yield pa.record_batch(
                    [*columns, np.diff(batch_bounds), token_ids], column_names
                )
