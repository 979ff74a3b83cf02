"""Moving between Arrow batches and numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trainyard.execution import get_parallelism

_PACKED_DTYPE = "<f4"
_VALUES_PER_CHUNK = 1 << 21
_VALUES_PER_SEGMENT = 1 << 14
_SEGMENT_SCHEMA = "start long, terms binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long, non-null arrays, or of ``packed`` ones, as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(b"".join(vectors.to_pylist()), _PACKED_DTYPE)
    width = len(values) // max(len(vectors), 1)
    return values.astype(np.float64, copy=False).reshape(len(vectors), width)


def pack_vector(vector: Column) -> Column:
    """A vector as the bytes of its single-precision values. Null stays null.

    Parquet handles an array value by value, so long vectors are far faster to store this way.
    """

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        rows = iter(to_matrix(vectors.drop_null()).astype(_PACKED_DTYPE))
        present = vectors.is_valid().to_pylist()
        return pa.array(
            [next(rows).tobytes() if given else None for given in present], pa.binary()
        )

    return pack(vector)


def packed_norm(vector: Column) -> Column:
    """The Euclidean length of a ``packed`` vector, and 0 for null."""

    @arrow_udf("double")
    def norm(vectors: pa.Array) -> pa.Array:
        lengths = np.zeros(len(vectors))
        present = np.asarray(vectors.is_valid())
        lengths[present] = np.linalg.norm(to_matrix(vectors.drop_null()), axis=1)
        return pa.array(lengths)

    return norm(vector)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_slices(rows: int, width: int) -> Iterator[slice]:
    """Runs of rows that keep a matrix of the given width small."""
    step = max(_VALUES_PER_CHUNK // max(width, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its task, and would keep all it ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sum_over_partitions(
    df: DataFrame,
    contribute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Add up one vector of ``size`` numbers per partition, such as a gradient.

    Unless all those vectors together are small, they are cut into stripes that the executors add
    up, so that only the total is collected.
    """

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_into_segments(
            contribute(batch for batch in batches if batch.num_rows), size
        )

    workers = get_parallelism(df.sparkSession)
    return _total(
        df.coalesce(workers).mapInArrow(stripes, _SEGMENT_SCHEMA), workers, size
    )


def _split_into_segments(vector: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    terms = np.ravel(vector)
    for start in range(0, size, _VALUES_PER_SEGMENT):
        yield _make_segment_batch(start, terms[start : start + _VALUES_PER_SEGMENT])


def _total(parts: DataFrame, vectors: int, size: int) -> np.ndarray:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _make_segment_batch(start, terms)
            for start, terms in _sum_segments(batches).items()
        )

    if vectors * size > _VALUES_PER_CHUNK:
        parts = parts.repartition("start").mapInArrow(merge, _SEGMENT_SCHEMA)
    total = np.zeros(size)
    for start, terms in _sum_segments(parts.toArrow().to_batches()).items():
        total[start : start + len(terms)] = terms
    return total


def _make_segment_batch(start: int, terms: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "terms": [terms.astype(np.float64).tobytes()]}
    )


def _sum_segments(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for start, terms in zip(batch["start"].to_pylist(), batch["terms"].to_pylist()):
            sums[start] = sums.get(start, 0) + np.frombuffer(terms)
    return sums
