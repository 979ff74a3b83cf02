"""Skew-tolerant grouping, for data where one hot key may hold a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from trainyard.batches import release_memory
from trainyard.execution import get_parallelism
from trainyard.llm.texts import iter_equal_runs, mix_hashes

Records = dict[str, np.ndarray]

_RECORDS_PER_BUCKET = 400_000
_MAX_BROADCAST_ROWS = 500_000
# Duplicate status within a batch: first occurrence of a repeated hash, or a later occurrence.
_REPEATED, _FOLLOWS = 1, 2


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is low. Expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def with_group_minima(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add the minimum of each of ``values`` per ``key``, along with a ``shard`` column.

    Rows are salted by ``id`` to handle skew, so the task that combines a group receives only one
    partial aggregate per shard.
    """
    sharded = df.withColumn(
        "shard", pmod(xxhash64("id"), lit(get_parallelism(df.sparkSession)))
    )
    minima = (
        sharded.groupBy(key, "shard")
        .agg(*(F.min(value).alias(name) for name, value in values.items()))
        .withColumns(
            {name: F.min(name).over(Window.partitionBy(key)) for name in values}
        )
    )
    return sharded.join(minima, [key, "shard"])


def pack_int_column(values: np.ndarray) -> bytes:
    """Delta-encode integers and split them into byte planes, which compress well in a shuffle."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    return deltas.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_int_column(packed: bytes, dtype: str) -> np.ndarray:
    """Decode the output of ``pack_int_column`` into integers of the given numpy ``dtype``."""
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), dtype).cumsum(dtype=dtype)


@dataclass(frozen=True)
class RecordExchange:
    """Hash-partitions large volumes of records into ``buckets`` by the key that ``route`` returns.

    ``fields`` maps field names to numpy dtypes. Records are shuffled in a packed columnar format,
    one row per sender and destination. Each sender has at most ``fan_out`` destinations, to keep
    those rows large. With more buckets than that, the shuffle takes multiple hops, each narrowing
    a record's bucket range.
    """

    fields: dict[str, str]
    buckets: int
    route: Callable[[Records], np.ndarray]
    fan_out: int = 512

    @property
    def schema(self) -> str:
        """The DDL schema of packed records."""
        return ", ".join(["bucket long", *(f"{name} binary" for name in self.fields)])

    def pack(self, records: Records, hop: int = 0) -> pa.Table:
        """Pack records into one row per bucket range, sent to a pseudorandom bucket in that range."""
        span = self._spans()[hop]
        hashes = mix_hashes(self.route(records).astype(np.uint64))
        range_ids = (hashes % self.buckets // span).astype(
            np.min_scalar_type(self.buckets // span)
        )
        order = np.argsort(range_ids, kind="stable")
        groups = [
            order[start:stop] for start, stop in iter_equal_runs(range_ids[order])
        ]

        def choose_bucket(indices: np.ndarray) -> int:
            first_bucket = int(range_ids[indices[0]]) * span
            return first_bucket + int(hashes[indices].sum()) % min(
                span, self.buckets - first_bucket
            )

        packed = {"bucket": pa.array(map(choose_bucket, groups), pa.int64())}
        for name, dtype in self.fields.items():
            values = records[name].astype(dtype, copy=False)
            packed[name] = pa.array(
                [pack_int_column(values[indices]) for indices in groups], pa.binary()
            )
        return pa.table(packed)

    def gather(
        self, packed: DataFrame, to_table: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle packed records and convert each bucket to rows of ``schema`` with ``to_table``."""
        for hop in range(1, len(self._spans())):
            packed = self._per_bucket(packed, partial(self.pack, hop=hop), self.schema)
        return self._per_bucket(packed, to_table, schema)

    def _spans(self) -> list[int]:
        """Return the number of buckets per range after each hop."""
        n_hops = max(math.ceil(math.log(self.buckets, self.fan_out)), 1)
        return [
            math.ceil(self.buckets ** (1 / n_hops)) ** remaining
            for remaining in reversed(range(n_hops))
        ]

    def _per_bucket(
        self, packed: DataFrame, to_table: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        def process_bucket(bucket: pa.Table) -> pa.Table:
            def unpack_field(name: str, dtype: str) -> np.ndarray:
                chunks = bucket[name].to_pylist()
                return np.concatenate(
                    [unpack_int_column(chunk, dtype) for chunk in chunks]
                )

            result = to_table(
                {name: unpack_field(name, dtype) for name, dtype in self.fields.items()}
            )
            release_memory()
            return result

        return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


@dataclass(frozen=True)
class DuplicateFinder:
    """Finds records whose hash occurs more than once in a large volume of small records.

    ``fields`` maps field names to numpy dtypes and must include an ``id`` and a hash: ``key`` and
    optionally ``check``. Records are shuffled in a packed columnar format, into buckets sized for
    the ``expected`` record count. Each batch detects its own duplicates map-side and sends only one
    record per hash to that hash's bucket, so a hot hash does not cause skew. ``spare_first``
    excludes each hash's first occurrence, ordered by ``id`` and ``position``.
    """

    fields: dict[str, str]
    expected: int
    spare_first: bool = False

    def find(
        self,
        df: DataFrame,
        to_records: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
        to_table: Callable[[Records], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``to_records`` to ``df`` and return the duplicates, converted by ``to_table``."""

        def get_partition_key(records: Records) -> np.ndarray:
            return np.where(
                records["standing"] == _FOLLOWS, records["id"], records["key"]
            )

        buckets = self.expected // _RECORDS_PER_BUCKET + 1
        exchange = RecordExchange(
            self.fields | {"standing": "i1"}, buckets, get_partition_key
        )

        def flag_and_pack(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for raw_records in to_records(batches):
                records = {
                    name: raw_records[name].astype(dtype)
                    for name, dtype in self.fields.items()
                }
                if len(records["key"]):
                    records["standing"] = np.select(
                        self._compare(records), [_FOLLOWS, _REPEATED]
                    )
                    yield from exchange.pack(records).to_batches()

        def select_duplicates(records: Records) -> pa.Table:
            is_duplicate = self._compare(records)[1] | (records["standing"] > 0)
            return to_table({name: records[name][is_duplicate] for name in self.fields})

        return exchange.gather(
            df.mapInArrow(flag_and_pack, exchange.schema), select_duplicates, schema
        )

    def _compare(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: later occurrences of a hash, and records to report as duplicates."""
        order = np.argsort(records["key"])
        same_hash = np.diff(records["key"][order]) == 0
        order = order[np.append(same_hash, False) | np.append(False, same_hash)]
        sort_fields = [
            name for name in ("position", "id", "check", "key") if name in records
        ]
        order = order[np.lexsort([records[name][order] for name in sort_fields])]
        same_hash = np.diff(records["key"][order]) == 0
        if "check" in records:
            same_hash &= np.diff(records["check"][order]) == 0
        is_later_occurrence = np.zeros(len(records["key"]), bool)
        is_later_occurrence[order[1:][same_hash]] = True
        is_duplicate = is_later_occurrence.copy()
        if not self.spare_first:
            is_duplicate[order[:-1][same_hash]] = True
        return is_later_occurrence, is_duplicate
