"""Row numbers, running sums and sliding windows that stay parallel on skewed groups.

A plain window sends a whole group to one task. Here the rows are range-partitioned into *slices* of
about equal size, and the window runs per group and slice. A *piece* is the part of a split group
that lies in one slice. There are at most two pieces per slice, so their totals can be collected and
added back as offsets. The rows themselves need one shuffle and no joins.

The input is also scanned for its keys beforehand, so it must be deterministic, and should be
materialized if it is costly to compute. ``order_by`` is ascending and must be unique in a group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from trainyard.execution import estimate_size_bytes, get_parallelism
from trainyard.functions.core import (
    ColumnOrName,
    as_column,
    collection_literal,
    integer_divide,
)
from trainyard.functions.draws import KeyedRandom

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 1 << 15
_SAMPLED_KEYS_PER_SLICE = 16
_MAX_BOUNDARY_LENGTH = 200
_LARGE_TABLE_BYTES = 1 << 30
_ROWS_PER_BLOCK = 4096

_SLICE, _PIECE = "_slice", "_piece"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each entry of ``values``, add its running sum ``name`` and group total ``name_total``."""
    return _compute_running_sums(
        _slice_if_skewed(df, order_by, by), values, order_by, by
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based row number per group as ``position``, and optionally the group's ``size``."""
    return _counts_to_positions(
        with_running_sums(df, {"_rows": lit(1)}, order_by, by), position, size
    )


def with_random_position(
    df: DataFrame,
    key: str,
    seed: int,
    position: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Number all rows from 0 in a random order that depends only on ``key`` and ``seed``."""
    sort_key = KeyedRandom(seed, "position", key).bits()
    slice_bits = (_slice_count(df) - 1).bit_length()
    # The sort keys are uniformly distributed, so their top bits give equal slices without sampling.
    top_bits = shiftright(sort_key, 64 - slice_bits) + (1 << (slice_bits - 1))
    sliced = df.withColumns(dict.fromkeys((_SLICE, _PIECE), top_bits.cast("int")))
    counted = _compute_running_sums(sliced, {"_rows": lit(1)}, [sort_key, key], by=())
    return _counts_to_positions(counted, position, size)


def with_trailing_window(
    df: DataFrame,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int,
    by: Sequence[str] = (),
    position: str = "position",
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``reach`` rows, such as lags.

    ``position`` comes from ``with_position``. Each group is processed in blocks, and the last
    rows of a block are replicated into the next one so that the window frames are complete.
    """
    own_block = integer_divide(position, rows_per_block)
    last_block = integer_divide(col(position) + reach, rows_per_block)
    window = Window.partitionBy("_block", *by).orderBy(position)
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(dict(columns(window)))
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def collect_ordered_lists(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with each of ``columns`` collected into an ordered array.

    A large group is sorted and aggregated per slice, so that the final task only concatenates a few
    sorted arrays. The whole output row must still fit in that task's memory.
    """
    sliced = _slice_if_skewed(df, order_by, by)
    slice_keys = [] if sliced is df else [_SLICE]

    def collect_sorted(
        input_df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> DataFrame:
        entry = struct(*sort_keys, *(name for name in columns if name not in sort_keys))
        collected = input_df.groupBy(*group_keys).agg(
            sort_array(collect_list(entry)).alias("_entries")
        )
        return collected.select(
            *group_keys, *(col("_entries")[name].alias(name) for name in columns)
        )

    partial_lists = collect_sorted(sliced, [*by, *slice_keys], order_by)
    if not slice_keys:
        return partial_lists
    return collect_sorted(partial_lists, by, slice_keys).withColumns(
        {name: flatten(name) for name in columns}
    )


def assign_batches(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    batch_size: int,
    drop_last: bool = False,
) -> DataFrame:
    """Add a 0-based ``batch_no``. ``drop_last`` drops the last batch if it is incomplete."""
    numbered = with_position(df, order_by, position="_position", size="_size")
    batch_no = integer_divide("_position", batch_size)
    if drop_last:
        numbered = numbered.filter(batch_no < integer_divide("_size", batch_size))
    return numbered.withColumn("batch_no", batch_no).drop("_position", "_size")


def cap_per_class(
    df: DataFrame, label: str, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each class."""
    numbered = with_position(df, order_by, [label], position="_position")
    return numbered.filter(col("_position") < limit).drop("_position")


def shuffle_rows(
    df: DataFrame, key: str, seed: int, partitions: int | None = None
) -> DataFrame:
    """Randomly repartition and reorder the rows. By default Spark chooses the partition count."""
    rng = KeyedRandom(seed, "shuffle", key)
    partition_key = rng.fork("partition").bits()
    partitioned = (
        df.repartition(partition_key)
        if partitions is None
        else df.repartition(partitions, partition_key)
    )
    return partitioned.sortWithinPartitions(rng.bits(), key)


def _counts_to_positions(
    counted: DataFrame, position: str, size: str | None
) -> DataFrame:
    columns = {position: col("_rows") - 1} | (
        {size: col("_rows_total")} if size else {}
    )
    return counted.withColumns(columns).drop("_rows", "_rows_total")


def _slice_count(df: DataFrame) -> int:
    return min(_SLICES_PER_PARTITION * get_parallelism(df.sparkSession), _MAX_SLICES)


def _group_key(by: Sequence[str]) -> Column:
    return struct(*by) if by else struct(lit(0).alias("everything"))


def _slice_if_skewed(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Add slice and piece ids, unless a sample shows that no group is large enough to split.

    The piece id is null for groups that contain no slice boundary.
    """
    group = _group_key(by)
    sort_columns = list(map(as_column, order_by))
    if df.select(sort_columns[-1]).dtypes[0][1] == "string":
        # Truncate to keep boundaries short. Equal prefixes share a slice and are fully sorted there.
        sort_columns[-1] = substring(sort_columns[-1], 1, _MAX_BOUNDARY_LENGTH)
    key = struct(
        group.alias("group"),
        *(c.alias(f"order_{i}") for i, c in enumerate(sort_columns)),
    )
    keys = df.select(key.alias("key"))
    boundaries = _compute_slice_boundaries(keys, _slice_count(df))
    if not any(
        first.group == third.group for first, third in zip(boundaries, boundaries[2:])
    ):
        return df

    boundaries_json = lit(f"[{','.join(boundary.key for boundary in boundaries)}]")
    bounds = sort_array(
        from_json(
            boundaries_json, ArrayType(keys.schema[0].dataType), _LOSSLESS_JSON_OPTIONS
        )
    )
    # Binary search for the number of boundaries <= key. One projection per step keeps it in
    # generated code, whereas a lambda would be interpreted and twenty times slower.
    sliced = df.withColumn(_SLICE, lit(0))
    slice_id = col(_SLICE)
    for step in reversed(range(len(boundaries).bit_length())):
        candidate_id = slice_id + (1 << step)
        should_advance = get(bounds, candidate_id - 1) <= key
        sliced = sliced.withColumn(
            _SLICE, when(should_advance, candidate_id).otherwise(slice_id)
        )

    in_lower_bound_group = get(bounds, slice_id - 1)["group"] == group
    in_upper_bound_group = get(bounds, slice_id)["group"] == group
    piece_id = when(in_lower_bound_group, 2 * slice_id).when(
        in_upper_bound_group, 2 * slice_id + 1
    )
    return sliced.withColumn(_PIECE, piece_id)


def _compute_slice_boundaries(keys: DataFrame, num_slices: int) -> list[Row]:
    """Return about ``num_slices`` keys and their groups as JSON, evenly spaced in sort order."""
    sample_size = num_slices * _SAMPLED_KEYS_PER_SLICE
    if estimate_size_bytes(keys) > _LARGE_TABLE_BYTES:
        # Downsample first, or each of the many partitions would send a full-size sample.
        keys = keys.sample(min(1.0, 2 * sample_size / max(keys.count(), 1)), seed=0)
    sample = (
        keys.orderBy(xxhash64("key"))
        .limit(sample_size)
        .orderBy("key")
        .select(
            to_json("key", _LOSSLESS_JSON_OPTIONS).alias("key"),
            to_json("key.group").alias("group"),
        )
        .collect()
    )
    stride = max(len(sample) // num_slices, 1)
    return sample[stride::stride]


def _compute_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
) -> DataFrame:
    offsets: dict[str, tuple[Column, Column]] = {}
    if _SLICE in df.columns:
        offsets = _piece_offsets(df, values, by)
        by = [_SLICE, *by]

    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, value in values.items():
        running_offset, total_offset = offsets.get(name, (0, 0))
        sum_expr = F.sum(coalesce(value, lit(0)))
        sums[name] = sum_expr.over(running_window) + running_offset
        sums[f"{name}_total"] = sum_expr.over(full_window) + total_offset
    return df.withColumns(sums).drop(_SLICE, _PIECE)


def _piece_offsets(
    sliced: DataFrame, values: Mapping[str, Column], by: Sequence[str]
) -> dict[str, tuple[Column, Column]]:
    """Return each value's sum over the preceding pieces of a row's group, and over all its other pieces."""
    # Avoid a filter here: predicate pushdown would inline every step of the binary search into it.
    is_split = col(_PIECE).isNotNull()
    totals = (
        sliced.groupBy(_PIECE, when(is_split, _group_key(by)).alias("_group"))
        .agg(
            *(
                F.sum(when(is_split, value)).alias(name)
                for name, value in values.items()
            )
        )
        .withColumn("_group", to_json("_group", _LOSSLESS_JSON_OPTIONS))
    )
    pieces = sorted(row for row in totals.collect() if row[_PIECE] is not None)
    length = pieces[-1][_PIECE] + 1 if pieces else 0

    offsets = {}
    for name in values:
        running_offsets, total_offsets, group_sums = (
            [0] * length,
            [0] * length,
            defaultdict(int),
        )
        for piece in pieces:
            running_offsets[piece[_PIECE]] = group_sums[piece["_group"]]
            group_sums[piece["_group"]] += piece[name] or 0
        for piece in pieces:
            total_offsets[piece[_PIECE]] = group_sums[piece["_group"]] - (
                piece[name] or 0
            )
        array_type = f"array<{totals.schema[name].dataType.simpleString()}>"
        offsets[name] = tuple(
            coalesce(get(collection_literal(sums, array_type), _PIECE), lit(0))
            for sums in (running_offsets, total_offsets)
        )
    return offsets
