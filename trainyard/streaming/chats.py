"""Maintain the history of each chat session from a stream of turns.

All writes are append-only. The stream appends each new message to a log and its digest to a list in
the state store, so the cost per turn is independent of session length. The current row for each
session is reconstructed from the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, md5, struct, to_json, when
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from trainyard.execution import materialize
from trainyard.operators.conversations import (
    MESSAGE_FIELDS,
    filter_complete_messages,
    truncate_at_exit,
    is_exit_message,
)
from trainyard.operators.ordering import collect_ordered_lists
from trainyard.session import ROCKSDB_STATE_STORE_SETTINGS, with_settings
from trainyard.sources.datasets import CONVERSATIONS
from trainyard.storage import new_scratch_folder
from trainyard.streaming.runner import read_output, read_stream, run_stream

# Very long sessions are split into buckets with separate state, which spreads them across tasks.
_TURNS_PER_BUCKET = 1024


def track_sessions(
    spark: SparkSession, turns: str, output: str, poll_seconds: int = 0
) -> DataFrame:
    """Track each session's history until an exit message closes it, and return current sessions.

    Turns may be duplicated, late or out of order.
    """
    # Only the RocksDB state store supports appending to list state.
    rocksdb_session = with_settings(spark, ROCKSDB_STATE_STORE_SETTINGS)
    turns_df = filter_complete_messages(
        read_stream(rocksdb_session, CONVERSATIONS, turns)
    )
    messages_df = (
        turns_df.mapInArrow(_deduplicate_before_shuffle, turns_df.schema)
        .withColumn("stretch", expr(f"turn DIV {_TURNS_PER_BUCKET}"))
        .withColumn("digest", md5(to_json(struct(*MESSAGE_FIELDS))))
        .withColumn("exits", is_exit_message("role", "text"))
        .groupBy("conv_id", "stretch")
        .transformWithState(
            _MessageDeduplicator(), CONVERSATIONS.schema, "Append", "None"
        )
    )
    run_stream(messages_df, output, _logged, poll_seconds=poll_seconds)
    return current_sessions(spark, output)


def _logged(messages: DataFrame) -> dict[str, DataFrameWriter]:
    return {"log": messages.write.format("parquet")}


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle so a retry storm cannot overload one task."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


class _MessageDeduplicator(StatefulProcessor):
    """Emit each message once, dropping any that sort after the earliest known exit message.

    Dropping them is safe because late data can only move the exit earlier.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._logged = handle.getListState("logged", "digest string")
        self._exit = handle.getValueState("exit", "turn long, role string, text string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        seen_digests = {digest for (digest,) in self._logged.get()}
        new_rows = {row.digest: row for row in rows if row.digest not in seen_digests}
        earliest_exit = self._exit.get() if seen_digests else None
        output_rows = []
        for row in sorted(new_rows.values(), key=_message_sort_key):
            if earliest_exit and _message_sort_key(row) > tuple(earliest_exit):
                break
            output_rows.append(row)
            if row.exits:
                self._exit.update(earliest_exit := _message_sort_key(row))
        if output_rows:
            self._logged.appendList([(row.digest,) for row in output_rows])
        return (
            Row(conv_id=r.conv_id, turn=r.turn, role=r.role, text=r.text)
            for r in output_rows
        )


def _message_sort_key(message: Row) -> tuple:
    return tuple(message[name] for name in MESSAGE_FIELDS)


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per session as of the last completed batch. Safe while the stream runs."""
    log_df = read_output(spark, output, "log", CONVERSATIONS.schema)
    exit_turn = F.min(when(is_exit_message("role", "text"), col("turn"))).alias(
        "exit_turn"
    )
    truncated_df = truncate_at_exit(log_df).selectExpr(
        "conv_id", "message_no", "struct(role, text) AS history"
    )
    histories_df = collect_ordered_lists(
        materialize(truncated_df), ["history"], ["message_no"], ["conv_id"]
    )
    return (
        log_df.groupBy("conv_id")
        .agg(exit_turn)
        .join(histories_df, "conv_id", "left")
        .withColumn("history", coalesce("history", array()))
        .selectExpr(
            "conv_id",
            "exit_turn IS NOT NULL AS closed",
            "exit_turn",
            "size(history) AS n_messages",
            "history",
        )
    )


def chat_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all turns and return each session's history and whether it is closed."""
    return track_sessions(
        spark, CONVERSATIONS.path(data_dir), new_scratch_folder(spark, "sessions")
    )
