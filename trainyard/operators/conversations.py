"""Operators for chat logs: tables with ``conv_id``, ``turn``, ``role`` and ``text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from trainyard.execution import materialize, get_parallelism
from trainyard.functions.core import ColumnOrName, as_column, collection_literal
from trainyard.operators.ordering import with_position, with_running_sums

EXIT_WORDS = ("exit", "quit", "bye")

# Message fields, in sort key order.
MESSAGE_FIELDS = ("turn", "role", "text")

_MESSAGE_LIST_TYPE = "array<struct<role: string, text: string>>"
_MESSAGES_PER_TASK_ROW = 32


def filter_complete_messages(turns: DataFrame) -> DataFrame:
    """Select the message columns and drop rows with a null in any of them."""
    return turns.select("conv_id", *MESSAGE_FIELDS).dropna()


def is_exit_message(
    role: ColumnOrName, text: ColumnOrName, exit_words: Sequence[str] = EXIT_WORDS
) -> Column:
    """Check for a user message that contains an exit word as a case-insensitive substring."""
    pattern = "(?i)" + "|".join(rf"\Q{word}\E" for word in exit_words)
    return (as_column(role) == "user") & as_column(text).rlike(pattern)


def collect_message_log() -> Column:
    """Aggregate a conversation's distinct messages into a sorted array."""
    return sort_array(collect_set(struct(*MESSAGE_FIELDS)))


def drop_turn_numbers(messages: ColumnOrName) -> Column:
    """Convert a message log to the input format of chat models: role and text only."""
    return transform(messages, lambda message: message.dropFields("turn"))


def get_latest_replies(turns: DataFrame) -> DataFrame:
    """Return the ``turn`` and ``reply`` of each conversation's latest assistant message.

    If there is none, ``reply`` is an empty string.
    """
    latest_reply = """max(if(
        role = 'assistant' AND turn IS NOT NULL AND text IS NOT NULL, struct(turn, text), NULL))"""
    return (
        turns.groupBy("conv_id")
        .agg(expr(latest_reply).alias("newest"))
        .selectExpr("conv_id", "newest.turn", "coalesce(newest.text, '') AS reply")
    )


def truncate_at_exit(
    turns: DataFrame, exit_words: Sequence[str] = EXIT_WORDS
) -> DataFrame:
    """Return distinct messages before each conversation's first exit, numbered by ``message_no``."""
    messages = materialize(filter_complete_messages(turns).distinct())
    counters = {
        "seen": lit(1),
        "exits": is_exit_message("role", "text", exit_words).cast("int"),
    }
    return (
        with_running_sums(messages, counters, MESSAGE_FIELDS, ["conv_id"])
        .filter("exits = 0")
        .selectExpr("conv_id", "int(seen - 1) AS message_no", *MESSAGE_FIELDS)
    )


def build_prompt_histories(
    turns: DataFrame, preamble: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build ``messages`` for each user message: the preamble plus the history up to that message.

    The last prompt contains the whole conversation, so collecting it needs no more memory than one
    output row. However, output size is quadratic in conversation length, so messages are packed
    into blocks and each block is replicated to the ranges of prompts that include it. Both blocks
    and prompt ranges are repartitioned to spread a long conversation across many tasks.
    """
    block_size = _MESSAGES_PER_TASK_ROW
    num_partitions = get_parallelism(turns.sparkSession)
    messages = materialize(filter_complete_messages(turns).distinct())
    prompt_ranges = (
        with_position(messages, MESSAGE_FIELDS, ["conv_id"], size="n_messages")
        .withColumn("block", expr(f"int(position - position % {block_size})"))
        .repartition(num_partitions, "conv_id", "block")
        .groupBy("conv_id", "block", "n_messages")
        .agg(collect_message_log().alias("part"))
        .withColumn(
            "start",
            expr(f"explode(sequence(block, int(n_messages) - 1, {block_size}))"),
        )
        .repartition(num_partitions, "conv_id", "start")
        .groupBy("conv_id", "start")
        .agg(expr("flatten(sort_array(collect_list(struct(block, part))).part) AS log"))
    )
    preamble_col = collection_literal(
        [{"role": role, "text": text} for role, text in preamble], _MESSAGE_LIST_TYPE
    )
    history = drop_turn_numbers(expr("slice(log, 1, message_no + 1)"))
    return (
        prompt_ranges.withColumn(
            "message_no", expr("explode(sequence(start, size(log) - 1))")
        )
        .filter("log[message_no].role = 'user'")
        .select(
            "conv_id",
            "message_no",
            expr("log[message_no].turn AS turn"),
            concat(preamble_col, history).alias("messages"),
        )
    )
