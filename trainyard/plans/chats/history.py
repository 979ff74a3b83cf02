"""Queries for conversation history and the prompts sent to the chat model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.operators.conversations import (
    truncate_at_exit,
    get_latest_replies,
    build_prompt_histories,
)
from trainyard.sources.datasets import CONVERSATIONS

# Messages prepended to every prompt.
PREAMBLE = (
    ("system", "You are a helpful assistant."),
    (
        "assistant",
        "Hello! I'm your chatbot. Ask me anything, and I'll do my best to help you.",
    ),
)


def chat_prompt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full message list sent to the model for each user message."""
    return build_prompt_histories(CONVERSATIONS.table(spark, data_dir), PREAMBLE)


def chat_latest_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest assistant message in each conversation."""
    return get_latest_replies(CONVERSATIONS.table(spark, data_dir))


def chat_cut_at_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each conversation at the user's first exit keyword."""
    return truncate_at_exit(CONVERSATIONS.table(spark, data_dir))
