"""Build training batches for a masked language model from token ids (Devlin et al., 2019)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    floor,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    zip_with,
)

from trainyard.functions.arrays import pad_right
from trainyard.functions.core import let_bind, integer_divide
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.operators.ordering import with_random_position

START_ID, PAD_ID, END_ID, UNKNOWN_ID, FIRST_WORD_ID = range(5)


@dataclass(frozen=True)
class MaskingConfig:
    """Model input format and token masking probabilities."""

    vocabulary_size: int = 50_265
    sequence_length: int = 512
    chosen_share: float = 0.15
    random_share: float = 0.1
    unchanged_share: float = 0.1

    @property
    def mask_id(self) -> int:
        """The mask token id, which is the last id in the vocabulary."""
        return self.vocabulary_size - 1

    @property
    def word_count(self) -> int:
        """The vocabulary size excluding special tokens."""
        return self.mask_id - FIRST_WORD_ID

    @property
    def max_tokens(self) -> int:
        """The maximum sequence length excluding the start and end tokens."""
        return self.sequence_length - 2


def mask_tokens(
    df: DataFrame, ids_col: str, rng: KeyedRandom, config: MaskingConfig
) -> DataFrame:
    """Add the model inputs ``src_tokens`` and targets ``tgt_tokens``.

    At least one token per sequence is selected. Each selected token is masked, replaced with a
    random word or left unchanged. The target is ``PAD_ID`` at all other positions.
    """
    expected_count = size(ids_col) * config.chosen_share
    num_selected = greatest(
        floor(expected_count + rng.fork("count").uniform()), lit(1)
    ).cast("int")

    def build_targets(sort_keys: Column) -> Column:
        return let_bind(
            try_element_at(sort_array(sort_keys), num_selected),
            lambda cutoff: zip_with(
                ids_col,
                sort_keys,
                lambda token, sort_key: when(sort_key <= cutoff, token).otherwise(
                    PAD_ID
                ),
            ),
        )

    def build_input_token(target: Column, position: Column) -> Column:
        sample = rng.fork("fate").uniform(position)
        random_word = (
            rng.fork("word").below(config.word_count, position) + FIRST_WORD_ID
        )
        return (
            when(
                (target == PAD_ID) | (sample < config.unchanged_share),
                get(ids_col, position),
            )
            .when(sample > 1 - config.random_share, random_word.cast("int"))
            .otherwise(config.mask_id)
        )

    def add_special_tokens(prefix_id: int, tokens: Column, suffix_id: int) -> Column:
        return concat(array(lit(prefix_id)), tokens, array(lit(suffix_id)))

    sort_keys = transform(ids_col, lambda _, position: rng.bits(position))
    return df.withColumn("tgt_tokens", let_bind(sort_keys, build_targets)).withColumns(
        {
            "src_tokens": add_special_tokens(
                START_ID, transform("tgt_tokens", build_input_token), END_ID
            ),
            "tgt_tokens": add_special_tokens(PAD_ID, col("tgt_tokens"), PAD_ID),
        }
    )


def assign_shuffled_batches(
    df: DataFrame, key: str, ids_col: str, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``batch_no`` and ``longest``, the maximum sequence length in that batch."""
    return (
        with_random_position(df, key, seed, position="batch_no")
        .withColumn("batch_no", integer_divide("batch_no", batch_size))
        .withColumn(
            "longest", F.max(size(ids_col)).over(Window.partitionBy("batch_no"))
        )
    )


def pad_sequences(df: DataFrame, length: Column) -> DataFrame:
    """Right-pad ``src_tokens`` and ``tgt_tokens`` to ``length`` and add ``attention_mask``."""
    attention_mask = array_repeat(lit(1), size("src_tokens"))
    return df.withColumns(
        {
            "src_tokens": pad_right("src_tokens", length, PAD_ID),
            "tgt_tokens": pad_right("tgt_tokens", length, PAD_ID),
            "attention_mask": pad_right(attention_mask, length, 0),
        }
    )
