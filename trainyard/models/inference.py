"""Batch inference on a column with externally trained models, such as pretrained networks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from trainyard.batches import from_matrix, to_matrix
from trainyard.functions.core import ColumnOrName

_ALPHABET_SIZE = len(string.ascii_lowercase)


def batch_infer(
    load_model: Callable[[], Callable], inputs: ColumnOrName, batch_size: int = 64
) -> Column:
    """Return each row's model output, such as an embedding or class scores, as an array of doubles.

    ``load_model`` runs once per task. The model it returns is called with up to ``batch_size``
    inputs (a matrix for an array column, otherwise a list) and must return one row per input.
    """

    @arrow_udf("array<double>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            values = (
                to_matrix(batch) if pa.types.is_list(batch.type) else batch.to_pylist()
            )
            starts = range(0, len(values), batch_size)
            outputs = np.concatenate(
                [model(values[start : start + batch_size]) for start in starts]
            )
            yield from_matrix(outputs.astype(np.float64).reshape(len(values), -1))

    return infer(inputs)


def letter_pair_counts(text: ColumnOrName) -> Column:
    """Embed text as case-insensitive ASCII letter bigram counts, which need no model weights.

    Returns null for text with no letter bigrams.
    """

    def count_bigrams(encoded: bytes | None) -> np.ndarray:
        # Setting bit 5 lowercases a letter; every other byte ends up outside 0..25.
        codes = (np.frombuffer(encoded or b"", np.uint8) | 0x20) - np.uint8(ord("a"))
        is_letter = codes < _ALPHABET_SIZE
        bigram_ids = codes[:-1].astype(np.int64) * _ALPHABET_SIZE + codes[1:]
        return np.bincount(
            bigram_ids[is_letter[:-1] & is_letter[1:]], minlength=_ALPHABET_SIZE**2
        )

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        counts = np.array(
            list(map(count_bigrams, texts.cast(pa.binary()).to_pylist())),
            dtype=np.float32,
        )
        return from_matrix(counts).take(
            pa.array(np.arange(len(texts)), mask=~counts.any(axis=1))
        )

    return embed(text)
