"""Character-level text encodings for models without a word vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    instr,
    lit,
    reverse,
    split,
    substring,
    transform,
    when,
)

from trainyard.functions.arrays import pad_right
from trainyard.functions.core import ColumnOrName
from trainyard.functions.text import lower_ascii

# The 69-character vocabulary, in id order.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789-,;.!?:'\"/\\|_@#$%^&*~`+ =<>()[]{}"

# Input length of the character-level CNNs in Zhang, Zhao and LeCun (2015).
WINDOW_LENGTH = 1014


def char_window(text: ColumnOrName, length: int = WINDOW_LENGTH) -> Column:
    """Build the model input: the first ``length`` code points, ASCII-lowercased and reversed."""
    return reverse(lower_ascii(substring(text, 1, length)))


def _alphabet_indexes(text: ColumnOrName, alphabet: str) -> Column:
    """Return the 1-based alphabet index of each code point, or 0 if it is not in the alphabet."""
    alphabet_col = lit(alphabet)
    return when(
        F.length(text) > 0,
        transform(split(text, ""), lambda char: instr(alphabet_col, char)),
    ).otherwise(array())


def char_ids(
    text: ColumnOrName,
    length: int = WINDOW_LENGTH,
    alphabet: str = ALPHABET,
    first_id: int = 1,
) -> Column:
    """Encode text as exactly ``length`` ids, numbered from ``first_id``.

    Unknown characters and padding are encoded as 0.
    """
    ids = _alphabet_indexes(text, alphabet)
    if first_id != 1:
        ids = transform(
            ids, lambda index: when(index > 0, index + (first_id - 1)).otherwise(0)
        )
    return pad_right(ids, length, 0).cast("array<smallint>")


def char_one_hot(text: ColumnOrName, alphabet: str = ALPHABET) -> Column:
    """Return the sorted nonzero indexes of the flattened position-by-alphabet one-hot matrix."""
    indexes = transform(
        _alphabet_indexes(text, alphabet),
        lambda index, position: when(index > 0, position * len(alphabet) + index - 1),
    )
    return array_compact(indexes)
