"""Column functions for normalising and tokenising plain text."""

from __future__ import annotations

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    trim,
    when,
    zip_with,
)

from trainyard.functions.core import ColumnOrName, as_column, let_bind

# Code point ranges with the Unicode White_Space property.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code) for first, last in _WHITESPACE_RANGES for code in range(first, last + 1)
)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def join_texts(separator: str, *texts: ColumnOrName) -> Column:
    """Concatenate strings. Unlike in ``concat_ws``, a null counts as empty and keeps its separator."""
    return concat_ws(separator, *map(or_empty, texts))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z only, so the string length never changes."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of Unicode whitespace with a single space, and trim."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, pad punctuation with spaces, and remove separators and double quotes."""
    return lower(regexp_replace(translate(text, ',:;"', "   "), r"['.()!?]", " $0 "))


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Apply NFKD and drop non-ASCII characters, so 'é' becomes 'e' and '№' becomes 'No'.

    Spark has no Unicode normalisation, so this uses a UDF. Only non-ASCII values are sent to Python.
    """

    @arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        folded = (
            text and unicodedata.normalize("NFKD", text).encode("ascii", "ignore")
            for text in texts.to_pylist()
        )
        return pa.array(folded, pa.string())

    text = as_column(text)
    return coalesce(fold(when(octet_length(text) > F.length(text), text)), text)


def tokens(text: ColumnOrName, separators: str = "") -> Column:
    """Split text into non-empty tokens on ASCII whitespace and any of the ``separators``."""
    escaped_separators = "".join(
        rf"\x{{{ord(separator):x}}}" for separator in separators
    )
    return regexp_extract_all(text, lit(rf"[^\s{escaped_separators}]+"), 0)


def tokenize_letters(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of ASCII letters. Any other character is a delimiter."""
    return regexp_extract_all(lower_ascii(text), lit("[a-z]+"), 0)


def tokenize_words(text: ColumnOrName) -> Column:
    """Like ``tokenize_letters``, but strip apostrophes first so that "don't" stays one token."""
    return tokenize_letters(regexp_replace(text, "['’]", ""))


def word_bigrams(words: ColumnOrName) -> Column:
    """Return the space-joined bigrams of an array of words."""

    def build_bigrams(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        first_words = F.slice(words, 1, count)
        second_words = F.slice(words, 2, count)
        return zip_with(
            first_words,
            second_words,
            lambda first, second: concat_ws(" ", first, second),
        )

    return let_bind(as_column(words), build_bigrams)


def char_ngrams(text: ColumnOrName, min_n: int, max_n: int, of: str = ".") -> Column:
    """Return all overlapping n-grams of ``min_n`` to ``max_n`` code points that match ``of``."""
    patterns = (f"(?s)(?=({of}{{{length}}}))." for length in range(min_n, max_n + 1))
    return concat(*(regexp_extract_all(text, lit(pattern), 1) for pattern in patterns))


def subword_ngrams(words: ColumnOrName, min_n: int = 3, max_n: int = 6) -> Column:
    """Return the character n-grams of an array of words, with '<' and '>' as boundary markers."""
    marked_words = concat(lit("<"), array_join(words, "> <"), lit(">"))
    return char_ngrams(marked_words, min_n, max_n, of="[^ ]")


def format_labelled_line(
    label: ColumnOrName, *fields: ColumnOrName, prefix: str = "__label__"
) -> Column:
    """Format a text classifier training line: ``__label__N , field , field ``.

    Commas and line breaks in the fields are replaced with spaces, so nothing needs quoting.
    """
    prefixed_label = concat(lit(prefix), as_column(label).cast("string"))
    cleaned_fields = (regexp_replace(field, "[,\r\n]", " ") for field in fields)
    return concat(join_texts(" , ", prefixed_label, *cleaned_fields), lit(" "))
