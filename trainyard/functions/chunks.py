"""Recursive text chunking on paragraph, line and word boundaries."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from trainyard.functions.core import ColumnOrName
from trainyard.functions.text import WHITESPACE

# Paragraph, line and word boundaries, in priority order.
SEPARATORS = ("\n\n", "\n", " ")


def _split_recursively(
    text: str, size: int, overlap: int, separators: Sequence[str]
) -> Iterator[str]:
    """Split before the highest-priority separator found, and greedily merge splits into chunks."""
    found_separators = [separator for separator in separators if separator in text]
    if len(text) < size or not found_separators:
        starts = range(0, max(len(text) - overlap, 1), size - overlap)
        yield from (text[start : start + size] for start in starts)
        return
    boundaries = [
        match.start() for match in re.finditer(re.escape(found_separators[0]), text)
    ]
    chunk_start = 0
    for split_start, split_end in zip([0, *boundaries], [*boundaries, len(text)]):
        if split_end - split_start >= size:
            yield text[chunk_start:split_start]
            yield from _split_recursively(
                text[split_start:split_end], size, overlap, found_separators[1:]
            )
            chunk_start = split_end
        elif split_end - chunk_start > size:
            yield text[chunk_start:split_start]
            min_start = max(split_start - overlap, split_end - size)
            chunk_start = boundaries[bisect_left(boundaries, min_start)]
    yield text[chunk_start:]


def chunk_text(text: ColumnOrName, size: int = 500, overlap: int = 0) -> Column:
    """Split text into an array of trimmed, non-empty chunks of at most ``size`` code points.

    Each chunk repeats as many trailing splits of the previous chunk as fit in ``overlap`` code points.
    Each chunk boundary depends on the previous one, so this is implemented as a Python UDF.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"the overlap must lie between 0 and {size - 1}, got {overlap}"
        )

    def split_text(text: str | None) -> list[str]:
        chunks = _split_recursively(text or "", size, overlap, SEPARATORS)
        trimmed = (chunk.strip(WHITESPACE) for chunk in chunks)
        return [chunk for chunk in trimmed if chunk]

    @arrow_udf("array<string>")
    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_text(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    return split_batch(text)
