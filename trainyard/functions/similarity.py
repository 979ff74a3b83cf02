"""String similarity scores, from 0 to 1, for non-empty names. Case- and whitespace-sensitive."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, length, levenshtein

from trainyard.functions.core import ColumnOrName


def _count_matching_chars(left: str, right: str) -> int:
    """Count characters in the longest common substring (earliest on ties); repeat on each side."""
    matched, pending = 0, [(left, right)]
    while pending:
        left, right = pending.pop()
        start = size = cursor = 0
        while cursor + size < len(left):
            if left[cursor : cursor + size + 1] in right:
                start, size = cursor, size + 1
            else:
                cursor += 1
        if size:
            before, _, after = right.partition(left[start : start + size])
            pending += [(left[:start], before), (left[start + size :], after)]
            matched += size
    return matched


def matching_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Ratcliff-Obershelp similarity, as defined by ``difflib``. Not symmetric."""

    @arrow_udf("double")
    def ratio(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            (2 * _count_matching_chars(a, b) / len(a + b) for a, b in pairs),
            pa.float64(),
        )

    # Stop the optimizer from evaluating the UDF twice, once in a filter and once in the projection.
    return ratio.asNondeterministic()(left, right)


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return one minus the Levenshtein distance divided by the length of the longer string."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right))
