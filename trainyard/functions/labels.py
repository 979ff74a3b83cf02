"""Expressions for deriving labels and predictions and for recoding values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    map_from_arrays,
    substring_index,
    try_element_at,
    when,
)

from trainyard.functions.core import ColumnOrName, as_column

NEUTRAL_LABEL = -1


def stars_to_label(stars: ColumnOrName) -> Column:
    """Return 0 below three stars, 1 above, and ``NEUTRAL_LABEL`` for three stars or a missing rating."""
    stars = as_column(stars)
    return (
        when(stars < 3, 0).when((stars > 3) & ~isnan(stars), 1).otherwise(NEUTRAL_LABEL)
    )


def binarize(value: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if ``value`` is strictly above ``threshold`` and 0 otherwise, preserving nulls."""
    return (as_column(value) > threshold).cast("int")


def to_zero_based(class_number: ColumnOrName) -> Column:
    """Convert a 1-based class number to the 0-based label that models expect."""
    return as_column(class_number) - 1


def folder_label(path: ColumnOrName) -> Column:
    """Return the top-level directory of a relative path, or null if it has none."""
    return when(as_column(path).contains("/"), substring_index(path, "/", 1))


def name_prefix_label(path: ColumnOrName) -> Column:
    """Return the file name up to its first dot, for datasets with names like ``cat.17.jpg``."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def map_codes(
    code: ColumnOrName, mapping: Mapping, keep_unmapped: bool = False
) -> Column:
    """Map codes to names. Unknown codes become null, or are kept as strings with ``keep_unmapped``."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    name = try_element_at(lookup, as_column(code))
    return coalesce(name, as_column(code).cast("string")) if keep_unmapped else name
