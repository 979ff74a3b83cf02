"""Conversions between dates and epoch seconds, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_date, when

from trainyard.functions.core import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def date_to_epoch(date: ColumnOrName) -> Column:
    """Convert a date or ``YYYY-MM-DD`` string to epoch seconds at midnight, or null if invalid."""
    return unix_date(as_column(date).try_cast("date")).cast("long") * _SECONDS_PER_DAY


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date, or null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    date = date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), date)
