"""Coordinate parsing and Web Mercator projection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    log,
    radians,
    regexp_extract,
    sin,
    struct,
    try_divide,
    when,
)

from trainyard.functions.core import ColumnOrName

EARTH_RADIUS_METRES = 6_378_137.0

_DECIMAL_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"
_POINT_PATTERN = f"({_DECIMAL_PATTERN}) ({_DECIMAL_PATTERN})"


def extract_point(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse ``latitude`` and ``longitude`` from WKT ``Point(longitude latitude)``; null if no match."""
    latitude = regexp_extract(text, _POINT_PATTERN, 2).try_cast("double")
    longitude = regexp_extract(text, _POINT_PATTERN, 1).try_cast("double")
    return latitude.alias("latitude"), longitude.alias("longitude")


def web_mercator(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Project coordinates to a Web Mercator ``struct<x, y>`` in metres.

    Returns null for out-of-range coordinates and for the poles, which project to infinity.
    """
    sin_lat = sin(radians(latitude))
    is_valid = (F.abs(latitude) < 90) & (F.abs(sin_lat) < 1) & (F.abs(longitude) <= 180)
    x = EARTH_RADIUS_METRES * radians(longitude)
    y = EARTH_RADIUS_METRES / 2 * log(try_divide(1 + sin_lat, 1 - sin_lat))
    return when(is_valid, struct(x.alias("x"), y.alias("y")))
