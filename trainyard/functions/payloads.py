"""Strict parsing of JSON request bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    crc32,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from trainyard.functions.core import ColumnOrName, let_bind, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_end_of_payload"

_ID_KEY_PATTERN = r"\A([0-9]{1,18})(?:\.0+)?\z"
_DECIMAL_PATTERN = r"\A[-+]?[0-9]*\.?[0-9]+\z"


def _parse_strict_object(payload: ColumnOrName, schema: str) -> Column:
    """Parse the payload as a struct or map, or return null unless it is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the payload is
    wrapped in an array with its checksum as a sentinel second element: any text after the object
    either causes a syntax error or displaces the sentinel.
    """
    checksum = crc32(payload)
    wrapped = concat(
        lit("["),
        payload,
        lit(f', {{"{_SENTINEL_KEY}": '),
        checksum.cast("string"),
        lit("}]"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        checksum_matches = get(parsed, 1)[_SENTINEL_KEY].try_cast("long") == checksum
        return when((size(parsed) == 2) & checksum_matches, get(parsed, 0))

    return let_bind(
        from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def parse_json_object(payload: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants, or return null for any other payload."""
    return _parse_strict_object(payload, "map<string, variant>")


def extract_number_fields(payload: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return the values of ``keys`` as an array, or null if any is missing or non-numeric."""
    fields = ", ".join(f"{quoted(key)}: double" for key in [*keys, _SENTINEL_KEY])
    numbers = let_bind(
        _parse_strict_object(payload, f"struct<{fields}>"),
        lambda parsed: array_compact(array(*(parsed[key] for key in keys))),
    )
    return let_bind(numbers, lambda values: when(size(values) == len(keys), values))


def extract_string_field(payload: ColumnOrName, key: str) -> Column:
    """Return the value of ``key``, or null unless the payload is an object and the value is a string."""
    value = _parse_strict_object(
        payload, f"struct<{quoted(key)}: variant, {_SENTINEL_KEY}: long>"
    )[key]
    return let_bind(
        value, lambda v: when(schema_of_variant(v) == "STRING", v.cast("string"))
    )


def extract_rating_entries(ratings: ColumnOrName) -> Column:
    """Return the valid entries of a parsed id-to-rating map as ``struct<item_id, rating>``.

    Clients send ids such as "7" or "7.0", and ratings as numbers or decimal strings. Entries in
    any other format are dropped, as are zero ratings, which mean unrated.
    """

    def parse_entry(entry: Column) -> Column:
        value = entry["value"]
        value_type = schema_of_variant(value)
        is_numeric = when(
            value_type == "STRING", value.cast("string").rlike(_DECIMAL_PATTERN)
        ).otherwise(value_type != "BOOLEAN")
        return struct(
            regexp_extract(entry["key"], _ID_KEY_PATTERN, 1)
            .try_cast("long")
            .alias("item_id"),
            when(is_numeric, value.try_cast("double")).alias("rating"),
        )

    entries = transform(map_entries(ratings), parse_entry)
    return F.filter(
        entries, lambda entry: entry["item_id"].isNotNull() & (entry["rating"] != 0)
    )
