"""Basic column expressions shared by the other modules."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exp,
    explode,
    expr,
    from_json,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map from a single literal; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream operators reuse it instead of recomputing it.

    The optimizer inlines an expression into every filter that uses it, including the null checks
    it infers for joins, but does not inline through a generator. Use at most once per ``select``.
    """
    return explode(array(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all the named columns are finite."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in col_names)
    )


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-value))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def exact_share(share: float | Fraction) -> Fraction:
    """Convert a decimal proportion to a ``Fraction``, so that 0.1 of 30 rows is exactly 3."""
    return Fraction(share).limit_denominator(100_000)


def floor_fraction(count: ColumnOrName, share: float | Fraction) -> Column:
    """Compute ``floor(share * count)`` in exact integer arithmetic."""
    share = exact_share(share)
    return integer_divide(as_column(count) * share.numerator, share.denominator)


def row_mean(col_names: Iterable[str]) -> Column:
    """Return the row-wise mean of the finite values in the named columns, or null if there are none."""
    columns = [quoted(name) for name in col_names]
    sum_sql = " + ".join(
        f"if(abs({column}) < double('inf'), {column}, 0)" for column in columns
    )
    count_sql = " + ".join(
        f"if(abs({column}) < double('inf'), 1, 0)" for column in columns
    )
    return expr(f"try_divide({sum_sql}, {count_sql})")
