"""Vector arithmetic on array columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    arrays_zip,
    concat,
    exp,
    expm1,
    expr,
    forall,
    get,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    tanh,
    transform,
    when,
    zip_with,
)

from trainyard.functions.core import (
    ColumnOrName,
    as_column,
    let_bind,
    clip,
    is_finite,
    quoted,
    sigmoid,
)

# SELU constants: scale and scale * alpha (Klambauer et al., 2017).
_SELU_SCALE = 1.0507009873554805
_SELU_SCALED_ALPHA = 1.7580993408473766

ACTIVATIONS: dict[str, Callable[[Column], Column]] = {
    "relu": lambda v: when(v < 0, 0.0).otherwise(v),
    "relu6": lambda v: clip(v, 0.0, 6.0),
    "sigmoid": sigmoid,
    "tanh": lambda v: tanh(v),
    "swish": lambda v: v * sigmoid(v),
    "elu": lambda v: when(v > 0, v).otherwise(expm1(v)),
    "lrelu": lambda v: when(v > 0, v).otherwise(0.01 * v),
    "selu": lambda v: when(v > 0, _SELU_SCALE * v).otherwise(
        _SELU_SCALED_ALPHA * expm1(v)
    ),
}


def as_vector(col_names: Iterable[str]) -> Column:
    """Assemble the named numeric columns into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, col_names))}) AS array<double>)")


def is_finite_vector(vector: ColumnOrName, size: int) -> Column:
    """Check whether an array has exactly ``size`` elements, all of them finite."""
    return (F.size(vector) == size) & forall(vector, is_finite)


def total(vector: ColumnOrName) -> Column:
    """Return the sum of the array elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    return total(zip_with(left, right, lambda a, b: a * b))


def l1_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the L1 (Manhattan) distance between two vectors."""
    return total(zip_with(left, right, lambda a, b: F.abs(a - b)))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def euclidean_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    return sqrt(squared_distance(left, right))


def elementwise(func: Callable[..., Column], *vectors: ColumnOrName) -> Column:
    """Apply ``func`` element-wise, passing one argument per vector."""
    names = [f"operand_{i}" for i in range(len(vectors))]
    zipped = arrays_zip(
        *(as_column(vector).alias(name) for vector, name in zip(vectors, names))
    )
    return transform(zipped, lambda operands: func(*(operands[name] for name in names)))


def product(*vectors: ColumnOrName) -> Column:
    """Return the element-wise product, for example to apply a mask to features."""
    return elementwise(lambda first, *rest: math.prod(rest, start=first), *vectors)


def apply_activation(vector: ColumnOrName, activation: str) -> Column:
    """Apply one of the ``ACTIVATIONS`` element-wise; 'none' returns the vector unchanged."""
    return (
        as_column(vector)
        if activation == "none"
        else transform(vector, ACTIVATIONS[activation])
    )


def log_softmax(scores: ColumnOrName) -> Column:
    """Convert scores to log probabilities, subtracting the maximum first to avoid overflow."""

    def subtract_scalar(vector: ColumnOrName, scalar: Column) -> Column:
        return let_bind(
            scalar, lambda offset: transform(vector, lambda value: value - offset)
        )

    return let_bind(
        subtract_scalar(scores, array_max(scores)),
        lambda shifted: subtract_scalar(
            shifted, log(total(transform(shifted, lambda v: exp(v))))
        ),
    )


def softmax(scores: ColumnOrName) -> Column:
    """Convert scores to probabilities."""
    return transform(log_softmax(scores), lambda value: exp(value))


def top_k(scores: ColumnOrName, k: int) -> Column:
    """Return the ``k`` largest finite scores as ``struct<position, value>``.

    Results are in descending order, with ties broken by lowest position.
    """
    entries = transform(
        scores,
        lambda value, position: struct(
            (-value).alias("cost"), position.alias("position")
        ),
    )
    ranked = sort_array(F.filter(entries, lambda entry: is_finite(entry["cost"])))
    return transform(
        F.slice(ranked, 1, k),
        lambda entry: struct(
            entry["position"].alias("position"), (-entry["cost"]).alias("value")
        ),
    )


def top_k_labels(scores: ColumnOrName, class_names: ColumnOrName, k: int = 5) -> Column:
    """Return the top ``k`` class names by descending score. ``class_names`` is indexed by class id."""
    return transform(
        top_k(scores, k), lambda entry: get(class_names, entry["position"])
    )


def k_max_pool(vector: ColumnOrName, k: int) -> Column:
    """Return the ``k`` largest finite elements as ``struct<position, value>``, in original order."""
    return sort_array(top_k(vector, k))


def pad_right(values: ColumnOrName, length: Column | int, pad_value: int) -> Column:
    """Return the first ``length`` values, right-padded with ``pad_value`` if there are fewer."""
    return F.slice(concat(values, array_repeat(lit(pad_value), length)), 1, length)


def pad_left(values: ColumnOrName, length: int, pad_value: int) -> Column:
    """Return the last ``length`` values, left-padded with ``pad_value`` if there are fewer."""
    return F.slice(
        concat(array_repeat(lit(pad_value), length), values), -length, length
    )
