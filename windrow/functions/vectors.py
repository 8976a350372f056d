"""Column expressions for vectors stored as ``array<double>``."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    expr,
    least,
    lit,
    try_divide,
    zip_with,
)


def array_length(array: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def zeros(dim: int) -> Column:
    """Return a zero vector of length ``dim``."""
    return array_repeat(lit(0.0), dim)


def array_literal(values: np.ndarray) -> Column:
    """Convert a vector or matrix to an array literal in a single JVM call."""

    def to_sql(item: list | float) -> str:
        if isinstance(item, list):
            return f"array({', '.join(map(to_sql, item))})"
        return f"{item!r}D"

    return expr(to_sql(values.tolist()))


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    has_nan, has_inf, has_neg_inf = (
        array_contains(vector, x) for x in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_inf | has_neg_inf).eqNullSafe(False)


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Return whether the vector has exactly ``dim`` components, all finite."""
    return (array_length(vector) == dim) & is_finite(vector)


def argmax(vector: Column | str) -> Column:
    """Return the 0-based index (class) of the largest component, using the lowest on ties."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def add(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise sum, truncated to the length of the shorter vector."""
    total = zip_with(left, right, lambda a, b: a + b)
    return F.slice(total, 1, least(array_length(left), array_length(right)))


def component_sum(vector: Column | str) -> Column:
    """Return the sum of the vector's components."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def mean_squared_error(prediction: Column | str, label: Column | str) -> Column:
    """Return the mean squared error across components, or null for empty vectors."""
    squared_errors = zip_with(prediction, label, lambda a, b: (a - b) * (a - b))
    return try_divide(component_sum(squared_errors), array_size(label))


def pad_or_truncate(vector: Column | str, dim: int) -> Column:
    """Zero-pad or truncate the vector to ``dim`` components. A null vector becomes all zeros."""
    return coalesce(F.slice(concat(vector, zeros(dim)), 1, dim), zeros(dim))
