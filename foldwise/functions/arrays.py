"""Expressions over feature arrays.

Features are stored in one array column rather than in thousands of scalar columns, which keeps query
plans small and code generation enabled regardless of the number of features.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from foldwise.functions.numbers import is_finite


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(values: Column) -> Column:
    """Check that the array is non-empty and contains no null, NaN or infinity. Never returns null."""
    # array_contains returns null, not false, when there is no match and an element is null.
    has_no_nan = ~array_contains(values, float("nan"))
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return coalesce(has_no_nan & has_finite_bounds, lit(False))


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def select_elements(values: Column, indices: Column) -> Column:
    """Select the elements at the zero-based `indices`, in the given order."""
    return transform(indices, lambda index: values[index])


def remove_at(values: Column, index: Column | int) -> Column:
    """Return the array without the element at the zero-based `index`."""
    return concat(F.slice(values, 1, index), F.slice(values, index + 2, size(values)))


def collect_sorted_list(value: Column | str, order_by: str) -> Column:
    """Aggregate a group's non-null values into an array sorted by `order_by`. Intended for small groups."""
    value = col(value) if isinstance(value, str) else value
    entry = when(
        value.isNotNull(), struct(col(order_by).alias("place"), value.alias("item"))
    )
    return sort_array(collect_list(entry))["item"]


def distinct_items(values: Column | str) -> Column:
    """Return the array's distinct non-null elements."""
    return array_distinct(array_compact(values))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator expression to block predicate pushdown.

    Without this, each filter on a parsed column would be pushed down and repeat the parse.
    """
    return explode(array(value))
