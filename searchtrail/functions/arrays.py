"""Array expressions, mainly lookups in sorted arrays.

Spark scans arrays and maps linearly, so matching one long array against another takes
quadratic time. Binary search keeps the per-event cost low even for very long bot sessions.
Pass these functions materialized columns or lambda variables: a computed array would be
re-evaluated at every step. Use `bind` to turn an expression into a lambda variable.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    call_function,
    col,
    from_json,
    get,
    inline,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
)

# Up to this length, a linear scan is faster than binary search.
_SHORT_ARRAY_LENGTH = 32


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a single array constant, avoiding the per-element expressions of `F.lit`."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def explode_symmetric_pairs(first: str, second: str) -> Column:
    """Explode a pair of columns into two rows: the original and the swapped pair."""
    swapped = struct(col(second).alias(first), col(first).alias(second))
    return inline(array(struct(first, second), swapped))


def nullify_duplicates(items: Column) -> Column:
    """Replace duplicates with null, keeping first occurrences in their original positions."""
    masked = transform(
        items, lambda item, idx: when(array_position(items, item) > idx, item)
    )
    return when(F.size(array_distinct(items)) < F.size(items), masked).otherwise(items)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `body` uses it."""
    return get(transform(array(value), body), 0)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`."""
    return _count_leading_matches(sorted_array, lambda item: item < value)


def count_equal(sorted_array: Column, value: Column) -> Column:
    """Count the occurrences of `value` in a sorted array."""
    size = F.size(sorted_array)
    bisect_count = _count_leading_matches(
        sorted_array, lambda item: item <= value
    ) - count_below(sorted_array, value)
    return when(
        size <= _SHORT_ARRAY_LENGTH, size - F.size(array_remove(sorted_array, value))
    ).otherwise(bisect_count)


def filter_sorted_by_field(sorted_array: Column, field: str, value: Column) -> Column:
    """Return the structs whose `field` equals `value`. The array must be sorted by that field."""
    lower_bound = _count_leading_matches(sorted_array, lambda item: item[field] < value)
    upper_bound = _count_leading_matches(
        sorted_array, lambda item: item[field] <= value
    )
    bisect_matches = transform(
        array_repeat(lower_bound, upper_bound - lower_bound),
        lambda start, offset: get(sorted_array, start + offset),
    )
    scan_matches = F.filter(sorted_array, lambda item: item[field] == value)
    return when(F.size(sorted_array) <= _SHORT_ARRAY_LENGTH, scan_matches).otherwise(
        bisect_matches
    )


def _count_leading_matches(
    sorted_array: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the length of the array prefix that satisfies `predicate`."""

    def advance(acc: Column, power: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), power)
        return when(predicate(get(sorted_array, candidate - 1)), candidate).otherwise(
            acc
        )

    highest_power = log2(F.size(sorted_array) + 0.75).cast("int")
    return aggregate(sequence(highest_power, lit(0)), lit(0), advance)
