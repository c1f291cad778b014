"""Array expressions for data that fits in one row, such as a page or a quarterly series."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    concat,
    element_at,
    from_json,
    lit,
    shiftright,
    sort_array,
    transform,
)
from pyspark.sql.types import DataType


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal, sending it to the JVM in one call regardless of its size."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across ``when`` branches or array lambdas, so
    an expensive expression would otherwise be recomputed on each use.
    """
    return transform(array(value), lambda x: func(x))[0]


def drop_first(values: Column, count: Column | int) -> Column:
    """Drop the first ``count`` elements of the array."""
    return F.slice(values, count + 1, array_size(values))


def take_while(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements before the first one for which ``predicate`` is false."""
    mask = array_append(transform(values, lambda x: predicate(x)), False)
    return F.slice(values, 1, (array_position(mask, False) - 1).cast("int"))


def index_of(values: Column, target: Column | str | bool) -> Column:
    """Return the first 0-based index of ``target``, or -1 if absent (``get`` maps -1 to null)."""
    return (array_position(values, target) - 1).cast("int")


def scan_left(
    values: Column, initial: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return every accumulator value of a left fold: ``initial``, then one per element."""
    return aggregate(
        values,
        array(initial),
        lambda acc, x: concat(acc, array(func(element_at(acc, -1), x))),
    )


def array_sum(values: Column) -> Column:
    """Sum the elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the exact median of a non-empty array, averaging the middle two for even lengths."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        low = sorted_values[shiftright(size - 1, 1)]
        high = sorted_values[shiftright(size, 1)]
        return (low.cast("double") + high) / 2

    return bind(sort_array(values), compute_median)
