"""Helpers for building column expressions over arrays within a row."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    concat,
    element_at,
    from_json,
    get,
    lit,
    struct,
    transform,
    try_element_at,
)


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext, since a large expression takes thousands of JVM calls."""
    cached_build = lru_cache(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value referenced there
    directly is recomputed for every reference and every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Encode a fixed-size lookup table as a single literal of the given array, map or struct type."""
    return from_json(lit(json.dumps(value, ensure_ascii=False, default=str)), data_type)


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def first_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the condition, or null."""
    return get(F.filter(values, condition), 0)


def last_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the condition, or null."""
    return try_element_at(F.filter(values, condition), lit(-1))


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the elements that match the condition."""
    return array_size(F.filter(values, condition))


def distinct_by(structs: Column, field: str) -> Column:
    """Deduplicate an array of structs by `field`, keeping the first occurrence."""

    def deduplicate(values: Column) -> Column:
        return let(
            values[field],
            lambda keys: F.filter(
                values, lambda x, i: array_position(keys, x[field]) == i + 1
            ),
        )

    return let(structs, deduplicate)


def offsets(lengths: Column) -> Column:
    """Return the prefix sums of `lengths`, starting at 0: [3, 4] gives [0, 3, 7]."""
    return aggregate(
        lengths,
        array(lit(0)),
        lambda acc, length: concat(acc, array(element_at(acc, -1) + length)),
    )
