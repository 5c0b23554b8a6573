"""Helpers for building expressions over array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    from_json,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def nested_literal(value: object, schema: str) -> Column:
    """Encode a large nested value as a single literal, avoiding one expression node per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def cumulative_fold(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan over an integer array, returning the initial 0 followed by every intermediate result.

    Each append copies the array, so elements are processed in blocks to avoid quadratic time on long arrays.
    """

    def scan(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 16

        def append_item(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        def append_block(acc: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(items, start, block_size), F.slice(acc, -1, 1), append_item
            )
            return concat(acc, F.slice(block, 2, block_size))

        return aggregate(
            sequence(lit(1), size(items) + 1, block_size), array(lit(0)), append_block
        )

    return let(values, scan)
