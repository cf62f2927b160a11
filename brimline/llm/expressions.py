"""Array and regex column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

_CONTEXT_CHARS = 40
_MATCHES = "array<struct<start: int, end: int, value: string, before: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.slice(sequence(lit(0), size(values)), 1, size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(passes, array, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has ``start`` and ``end`` offsets in code points, its ``value``, and a few characters
    of preceding context in ``before``, which never extends into the previous match.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(F.array().cast(_MATCHES))

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)
