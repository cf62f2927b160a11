"""Numeric expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, get, isnan, rint, size, when

from brimline.functions.text import matches

_DECIMAL_NUMBER = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled binary value like NumPy. ``bround`` rounds the decimal representation."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    """Linearly interpolate at a fractional rank, given the values at the adjacent integer ranks."""
    interpolated = lower + (upper - lower) * (rank - floor(rank))
    return when(lower == upper, lower).otherwise(interpolated)


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array."""
    rank = (size(values) - 1) * probability
    return interpolate(get(values, floor(rank)), get(values, ceil(rank)), rank)


def parse_double(text: Column) -> Column:
    """Parse a decimal number. A cast alone would also accept ``1d``, ``0x1p3`` and ``inf``."""
    return when(matches(text, _DECIMAL_NUMBER), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, accepting values like ``2024.0`` that spreadsheets often export."""
    number = parse_double(text)
    return when(number % 1 == 0, number.try_cast("int"))
