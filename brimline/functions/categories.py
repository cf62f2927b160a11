"""Categorical encoders. Categories are predefined, so the schema does not depend on the data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def encode(value: Column, mapping: Mapping[str, Any], default: Any) -> Column:
    """Map a value to its code by exact match, using ``default`` for null and unknown values."""
    cases = [when(value == category, code) for category, code in mapping.items()]
    return coalesce(*cases, lit(default))


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace the values listed in ``replacements`` and leave all others unchanged."""
    return encode(value, replacements, default=value)


def build_flag_names(prefix: str, categories: Iterable[str]) -> dict[str, str]:
    """Build a mapping from flag column name, such as ``province_north_western``, to category."""
    return {
        prefix + re.sub(r"\W+", "_", category.lower()): category
        for category in categories
    }


def one_hot_encode(value: Column, flags: Mapping[str, str]) -> dict[str, Column]:
    """Return one boolean column per flag name. All flags are false for null and unknown values."""
    return {name: value.eqNullSafe(category) for name, category in flags.items()}
