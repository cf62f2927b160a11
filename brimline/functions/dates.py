"""Date expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    try_to_timestamp,
    unix_seconds,
    when,
)

from brimline.functions.text import matches

# Supported date formats: each Spark datetime pattern maps to a regex the input must fully match.
DATE_FORMATS = {
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d\d-\d\d",
    "yyyy-MM-dd'T'HH:mm:ss'Z'": r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ",
    "M/d/yyyy": r"\d\d?/\d\d?/(?!0000)\d{4}",
}

_SECONDS_PER_DAY = 86_400


def parse_utc_timestamp(
    text: Column, forms: Mapping[str, str] = DATE_FORMATS
) -> Column:
    """Parse text matching ``forms`` as UTC. Return null for other formats and invalid dates."""
    utc_text = concat(text, lit(" +00"))
    return coalesce(
        *[
            when(matches(text, regex), try_to_timestamp(utc_text, lit(f"{pattern} X")))
            for pattern, regex in forms.items()
        ]
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
