"""String expressions for whitespace trimming, full regex matching and CSV parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

# All characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, preserving nulls."""
    # Fast path: most values are already trimmed, and two checks are much cheaper than btrim.
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_missing_text(text: Column) -> Column:
    """Return true if the value is null, empty, whitespace-only or ``nan`` (case-insensitive)."""
    is_blank = ~_starts_with_visible_ascii(text) & (btrim(text, lit(WHITE_SPACE)) == "")
    is_nan_literal = (octet_length(text) == 3) & text.rlike("(?i)nan")
    return text.isNull() | is_blank | is_nan_literal


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire value matches the Java regular expression. Null never matches."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of untrimmed strings.

    ``from_csv`` would pad or truncate the line to fit a schema, hiding incorrect field counts.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = (length(field) >= 2) & field.startswith('"') & field.endswith('"')
    content = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def _starts_with_visible_ascii(text: Column) -> Column:
    return (text >= "!") & (text < "~")
