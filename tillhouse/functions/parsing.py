"""Strict parsers for raw strings. Invalid values become null and never fail a job.

Spark's casts accept values that a point-of-sale system should not send (``12d``, ``NaN``,
``2026-1-5``), so each parser validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, lit, lower, nullif, trim, try_to_date, when

INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace and placeholders such as ``NA`` are unchanged."""
    return nullif(text, lit(""))


def finite(number: Column) -> Column:
    """Convert NaN and positive or negative infinity to null."""
    # Spark sorts NaN above infinity, so one comparison rules out all three.
    return when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing leading and trailing spaces."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and leading and trailing spaces."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # A well-formed value such as 1e999 can still overflow. nullif parses the text only once.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, or in another Spark datetime pattern if given."""
    if date_format:
        return try_to_date(text, date_format)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def fold_label(text: Column) -> Column:
    """Trim and lowercase a string using Unicode rules, regardless of the cluster's locale."""
    return collate(lower(collate(trim(text), "UNICODE")), "UTF8_BINARY")
