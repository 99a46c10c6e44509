"""Validate and split a single RFC 4180 CSV line.

Spark's CSV reader is permissive: it pads short lines and tolerates stray quotes. Malformed records
must be quarantined instead, so lines are validated directly against the grammar. The
quantifiers are possessive, which keeps matching linear and stack-free on very long fields.

Many tools write ``27" monitor`` without quoting it. With ``bare_quotes``, a quote opens a value only
at the start of a field, and is a literal character anywhere else in an unquoted field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillhouse.functions.parsing import blank_to_null

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|[^",]*+)'
_BARE_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!")[^,]*+)'
_FIELD_BODY = rf'\G"?+((?<="){_QUOTED_BODY}|[^",]*+)"?+,'


def is_valid_record(
    line: Column, num_fields: int | None = None, bare_quotes: bool = False
) -> Column:
    """Check that a line is non-empty and well-formed, with exactly ``num_fields`` fields if given. Never null."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}+"
    field_pattern = _BARE_FIELD if bare_quotes else _FIELD
    matches_grammar = line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){quantifier}\z"
    )
    # Fast path: most lines have no quotes, so counting commas is enough.
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    matches_field_count = (
        lit(True) if num_fields is None else comma_count == num_fields - 1
    )
    return (
        when(line.contains('"'), matches_grammar)
        .when(line != "", matches_field_count)
        .otherwise(False)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends in an unterminated quoted field. Bare quotes are literal."""
    return line.rlike(rf'\A(?:{_BARE_FIELD},)*+"{_QUOTED_BODY}\z')


def split_fields(line: Column, bare_quotes: bool = False) -> Column:
    """Split a well-formed line into fields without enclosing quotes. Unescape each with ``field_value``."""
    pattern = rf"\G({_BARE_FIELD})," if bare_quotes else _FIELD_BODY
    fields = regexp_extract_all(concat(line, lit(",")), lit(pattern), 1)
    escaped_fields = transform(fields, _as_quoted_body) if bare_quotes else fields
    return when(line.contains('"'), escaped_fields).otherwise(split(line, ",", -1))


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a split field, returning null if the field is empty."""
    return blank_to_null(replace(field, lit('""'), lit('"')))


def _as_quoted_body(field: Column) -> Column:
    body = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), body).otherwise(
        replace(field, lit('"'), lit('""'))
    )
