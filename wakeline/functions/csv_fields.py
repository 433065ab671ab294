"""Strict parsing of CSV fields.

Spark's casts accept values that are invalid in a position log (``1d``, ``0x1p3``, ``NaN``), and its
CSV functions turn an empty field into null, so fields are matched against explicit patterns first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    when,
)

from wakeline.functions.geometry import is_finite

# Accepted formats for a quoted field, any field, an integer and a decimal number.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?>{QUOTED_PATTERN}(?=,|\z)|[^,]*+)"
INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
REAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into an array of exactly ``num_fields`` fields (quotes kept), or return null."""
    line_pattern = r"\A" + ",".join([f"({FIELD_PATTERN})"] * num_fields) + r"\z"
    quoted_fields = array(
        *[regexp_extract(line, line_pattern, i + 1) for i in range(num_fields)]
    )
    plain_fields = when(size(split(line, ",")) == num_fields, split(line, ","))
    return when(~line.contains('"'), plain_fields).when(
        line.rlike(line_pattern), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Whitespace is not trimmed."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{QUOTED_PATTERN}\z"), unescaped
    ).otherwise(field)


def to_text(text: Column) -> Column:
    """Return the text unchanged."""
    return text


def to_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer, or return null if it is invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def to_real(text: Column) -> Column:
    """Parse decimal text as a double, or return null if it is invalid or not finite."""
    value = text.try_cast("double")
    return when(text.rlike(REAL_PATTERN) & is_finite(value), value)
