"""Strict text-to-value parsing for raw export columns.

Raw exports deliver every field as text.  These expressions turn text into
typed values without ever failing a job: anything that is not a plain value
of the wanted type becomes NULL.  They are pure column expressions, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns end with \z: $ would also match before a final line break.
# Optional sign and decimal digits only: '01234' is valid, '1.5' and ' 12' are not.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal or exponent notation with '.' as the separator ('1,234.56' is not a number).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The only accepted timestamp layout, zero-padded: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int(text: Column) -> Column:
    """32-bit integer from text; NULL for fractions, out-of-range values and junk."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Double from decimal or exponent text; 'NaN' gives NaN, anything else NULL."""
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def strict_timestamp(text: Column) -> Column:
    """UTC instant from 'yyyy-MM-dd HH:mm:ss' text, independent of the session time zone.

    Unpadded fields, a 'T' separator, impossible dates such as 2026-02-30 and
    times such as 24:00:00 or 12:00:60 all give NULL.
    """
    valid_shape = text.rlike(TIMESTAMP_TEXT) & (_digits(text, 18, 2) < 60)
    return F.when(
        valid_shape,
        F.try_make_timestamp(
            _digits(text, 1, 4),
            _digits(text, 6, 2),
            _digits(text, 9, 2),
            _digits(text, 12, 2),
            _digits(text, 15, 2),
            _digits(text, 18, 2),
            F.lit("UTC"),
        ),
    )


def strict_date(text: Column) -> Column:
    """Calendar date from zero-padded 'yyyy-MM-dd' text; NULL for impossible dates."""
    return F.when(
        text.rlike(DATE_TEXT),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def parses_as(text: Column, type_name: str) -> Column:
    """True when non-NULL text converts to ``type_name`` under the rules above."""
    if type_name == "string":
        return F.lit(True)
    if type_name == "integer":
        return strict_int(text).isNotNull()
    if type_name == "double":
        return strict_double(text).isNotNull()
    if type_name == "timestamp":
        return strict_timestamp(text).isNotNull()
    if type_name == "date":
        return strict_date(text).isNotNull()
    raise ValueError(f"unknown declared type {type_name!r}")
