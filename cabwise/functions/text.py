"""Rules for reading trip records out of raw CSV export lines.

A line is split on every comma, with no quote handling, and fields are read by
position.  Numbers must be plain decimal literals: an optional sign, ASCII
digits with an optional point, an optional exponent, and surrounding
whitespace.  That rejects what a permissive float parser would take by
accident (``nan``, ``inf``, ``1d``, ``$12.50``, quoted values, non-ASCII
digits).  Codes must be plain integers, or empty, which reads as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions (0-based) in the 19-field export layout.
PICKUP_FIELD = 1
PASSENGERS_FIELD = 3
DISTANCE_FIELD = 4
PICKUP_ZONE_FIELD = 7
DROP_OFF_ZONE_FIELD = 8
PAYMENT_FIELD = 9
FARE_FIELD = 10
TIP_FIELD = 13
TOTAL_FIELD = 16
MIN_FIELDS = 17

# A decimal number: sign, digits with optional point, optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer: sign and digits.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A calendar date written as yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("header", "short", "bad_number", "bad_integer")


def field(fields: Column, index: int) -> Column:
    """The field at a 0-based position, NULL past the end."""
    return F.get(fields, index)


# The patterns admit surrounding whitespace, and Spark's casts trim it, so a
# field that passes its pattern is cast as it stands.


def decimal_value(text: Column) -> Column:
    """The field as a finite double, or NULL if it is not a plain decimal number."""
    value = text.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)


def code_value(text: Column, type_name: str) -> Column:
    """The field as an integer of ``type_name``: 0 when empty, NULL when invalid.

    A value that does not fit the type is invalid.
    """
    parsed = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    return F.when(text == F.lit(""), F.lit(0).cast(type_name)).otherwise(parsed)


def date_value(text: Column) -> Column:
    """The first ten characters as a yyyy-MM-dd date; NULL when not a real date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast("date"))
