"""Null-safe numeric conversions that never fail on a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number as text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; Spark orders NaN above every number, which no report wants."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def nan_to_zero(col: Column | str) -> Column:
    """Null and NaN become 0."""
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def truncate_to_int(col: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer; null for null, NaN or out of range."""
    return _col(col).try_cast("int")


def truncate_to_long(col: Column | str) -> Column:
    """Truncate toward zero to a 64-bit integer; null for null, NaN or out of range."""
    return _col(col).try_cast("long")


def decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return _col(col).rlike(DECIMAL_PATTERN)


def integer_text(col: Column | str) -> Column:
    """True when the text is a whole number."""
    return _col(col).rlike(INTEGER_PATTERN)
