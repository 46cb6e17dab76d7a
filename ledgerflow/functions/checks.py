"""Strict conversions from text to typed values.

Spark's casts trim whitespace and accept non-ASCII digits; the extracts must
not. Each conversion first checks the exact text shape with an anchored
pattern (``\\A`` and ``\\z``, so a trailing newline never matches) and then
uses ``try_cast`` so that overflow gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes accepted by the conversions below.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
AMOUNT_TEXT = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"\A[0-9]{8}\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def strict_long(text: Column) -> Column:
    """ASCII optional sign plus digits within 64-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """ASCII optional sign plus digits within 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def plain_double(text: Column) -> Column:
    """A plain decimal number (sign, digits, optional point and digits) as double."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def amount_decimal(text: Column, precision: int = 22, scale: int = 2) -> Column:
    """Sign, digits and up to two decimals as an exact decimal, NULL if it does not fit."""
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def yyyymmdd_date(text: Column) -> Column:
    """Exactly eight ASCII digits forming a real calendar date, else NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def month_number(text: Column) -> Column:
    """ASCII digits with value 1 to 12 as int, else NULL."""
    value = F.when(text.rlike(DIGITS_TEXT), text.try_cast("int"))
    return F.when(value.between(1, 12), value)


def typed_token(text: Column, type_name: str) -> Column:
    """Convert one token to a layout type with the strict rule for that type."""
    if type_name == "bigint":
        return strict_long(text)
    if type_name == "int":
        return strict_int(text)
    if type_name == "double":
        return plain_double(text)
    return text
